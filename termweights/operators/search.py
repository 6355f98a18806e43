"""Ranked search for many queries at once over an inverted index with bounds.

Documents are dealt to blocks, and the index knows each term's best score in every block. Summed over
a query's terms, these bound what any document of a block can reach. A query first reads the block with
the highest bound; after that, blocks whose bound lies below its k-th score are never read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small

#: Documents in a block, as long as that gives no more than so many blocks.
BLOCK_DOCS, MOST_BLOCKS = 64, 4096
#: Sums of the same numbers may differ by so much with their order.
ROUNDING = 1e-6


class SearchIndex(NamedTuple):
    """``postings``: block, term, doc, score. ``bounds``: term, block, best."""

    postings: DataFrame
    bounds: DataFrame


class Answers(NamedTuple):
    """``best``: query_id, rank, doc, score, matched. ``read``: query_id, and of how many blocks with any
    of its terms (blocks) it had to read the scores (read)."""

    best: DataFrame
    read: DataFrame


def write_search_index(scores: DataFrame, path: str, doc_col: str = "doc_name", block_docs: int = BLOCK_DOCS) -> SearchIndex:
    """Store the index of scores (one row per document and term, with tfidf) below ``path``."""
    spark = scores.sparkSession
    scores.select(F.col(doc_col).alias("doc"), "term", F.col("tfidf").alias("score")).write.parquet(f"{path}/scores")
    rows = spark.read.parquet(f"{path}/scores")
    blocks = max(1, min(MOST_BLOCKS, rows.select("doc").distinct().count() // block_docs))
    rows = rows.select(F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int").alias("block"), "term", "doc", "score")
    # Rows of one block lie together, so readers pass over the others by their files' statistics.
    rows.repartitionByRange("block", "term", "doc").sortWithinPartitions("block", "term").write.parquet(f"{path}/postings")
    rows = spark.read.parquet(f"{path}/postings")
    rows.groupBy("term", "block").agg(F.max("score").alias("best")).write.parquet(f"{path}/bounds")
    return read_search_index(spark, path)


def read_search_index(spark: SparkSession, path: str) -> SearchIndex:
    return SearchIndex(spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/bounds"))


def search(index: SearchIndex, queries: DataFrame, path: str, k: int = 10) -> Answers:
    """The ``k`` documents with the highest summed scores for each query; work tables go below ``path``.

    ``queries`` has query_id and term, one row per term; repeated rows and null terms change nothing. Scores are
    rounded to 9 decimals, and ties go to the first document in code-point order. Documents need at
    least one of the terms, so a query can have fewer answers or none. A query has the same answers whether it
    runs alone or with others.
    """
    spark = queries.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    asked = stored(queries.select("query_id", "term").distinct(), "queries")
    # A document without a term gets nothing for it, so a bound is never below zero.
    reach = stored(asked.join(index.bounds, "term").groupBy("query_id", "block").agg(
        F.sum(F.greatest("best", F.lit(0.0))).alias("reach")), "reach")

    def scored(blocks: DataFrame, name: str) -> DataFrame:
        wanted = asked.join(blocks.select("query_id", "block"), "query_id")
        hits = index.postings.join(broadcast_if_small(stored(wanted, f"{name}-wanted")), ["block", "term"])
        return stored(hits.groupBy("query_id", "doc").agg(
            F.round(F.sum("score"), 9).alias("score"), F.count(F.lit(1)).cast("int").alias("matched")), name)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc")
    first = reach.groupBy("query_id").agg(F.max(F.struct("reach", "block")).alias("top")).select("query_id", "top.block")
    hits = scored(first, "first-hits")
    kth = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == k).select("query_id", "least")
    rest = reach.join(first.withColumnRenamed("block", "done"), "query_id").where("block <> done").join(kth, "query_id", "left")
    rest = stored(rest.where(F.col("least").isNull() | (F.col("reach") >= F.col("least") - ROUNDING)).select("query_id", "block"), "other-blocks")
    best = hits.unionByName(scored(rest, "other-hits")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    read = reach.groupBy("query_id").agg(F.count(F.lit(1)).alias("blocks")).join(
        rest.groupBy("query_id").agg(F.count(F.lit(1)).alias("more")), "query_id", "left")
    return Answers(best.select("query_id", "rank", "doc", "score", "matched"),
                   read.select("query_id", "blocks", (F.coalesce("more", F.lit(0)) + 1).alias("read")))
