"""Numbered vocabulary and sparse document vectors, the form that learning tools read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small


def write_numbered_vocabulary(terms: DataFrame, path: str) -> DataFrame:
    """Number the distinct ``term`` values 0, 1, 2 ... in code-point order and save them below ``path``.

    Terms are dealt into ranges, which are numbered side by side; only the sizes of the ranges meet in
    one place. Null terms are left out. Result: ``term, index``, read back from ``path``/vocabulary.
    """
    spark = terms.sparkSession
    ranges = terms.where("term is not null").select("term").distinct().repartitionByRange("term")
    ranges.withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/term-ranges")
    ranges = spark.read.schema("term string, range int").parquet(f"{path}/term-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("term"))
    numbered = ranges.join(F.broadcast(starts), "range").select("term", (F.col("start") + place - 1).alias("index"))
    numbered.write.parquet(f"{path}/vocabulary")
    return spark.read.schema("term string, index long").parquet(f"{path}/vocabulary")


def document_vectors(scores: DataFrame, vocabulary: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """One sparse vector per document: ``doc, size, indices, tfidf, tf``, indices ascending.

    ``scores`` has one row per (document, term), ``vocabulary`` the index of every term; ``size`` is the
    number of its terms. Zero and negative scores stay as entries.
    """
    entries = scores.join(broadcast_if_small(vocabulary), "term").groupBy(doc_col).agg(
        F.sort_array(F.collect_list(F.struct("index", "tfidf", "tf"))).alias("e"))
    return entries.select(doc_col, F.lit(vocabulary.count()).cast("long").alias("size"),
                          F.col("e.index").alias("indices"), F.col("e.tfidf").alias("tfidf"), F.col("e.tf").alias("tf"))
