"""Stored results: document counts updated by new batches, vocabularies merged, corpora to score others by."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.config import write_marker
from termweights.operators import weights as W
from termweights.plans.stage_jobs import stored_counts
from termweights.sources.outputs import VersionedStore
from termweights.sources.stage_text import format_stage_lines

DOC = "doc_name"


def upsert_document_counts(spark: SparkSession, store_root: str, new_counts: DataFrame,
                           seed_lines: DataFrame | None = None) -> DataFrame:
    """Replace every stored document that ``new_counts`` delivers again; keep the others.

    Stored counts are the store's current version (or ``seed_lines`` for an empty store), with
    repeated (document, term) lines added. The merged counts are written as a new version of typed
    rows, which hold every name, with the counts layout in ``text`` beside them and rows that a line
    cannot hold in ``refused``. Applying the same batch twice gives the same result. Returns the merged rows.
    """
    store = VersionedStore(spark, store_root)
    current, target = store.current(), store.next_version()
    if current is None and seed_lines is None:
        raise FileNotFoundError(f"{store.root} holds no version and no initial lines were given")
    # The batch is used twice below, so it is computed and written once.
    new_counts.select(DOC, "term", "n").write.parquet(f"{target}/batch")
    batch = spark.read.parquet(f"{target}/batch")
    stored = spark.read.parquet(f"{current}/rows") if current else stored_counts(seed_lines)
    merged = stored.join(batch.select(DOC).distinct(), DOC, "left_anti").unionByName(batch)
    merged.write.parquet(f"{target}/rows")
    merged = spark.read.parquet(f"{target}/rows")
    lines, refused = format_stage_lines(merged, "counts")
    refused.write.parquet(f"{target}/refused")
    lines.write.text(f"{target}/text")
    write_marker(spark, f"{target}/_SUCCESS")
    return merged


class CorpusModel(NamedTuple):
    """What a counted corpus says about terms: documents for each term, and the number of all documents."""

    frequencies: DataFrame
    n_docs: int

    def score(self, counts: DataFrame, cut_percent: float = 0.04, doc_col: str = DOC) -> DataFrame:
        """Score the counts of other documents as if they were part of the corpus, which does not change.

        A document has the same scores whatever others come with it. Terms that no document of the corpus
        holds have ``df = 0`` and are scored as if one did.
        """
        kept = W.frequency_cut(W.document_lengths(counts, doc_col), cut_percent)
        return W.tfidf(kept, self.n_docs, doc_col, self.frequencies)


def write_corpus_model(kept: DataFrame, n_docs: int | Column, path: str, doc_col: str = DOC) -> CorpusModel:
    """Store the document frequencies of kept counts and the corpus size below ``path``."""
    spark = kept.sparkSession
    W.document_frequency(kept, doc_col).write.parquet(f"{path}/frequencies")
    size = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    spark.range(1).select(size.cast("long").alias("n_docs")).write.parquet(f"{path}/size")
    return read_corpus_model(spark, path)


def read_corpus_model(spark: SparkSession, path: str) -> CorpusModel:
    """A model that :func:`write_corpus_model` has stored."""
    return CorpusModel(spark.read.parquet(f"{path}/frequencies"), spark.read.parquet(f"{path}/size").first().n_docs)


def merge_vocabulary(spark: SparkSession, store_root: str, new_terms: DataFrame,
                     seed_terms: DataFrame | None = None) -> DataFrame:
    """Union a new vocabulary into the stored one, marking each term stored, new or both.

    The union is written as a new version: typed rows, and one term per line in ``text``. A run whose terms were
    merged last is known by a digest of them; merging it again changes nothing and returns the stored rows.
    Returns ``term, source``.
    """
    store = VersionedStore(spark, store_root)
    current, target = store.current(), store.next_version()
    if current is None and seed_terms is None:
        raise FileNotFoundError(f"{store.root} holds no version and no initial terms were given")
    new_terms.select("term").distinct().write.parquet(f"{target}/run")
    new = spark.read.parquet(f"{target}/run")
    digest = new.agg(F.count(F.lit(1)).alias("terms"), *[F.bit_xor(F.xxhash64("term", F.lit(i))).alias(f"hash{i}") for i in (1, 2)])
    if current and spark.read.parquet(f"{current}/digest").first() == digest.first():
        return spark.read.parquet(f"{current}/rows")
    digest.write.parquet(f"{target}/digest")
    stored = spark.read.parquet(f"{current}/rows") if current else seed_terms
    s = stored.select("term").distinct().withColumn("_s", F.lit(True))
    both = s.join(new.withColumn("_n", F.lit(True)), "term", "full").select(
        "term", F.when(F.col("_s") & F.col("_n"), "both").when(F.col("_s"), "stored").otherwise("new").alias("source"))
    both.write.parquet(f"{target}/rows")
    both = spark.read.parquet(f"{target}/rows")
    both.select("term").sortWithinPartitions("term").write.text(f"{target}/text")
    write_marker(spark, f"{target}/_SUCCESS")
    return both
