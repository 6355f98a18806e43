"""Bounded-memory estimates over kept counts: document frequency, vocabulary size, top terms and
document-length quantiles.

All are single aggregates with fixed-size state per group (a counter, a HyperLogLog++ sketch or a
quantile summary), merged across partitions, so none collects terms or documents in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_document_frequency(kept: DataFrame) -> DataFrame:
    """``term, df_est``: kept rows are unique per (document, term), so a per-term counter with
    partial aggregation is exact and needs one long of state per term, spilled when needed."""
    return kept.where(F.col("n") > 0).groupBy("term").agg(F.count(F.lit(1)).alias("df_est"))


def approx_vocabulary_size(kept: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``terms_est``: distinct kept terms by HyperLogLog++ with relative standard deviation ``rsd``."""
    return kept.agg(F.approx_count_distinct("term", rsd).cast("long").alias("terms_est"))


def approx_top_terms_by_df(kept: DataFrame, k: int = 100) -> DataFrame:
    """``term, df_est``: the ``k`` terms found in the most documents (per-partition top-k, then merged)."""
    dfs = approx_document_frequency(kept)
    return dfs.orderBy(F.col("df_est").desc(), F.col("term")).limit(k)


def approx_length_quantiles(lengths: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``q, value_est``: quantiles of ``doc_len`` (one row per document), each an observed value
    whose rank error is at most 1/accuracy of the number of documents."""
    est = lengths.agg(F.percentile_approx("doc_len", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value_est"))
    return est.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.value_est").cast("long").alias("value_est"))
