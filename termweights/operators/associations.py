"""Terms that share documents more often than chance explains.

Two terms meet in very many documents, so no rows are made for single meetings. Documents are dealt into
blocks; a task adds up how many documents of its block each two terms share, and only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small
from termweights.operators.vectors import write_numbered_vocabulary

#: Documents dealt to one task, at most about so many.
BLOCK_DOCS = 10_000
#: Sums handed back to Spark at once, about so many.
ROWS = 1 << 18
_SUMS = "a long, a_docs long, b long, b_docs long, both long"


def _shared_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for each two terms of a block, from one ascending list of term numbers per document."""
    names = [field.split()[0] for field in _SUMS.split(", ")]

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(found, axis=1)], names)

    for batch in batches:
        sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        terms, at = np.unique(batch.column("terms").flatten().to_numpy(), return_inverse=True)
        docs = np.zeros(len(terms), np.int64)
        docs[at] = batch.column("docs").flatten().to_numpy()
        end = np.repeat(np.cumsum(sizes), sizes)
        order = np.argsort(at, kind="stable")
        bounds = np.searchsorted(at[order], np.arange(len(terms) + 1))
        found, held = [], 0
        for a in range(len(terms)):
            # All terms that follow this one in its documents.
            places = order[bounds[a]:bounds[a + 1]]
            behind = end[places] - places - 1
            follow = np.repeat(places + 1 - np.cumsum(behind) + behind, behind) + np.arange(behind.sum())
            both = np.bincount(at[follow])
            b = np.flatnonzero(both)
            found.append(np.stack([np.full(len(b), terms[a]), np.full(len(b), docs[a]), terms[b], docs[b], both[b]]))
            held += len(b)
            if held >= ROWS:
                yield rows(found)
                found, held = [], 0
        if held:
            yield rows(found)


def association_strength(both: Column, a: Column, b: Column, n: Column) -> Column:
    """Log-likelihood ratio of two terms found in ``a`` and ``b`` of ``n`` documents, ``both`` of them shared."""
    a, b, n, both = (c.cast("double") for c in (a, b, n, both))
    cells = [(both, a * b), (a - both, a * (n - b)), (b - both, (n - a) * b), (n - a - b + both, (n - a) * (n - b))]
    return 2 * sum((F.when(seen > 0, seen * F.ln(seen * n / F.nullif(chance, F.lit(0.0)))).otherwise(0.0)
                    for seen, chance in cells), F.lit(0.0))


def associated_terms(held: DataFrame, path: str, best: int = 10, least: int = 3, doc_col: str = "doc_name") -> DataFrame:
    """``term, rank, associated, both, strength``: for each term the ``best`` others most strongly tied to it.

    ``held`` names the terms of each document (repeats count once, rows with a null are left out). Two
    terms are tied when they share at least ``least`` documents and more than chance would give them.
    Strengths are rounded to 6 decimals; ties go to the term first in code-point order. A document's
    terms travel as one row: a frequency cut of 0.04 percent leaves it no more than 3,750 of them.
    Intermediate tables are written below ``path``.
    """
    spark = held.sparkSession
    held = held.where(F.col(doc_col).isNotNull() & F.col("term").isNotNull()).select(doc_col, "term").distinct()
    held.write.parquet(f"{path}/held")
    held = spark.read.schema(held.schema).parquet(f"{path}/held")
    n = held.select(F.count_distinct(doc_col)).first()[0]
    common = held.groupBy("term").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= least)
    numbers = write_numbered_vocabulary(common, path)
    common.join(numbers, "term").write.parquet(f"{path}/common-terms")
    common = spark.read.schema("term string, docs long, index long").parquet(f"{path}/common-terms")

    blocks = max(spark.sparkContext.defaultParallelism, -(-n // BLOCK_DOCS))
    lists = held.join(broadcast_if_small(common), "term").repartition(blocks, doc_col).groupBy(doc_col).agg(
        F.sort_array(F.collect_list(F.struct("index", "docs"))).alias("e"))
    sums = lists.select(F.col("e.index").alias("terms"), F.col("e.docs").alias("docs")).mapInArrow(_shared_documents, _SUMS)
    pairs = sums.groupBy("a", "a_docs", "b", "b_docs").agg(F.sum("both").alias("both"))
    wide = [F.col(c).cast("decimal(18,0)") for c in ("a_docs", "b_docs", "both")]
    pairs = pairs.where((F.col("both") >= least) & (wide[2] * F.lit(n).cast("decimal(18,0)") > wide[0] * wide[1]))
    strength = F.round(association_strength(F.col("both"), F.col("a_docs"), F.col("b_docs"), F.lit(n)), 6)
    sides = F.array(F.struct(F.col("a").alias("index"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("index"), F.col("a").alias("other")))
    ranked = pairs.select("both", strength.alias("strength"), F.explode(sides).alias("side")).select("side.*", "both", "strength")
    order = Window.partitionBy("index").orderBy(F.desc("strength"), "other")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = broadcast_if_small(common.select("term", "index"))
    others = names.select(F.col("term").alias("associated"), F.col("index").alias("other"))
    return ranked.join(names, "index").join(others, "other").select("term", "rank", "associated", "both", "strength")
