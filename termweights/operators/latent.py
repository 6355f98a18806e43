"""Latent dimensions of documents: a truncated singular value decomposition of their term vectors.

The matrix of documents and terms stays a table of entries. A block of vectors is multiplied with it by
a join and a sum, to the terms and back to the documents, and every product becomes a new part of a
basis. Spark holds the basis; only the products of its columns with each other, a small square
matrix, come to the driver, which finds the strongest directions in them. The basis grows until the
strengths stand still.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from termweights.config import new_run_dir
from termweights.operators.similarity import unit_vectors

#: Vectors beyond the wanted ones in each block; they speed up the last wanted ones.
SPARE = 12
#: Parts of a block that the basis holds already but for such a share are rounding.
LEAST_NEW = 1e-6
#: Weaker dimensions are none.
LEAST_STRENGTH = 1e-6


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "latent")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _times(entries: DataFrame, block: DataFrame, key: str, other: str, width: int) -> DataFrame:
    """Multiply the matrix with a block (key, x) of ``width`` vectors: other, x."""
    sums = [F.sum(F.col("w") * F.col("x")[i]).alias(f"x{i}") for i in range(width)]
    return entries.join(block, key).groupBy(other).agg(*sums).select(other, F.array(*[f"x{i}" for i in range(width)]).alias("x"))


def _products(rows: DataFrame, *columns: str) -> np.ndarray:
    """The products of all pairs of vectors, which lie side by side in the arrays of ``columns``."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for part in parts:
            if len(part):
                matrix = _matrix(part, columns)
                total = matrix.T @ matrix + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    found = rows.select(*columns).mapInPandas(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    size = int(np.sqrt(len(found)))
    return found.sort_values("at").value.to_numpy().reshape(size, size)


def _matrix(part: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.hstack([np.stack(part[c].to_numpy()) for c in columns])


def _combined(rows: DataFrame, columns: Sequence[str], matrix: np.ndarray, name: str) -> DataFrame:
    """``rows`` with a further column of vectors, combined from those in ``columns``."""
    names = rows.columns

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part[names].assign(**{name: list(_matrix(part, columns) @ matrix)})

    return rows.mapInPandas(run, rows.select("*").schema.add(name, ArrayType(DoubleType())))


def _independent(products: np.ndarray, scale: float) -> np.ndarray:
    """Combinations of vectors with these products that are orthogonal and of length one, without near-zero ones."""
    values, vectors = np.linalg.eigh((products + products.T) / 2)
    real = values > LEAST_NEW**2 * scale
    return vectors[:, real] / np.sqrt(values[real])


def _strongest(inside: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strengths of a basis with products ``own``, falling, and the combinations of it that have them."""
    frame = _independent(own, own.trace())
    inside = frame.T @ inside @ frame
    values, vectors = np.linalg.eigh((inside + inside.T) / 2)
    return np.sqrt(np.maximum(values[::-1], 0)), frame @ vectors[:, ::-1]


def latent_vectors(scores: DataFrame, dimensions: int = 20, doc_col: str = "doc_name", tolerance: float = 1e-9,
                   most_blocks: int = 30) -> DataFrame:
    """``doc, dimension, strength, value``: documents in the strongest latent dimensions of their TF-IDF vectors.

    Vectors are scaled to length one; documents without any weight are left out. Dimensions are the largest
    singular values (strength) with their right singular vectors, from 1 on; value is the document's vector
    projected on the singular vector. Fewer dimensions come back when the vectors span no more. The sign
    of a dimension is open. The search ends when no strength changes by more than ``tolerance`` of the largest.
    """
    entries = _stored(unit_vectors(scores, doc_col).select(F.col(doc_col).alias("doc"), "term", "w"))
    new = dimensions + SPARE
    # Any start will do; hashes give the same one in every run.
    start = F.array(*[F.xxhash64("doc", F.lit(i)) / 2.0**63 for i in range(new)])
    rows = _stored(entries.select("doc").distinct().select("doc", start.alias("x"), F.array().cast("array<double>").alias("y")))
    strengths = np.zeros(0)
    for _ in range(most_blocks if not rows.isEmpty() else 0):
        # The newest block goes to the terms and back.
        there = _stored(_times(entries, rows.select("doc", F.slice("x", -new, new).alias("x")), "doc", "term", new))
        back = _times(entries, there, "term", "doc", new).withColumnRenamed("x", "back")
        rows = _stored(rows.join(back, "doc").select("doc", "x", F.concat("y", "back").alias("y")))
        products = _products(rows, "x", "y")
        size = len(products) // 2
        own, inside, outer = products[:size, :size], products[:size, size:], products[size:, size:]
        before, (strengths, directions) = strengths, _strongest(inside, own)
        if len(before) and np.abs(strengths[:dimensions] - np.resize(before, len(strengths))[:dimensions]).max() <= tolerance * strengths[0]:
            break
        # What the block brought back that the basis lacks extends the basis.
        known = np.linalg.lstsq(own, inside[:, -new:], rcond=None)[0]
        fresh = _independent(outer[-new:, -new:] - inside[:, -new:].T @ known, outer[-new:, -new:].trace())
        if not fresh.shape[1]:
            break
        added = np.vstack([-known @ fresh, np.zeros((size - new, fresh.shape[1])), fresh])
        rows = _stored(_combined(rows, ["x", "y"], added, "more").select("doc", F.concat("x", "more").alias("x"), "y"))
        new = fresh.shape[1]
    if not len(strengths):
        return scores.select(doc_col, F.lit(1).alias("dimension"), F.lit(0.0).alias("strength"), F.lit(0.0).alias("value")).limit(0)

    # The strongest directions go to the terms and back once more, where they are separated exactly.
    directions = directions[:, :dimensions + SPARE]
    width = directions.shape[1]
    chosen = _combined(rows.select("doc", F.slice("x", 1, len(directions)).alias("basis")), ["basis"], directions, "x").drop("basis")
    right = _stored(_times(entries, _stored(chosen), "doc", "term", width))
    placed = _stored(_times(entries, right, "term", "doc", width))
    strengths, directions = _strongest(_products(placed, "x"), _products(right, "x"))
    strengths = strengths[:dimensions][strengths[:dimensions] >= LEAST_STRENGTH]
    final = _combined(placed, ["x"], directions[:, :len(strengths)], "values")
    strength = F.array(*map(F.lit, strengths.tolist()))
    return final.select(F.col("doc").alias(doc_col), F.posexplode("values").alias("at", "value")).select(
        doc_col, (F.col("at") + 1).cast("int").alias("dimension"), F.get(strength, "at").alias("strength"), "value")
