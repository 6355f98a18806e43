"""Whitening of embeddings: uncorrelated components of unit variance.

The scatter of the centred vectors is summed in Spark; what is left has one row and column for each
dimension. A Cholesky factorisation that always takes the largest remaining variance first gives a
triangular factor. Plane rotations make the factor's columns orthogonal without forming a product
again; the squared lengths of the columns are then the eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from termweights.llm.shared import stored

#: Vectors are worked on so many at a time.
BLOCK_ROWS = 4096


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == scatter``, triangular once its rows are put in pivot order.

    It has one column for each independent direction; what is left of the variances after the last
    one is rounding.
    """
    left = scatter.diagonal().copy()
    least = len(left) * np.finfo(float).eps * max(left.max(initial=0), 0)
    factor = np.zeros((len(left), 0))
    open_ = np.ones(len(left), bool)
    while open_.any():
        pivot = int(np.where(open_, left, -np.inf).argmax())
        if left[pivot] <= least:
            break
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[~open_] = 0
        open_[pivot] = False
        factor = np.column_stack([factor, column])
        left -= column**2
    return factor


def _pairings(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``n`` columns in rounds of disjoint ones, as in a tournament."""
    players = np.arange(n + n % 2)
    for _ in range(len(players) - 1):
        a, b = players[:len(players) // 2], players[:len(players) // 2 - 1:-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        players = np.concatenate([players[:1], np.roll(players[1:], 1)])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to each other (one-sided Jacobi)."""
    factor = factor.copy()
    small = 4 * np.finfo(float).eps
    for _ in range(sweeps):
        turned = False
        for a, b in _pairings(factor.shape[1]):
            x, y = factor[:, a], factor[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            todo = np.abs(xy) > small * np.sqrt(xx * yy)
            if not todo.any():
                continue
            turned = True
            half = (yy[todo] - xx[todo]) / (2 * xy[todo])
            tangent = np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            x, y = x[:, todo], y[:, todo]
            factor[:, a[todo]], factor[:, b[todo]] = cosine * x - sine * y, sine * x + cosine * y
        if not turned:
            break
    return factor


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, falling, and unit eigenvectors as columns; those of zero are left out."""
    factor = orthogonal_columns(pivoted_cholesky(scatter))
    values = (factor**2).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], factor[:, order] / np.sqrt(values[order])


def _blocks(batches: Iterator[pa.RecordBatch], column: str = "vector") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Arrow batches in pieces, with the vectors of each as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            piece = batch.slice(start, BLOCK_ROWS)
            yield piece, piece.column(column).flatten().to_numpy(zero_copy_only=False).reshape(piece.num_rows, -1)


def _entry_sums(vectors: DataFrame, width: int, centre: np.ndarray, column: str = "vector") -> np.ndarray:
    """The products of all pairs of centred dimensions, summed over all rows."""
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, rows in _blocks(batches, column):
            rows = rows - centre
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["entry", "value"])

    found = vectors.select(column).mapInArrow(run, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).toPandas()
    scatter = np.zeros((width, width))
    at = found.entry.to_numpy()
    scatter[upper[0][at], upper[1][at]] = found.value
    return np.triu(scatter) + np.triu(scatter, 1).T


def _squares(away: np.ndarray, n: int, rest: list[int]) -> list[int]:
    """The sum of ``(n * away - rest)**2`` over each row, exact at any size."""
    largest = n * (int(np.abs(away).max(initial=0)) + 1)
    if largest**2 * len(rest) < 2**63:
        return (((n * away - np.array(rest, np.int64)) ** 2).sum(1)).tolist()
    return [sum((n * x - r) ** 2 for x, r in zip(row, rest)) for row in away.tolist()]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their strongest principal components, each scaled to a variance of one.

    ``vectors`` has id and vector, an array of whole numbers below 2**52, none of them null and all of one length
    (other lengths raise an error), and may have other columns, which stay. Repeated rows count each time.
    Result: one row for each vector with

    * n: the number of vectors,
    * deviation: n**2 times its squared distance from the mean, exact (null beyond 38 digits),
    * whitened: its values on up to ``components`` components, strongest first. Components without any
      variance are left out, so equal vectors have an empty array,
    * explained: each component's share of the whole variance,
    * identity_error: how far the covariance of all whitened values is from the identity at most.

    An empty table gives an empty one.
    """
    vectors = stored(vectors, "whitening-vectors")
    sums = vectors.select(F.posexplode("vector").alias("dimension", "x")).groupBy("dimension").agg(
        F.count("x").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect()
    n, width = (sums[0].n, len(sums)) if sums else (0, 0)
    if any(s.n != n for s in sums) or vectors.where(F.size("vector") != width).limit(1).count():
        raise ValueError("vectors to whiten must all have the same length")
    # The mean is split into a whole part, which is taken off exactly, and the rest.
    whole = np.array([int(s.total) // n for s in sums], np.int64)
    rest = [int(s.total) % n for s in sums]
    mean = np.array([r / n for r in rest])
    scatter = _entry_sums(vectors.select(F.col("vector")), width, whole + mean) if n else np.zeros((0, 0))
    values, directions = principal_components(scatter)
    explained = (values / scatter.trace())[:components].tolist()
    scale = directions[:, :components] / np.sqrt(values[:components] / max(n, 1))

    schema = vectors.drop("vector", "n", "deviation", "whitened").schema.add("deviation", "string").add("whitened", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, rows in _blocks(batches):
            away = rows - whole
            projected = (away - mean) @ scale
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * scale.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(c) for c in schema.names[:-2]], pa.array([str(x) for x in _squares(away, n, rest)]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.ravel()))], schema.names)

    done = stored(vectors.mapInArrow(run, schema), "whitened-vectors")
    error = 0.0
    if scale.shape[1]:
        centre = np.array(done.agg(*[F.avg(F.col("whitened")[i]) for i in range(scale.shape[1])]).first())
        covariance = _entry_sums(done, scale.shape[1], centre, "whitened") / n
        error = float(np.abs(covariance - np.eye(scale.shape[1])).max())
    return done.withColumns({
        "n": F.lit(n).cast("long"), "deviation": F.expr("try_cast(deviation as decimal(38,0))"),
        "explained": F.array(*map(F.lit, explained)).cast("array<double>"), "identity_error": F.lit(error)})
