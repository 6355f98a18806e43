"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards by hash of their id, and each shard builds a ball tree. A node's upper
bound for a query is its centre's product plus its radius times the query's length; nodes are visited
by falling bound and skipped once the bound is below the query's current k-th score. Queries first
search one shard; the k-th score found there goes with them to all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.shared import stored

LEAF = 64
SHARD_VECTORS = 20_000
BLOCK_QUERIES = 5_000
NO_ID = 2**63 - 1


class BallTree:
    """A ball tree over the rows of a matrix of whole numbers."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.points[rows]
        centre = points.mean(0)
        away = np.sqrt(((points - centre) ** 2).sum(1))
        number = len(self.nodes)
        self.nodes.append((centre, float(away.max()), rows, -1, -1))
        if len(rows) > LEAF and away.max() > 0:
            # Split halfway along the line between two points that lie far apart.
            one = points[away.argmax()]
            side = points @ (points[((points - one) ** 2).sum(1).argmax()] - one)
            half = np.argsort(side, kind="stable")
            cut = len(rows) // 2
            left, right = self._build(rows[np.sort(half[:cut])]), self._build(rows[np.sort(half[cut:])])
            self.nodes[number] = (centre, float(away.max()), None, left, right)
        return number

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best rows of each query but those with its own id; -inf fills what is missing.

        ``least`` holds scores below which a row cannot count any more.
        """
        self.queries, self.query_ids = queries, ids
        self.lengths = np.sqrt((queries**2).sum(1))
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), NO_ID)
        self.least = least.copy()
        self._visit(0, np.arange(len(queries)))
        return self.found, self.scores

    def _bound(self, node: int, who: np.ndarray) -> np.ndarray:
        centre, radius = self.nodes[node][:2]
        bound = self.queries[who] @ centre + self.lengths[who] * radius
        return bound + 1e-9 * np.abs(bound) + 1e-6

    def _visit(self, node: int, who: np.ndarray) -> None:
        who = who[self._bound(node, who) >= self.least[who]]
        if not len(who):
            return
        _, _, rows, left, right = self.nodes[node]
        if rows is None:
            first = self._bound(left, who) >= self._bound(right, who)
            self._visit(left, who[first])
            self._visit(right, who)
            self._visit(left, who[~first])
            return
        for start in range(0, len(rows), 4 * LEAF):  # leaves of equal points can be large
            part = rows[start:start + 4 * LEAF]
            scores = self.queries[who] @ self.points[part].T
            scores[self.query_ids[who][:, None] == self.ids[part]] = -np.inf
            better = np.flatnonzero((scores >= self.least[who][:, None]).any(1))
            at = who[better]
            scores = np.concatenate([self.scores[at], scores[better]], 1)
            ids = np.concatenate([self.found[at], np.broadcast_to(self.ids[part], (len(at), len(part)))], 1)
            order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
            self.scores[at] = np.take_along_axis(scores, order, 1)
            self.found[at] = np.take_along_axis(ids, order, 1)
            self.least[at] = np.maximum(self.least[at], self.scores[at, -1])


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """Components as ``floor(scale * x)``. Rows with a null id or a null, empty or non-finite vector
    are left out. ``table`` has id and vector; the result too."""
    wide = F.transform("vector", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("id").isNotNull() & (F.size("vector") > 0)).where(sound)
            .select("id", F.transform(wide, lambda x: F.floor(x * scale)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query, but for its own id.

    Both tables have id and vector (whole numbers whose products stay below 2**53). Ties go to the
    smaller id; fewer than k rows come back when there are fewer vectors. Only vectors of the same
    length are compared. Rows that share an id are all candidates. Result: query_id, rank, vec_id, score.
    """
    spark = vectors.sparkSession
    vectors, queries = stored(vectors.select("id", "vector"), "search-vectors"), stored(
        queries.select("id", "vector"), "search-queries")
    n = vectors.count()
    shards = max(-(-n // SHARD_VECTORS), min(8 * spark.sparkContext.defaultParallelism, -(-n // 256)), 1)
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    keys = [F.size("vector").alias("width"), "shard", "block"]
    dealt = vectors.select("id", "vector", home.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = dealt.select("id", "vector", *keys)
    asked = queries.withColumn("home", home).withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        tree = BallTree(left.id.to_numpy(), np.stack(left.vector.to_numpy()).astype(float))
        least = right.least.fillna(-np.inf).to_numpy(float)
        found, scores = tree.search(right.id.to_numpy(), np.stack(right.vector.to_numpy()).astype(float), least, k)
        row, place = np.nonzero((scores > -np.inf) & (scores >= least[:, None]))
        return pd.DataFrame({"query_id": right.id.to_numpy()[row], "vec_id": found[row, place],
                             "score": scores[row, place].astype(np.int64)})

    def over(asked: DataFrame) -> DataFrame:
        asked = asked.select("id", "vector", "least", *keys)
        hits = dealt.groupBy("width", "shard", "block").cogroup(asked.groupBy("width", "shard", "block"))
        return stored(hits.applyInPandas(search, "query_id long, vec_id long, score long"), "search-hits")

    first = over(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("double")))
    kth = (first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
           .where(F.col("n") >= k).select(F.col("query_id").alias("id"), F.col("least").cast("double")))
    others = F.explode(F.expr(f"filter(sequence(0, {shards - 1}), s -> s <> home)")).alias("shard")
    rest = over(asked.join(kth, "id", "left").select("id", "vector", "block", "least", others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
