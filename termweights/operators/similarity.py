"""Document similarity on TF-IDF vectors and term sets: cosine pairs, nearest neighbours,
near-duplicates and k-means clusters.

Most documents share some common term, so no rows are made for single meetings of two documents. Documents are
dealt into blocks; a task holds one block by term, multiplies other documents with all of it, one after the other,
and gives back only the pairs or neighbours that are asked for.
Near-duplicates use MinHash signatures and banding, again with exact verification.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small, new_run_dir
from termweights.operators.vectors import write_numbered_vocabulary

#: Terms of documents that a task holds in one block, about so many.
BLOCK_ENTRIES = 4_000_000
#: Pairs handed back to Spark at once, about so many.
ROWS = 1 << 16
#: Hashed terms that are signed at once, about so many.
SIGNED = 1 << 15
_PAIRS = "doc_a string, doc_b string, cosine double"


def unit_vectors(scores: DataFrame, doc_col: str = "doc_name") -> DataFrame:
    """``doc, term, df, w, norm``: TF-IDF scaled to unit length; zero entries and zero-norm documents dropped."""
    nz = scores.where(F.col("tfidf") != 0).select(doc_col, "term", "df", "tfidf")
    norms = nz.groupBy(doc_col).agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    return nz.join(norms, doc_col).where(F.col("norm") > 0).withColumn("w", F.col("tfidf") / F.col("norm"))


class _Block:
    """Documents held by term, in order of their names, to be multiplied with others."""

    def __init__(self, parts: list[pa.RecordBatch]):
        names = [name for part in parts for name in part.column("doc").to_pylist()]
        order = sorted(range(len(names)), key=names.__getitem__)
        self.names = [names[i] for i in order]
        self.norms = np.concatenate([part.column("norm").to_numpy() for part in parts])[order]
        place = np.empty(len(names), np.int64)
        place[order] = np.arange(len(names))
        sizes = np.concatenate([part.column("terms").value_lengths().to_numpy() for part in parts])
        terms = np.concatenate([part.column("terms").flatten().to_numpy() for part in parts])
        values = np.concatenate([part.column("values").flatten().to_numpy() for part in parts])
        docs = np.repeat(place, sizes)
        by_term = np.lexsort((docs, terms))
        terms, docs, values = terms[by_term], docs[by_term], values[by_term]
        if len(terms):  # a term given twice for a document counts with its sum
            first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])])
            terms, docs, values = terms[first], docs[first], np.add.reduceat(values, first)
        self.docs, self.values = docs, values
        self.terms, starts = np.unique(terms, return_index=True)
        self.bounds = np.append(starts, len(terms))

    def cosines(self, terms: np.ndarray, values: np.ndarray, norm: float) -> np.ndarray:
        """The cosine of one document with each of the block."""
        sums = np.zeros(len(self.names))
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        at = at[known]
        for start, end, value in zip(self.bounds[at].tolist(), self.bounds[at + 1].tolist(), values[known].tolist()):
            sums[self.docs[start:end]] += value * self.values[start:end]
        return sums / (norm * self.norms)


def _multiply(choose: Callable[[_Block, str, np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cosines of a partition's documents with its block, whose rows come first; ``choose`` picks places in the block."""
    def rows(found: list[tuple[str, list[str], np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([a for a, names, _ in found for _ in names], pa.string()),
            pa.array([b for _, names, _ in found for b in names], pa.string()),
            pa.array(np.concatenate([cosines for *_, cosines in found]))], ["doc_a", "doc_b", "cosine"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, block, found, held = [], None, [], 0
        for batch in batches:
            own = batch.column("own").to_numpy(zero_copy_only=False)
            inside = int(own.sum())
            if inside:
                parts.append(batch.slice(0, inside))
            others = batch.slice(inside)
            if not others.num_rows or not parts:
                continue
            block = block or _Block(parts)
            ends = np.cumsum(others.column("terms").value_lengths().to_numpy())
            terms, values = (others.column(c).flatten().to_numpy() for c in ("terms", "values"))
            start = 0
            for name, norm, end in zip(others.column("doc").to_pylist(), others.column("norm").to_pylist(), ends.tolist()):
                cosines = block.cosines(terms[start:end], values[start:end], norm)
                start = end
                chosen = choose(block, name, cosines)
                for at in range(0, len(chosen), ROWS):
                    some = chosen[at:at + ROWS]
                    found.append((name, [block.names[i] for i in some.tolist()], cosines[some]))
                    held += len(some)
                    if held >= ROWS:
                        yield rows(found)
                        found, held = [], 0
        if held:
            yield rows(found)

    return run


def _vectors(scores: DataFrame, doc_col: str) -> DataFrame:
    """``doc, norm, terms, values``: one stored row per document whose norm is not 0, with numbers for terms."""
    spark, path = scores.sparkSession, new_run_dir(scores.sparkSession, "vectors")
    entries = scores.where((F.col("tfidf") != 0) & F.col(doc_col).isNotNull()).select(F.col(doc_col).alias("doc"), "term", "tfidf")
    entries.write.parquet(f"{path}/entries")
    entries = spark.read.schema(entries.schema).parquet(f"{path}/entries")
    numbers = broadcast_if_small(write_numbered_vocabulary(entries, path))
    entry = F.when(F.col("index").isNotNull(), F.struct(F.col("index").cast("int").alias("index"), "tfidf"))
    vectors = entries.join(numbers, "term", "left").groupBy("doc").agg(
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"), F.sort_array(F.collect_list(entry)).alias("e")).where("norm > 0")
    vectors = vectors.select("doc", "norm", F.col("e.index").alias("terms"), F.col("e.tfidf").alias("values"))
    vectors.write.parquet(f"{path}/documents")
    return spark.read.schema(vectors.schema).parquet(f"{path}/documents")


def _compare(vectors: DataFrame, choose: Callable[[_Block, str, np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_a, doc_b, cosine``: every document against every block, each in a task of its own."""
    entries = vectors.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-entries // BLOCK_ENTRIES) or 1
    slices = -(-2 * vectors.sparkSession.sparkContext.defaultParallelism // blocks)

    def dealt(own: bool, mine: int, others: int, task: Callable[[F.Column, F.Column], F.Column]) -> DataFrame:
        part = F.pmod(F.xxhash64("doc"), F.lit(mine))
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        return vectors.select("*", F.lit(own).alias("own"), every).withColumn("task", task(part, F.col("other")).cast("int")).drop("other")

    rows = dealt(True, blocks, slices, lambda block, part: block * slices + part).unionByName(
        dealt(False, slices, blocks, lambda part, block: block * slices + part))
    rows = rows.repartitionById(blocks * slices, F.col("task")).sortWithinPartitions(F.desc("own"))
    return rows.drop("task").mapInArrow(_multiply(choose), _PAIRS)


def cosine_pairs(scores: DataFrame, threshold: float = 0.5, doc_col: str = "doc_name") -> DataFrame:
    """``doc_a, doc_b, cosine`` for every pair with ``doc_a < doc_b`` and cosine at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")

    def alike(block: _Block, name: str, cosines: np.ndarray) -> np.ndarray:
        later = bisect_right(block.names, name)
        return later + np.flatnonzero(cosines[later:] >= threshold - 1e-12)

    return _compare(_vectors(scores, doc_col), alike)


def nearest_neighbours(scores: DataFrame, k: int = 5, doc_col: str = "doc_name") -> DataFrame:
    """``doc, rank, neighbor, cosine``: each document's ``k`` most similar others (ties by name),
    padded with cosine-0 documents in name order when fewer than ``k`` share a weighted term.

    Exact: each block gives its ``k`` nearest documents, and the best of these are kept.
    """
    def nearest(block: _Block, name: str, cosines: np.ndarray) -> np.ndarray:
        own = bisect_left(block.names, name)
        if own < len(block.names) and block.names[own] == name:
            cosines[own] = 0
        near = np.flatnonzero(cosines > 0)
        if len(near) > k:
            near = near[cosines[near] >= np.partition(cosines[near], -k)[-k]]
        return near[np.lexsort((near, -cosines[near]))[:k]]

    vec = _vectors(scores, doc_col)
    rw = Window.partitionBy("doc_a").orderBy(F.col("cosine").desc(), F.col("doc_b").asc())
    top = _compare(vec, nearest).withColumn("rank", F.row_number().over(rw)).where(F.col("rank") <= k)
    per = top.groupBy("doc_a").agg(F.array_sort(F.collect_list(F.struct("rank", "doc_b", "cosine"))).alias("pos"))
    docs = vec.select(F.col("doc").alias("doc_a"))
    # At most 2k+1 names (bounded by k, not by the corpus) are needed to pad any document.
    first_names = [r[0] for r in docs.orderBy("doc_a").limit(2 * k + 1).collect()]
    smallest = F.array(*[F.lit(n) for n in first_names]) if first_names else F.array().cast("array<string>")
    j = docs.join(per, "doc_a", "left").withColumn("pos", F.coalesce("pos", F.array().cast(per.schema["pos"].dataType)))
    names = F.transform("pos", lambda s: s["doc_b"])
    pad = F.filter(smallest, lambda n: (n != F.col("doc_a")) & ~F.array_contains(names, n))
    pad = F.slice(pad, 1, F.greatest(F.lit(k) - F.size("pos"), F.lit(0)))
    padded = F.concat(F.transform("pos", lambda s: F.struct(s["doc_b"].alias("neighbor"), s["cosine"].alias("cosine"))),
                      F.transform(pad, lambda n: F.struct(n.alias("neighbor"), F.lit(0.0).alias("cosine"))))
    out = j.select("doc_a", F.posexplode(padded).alias("i", "p"))
    return out.select(F.col("doc_a").alias(doc_col), (F.col("i") + 1).cast("int").alias("rank"),
                      F.col("p.neighbor").alias("neighbor"), F.col("p.cosine").alias("cosine"))


def _band_values(bands: int, rows: int) -> Callable[[Column], Column]:
    """The hashes of a MinHash signature's bands, for arrays of hashed terms; none is empty."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, (2, bands * rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def values(sets: pa.Array) -> pa.Array:
        ends = np.cumsum(sets.value_lengths().to_numpy(), dtype=np.int64)
        hashes, starts = sets.flatten().to_numpy().view(np.uint64), np.append(0, ends)[:-1]
        found = np.zeros((len(sets), bands), np.uint64)
        at = 0
        while at < len(sets):  # a run of documents whose terms fit the processor's cache
            end = max(at + 1, int(np.searchsorted(ends, starts[at] + SIGNED, "right")))
            run = hashes[starts[at]:ends[end - 1]]
            for i, (factor, weight) in enumerate(factors.T):
                mixed = run * factor
                mixed ^= mixed >> np.uint64(32)
                mixed *= weight
                lowest = np.minimum.reduceat(mixed, starts[at:end] - starts[at])
                band = found[at:end, i // rows]
                band ^= lowest ^ (lowest >> np.uint64(29))
                band *= weight
            at = end
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(found.ravel().view(np.int64)))

    return values


def signed_sets(term_sets: DataFrame, doc_col: str = "doc_id", bands: int = 20, rows: int = 5) -> DataFrame:
    """``doc, mark, terms, bands``: one stored row per document with terms.

    ``terms`` holds the 64-bit hashes of its distinct terms in order, ``mark`` is equal for equal sets. Signatures are
    made from whole sets, so nothing but the hashes is shuffled, into however many partitions.
    """
    spark, path = term_sets.sparkSession, new_run_dir(term_sets.sparkSession, "term-sets")
    hashed = term_sets.where(F.col(doc_col).isNotNull() & F.col("term").isNotNull()).select(doc_col, F.xxhash64("term").alias("h"))
    sets = hashed.groupBy(doc_col).agg(F.sort_array(F.collect_set("h")).alias("terms"))
    sets = sets.select(doc_col, F.xxhash64("terms").alias("mark"), "terms", _band_values(bands, rows)("terms").alias("bands"))
    sets.write.parquet(path)
    return spark.read.schema(sets.schema).parquet(path)


def minhash_near_duplicates(term_sets: DataFrame, doc_col: str = "doc_id", bands: int = 20, rows: int = 5,
                            min_jaccard: float = 0.7) -> DataFrame:
    """``doc_a, doc_b, similarity``: pairs whose exact Jaccard is at least ``min_jaccard`` among
    MinHash-banding candidates. With 20 bands of 5 rows a pair at Jaccard 0.8 becomes a candidate
    with probability above 0.999.

    Equal sets are compared with others once, and their documents are paired at the end.
    """
    spark, path = term_sets.sparkSession, new_run_dir(term_sets.sparkSession, "near-duplicates")
    signed = signed_sets(term_sets, doc_col, bands, rows)
    size = F.size("terms").alias("size")
    single = signed.select("mark", size, "bands").distinct().select("mark", "size", F.posexplode("bands").alias("band", "value"))
    x, y = single.alias("x"), single.alias("y")
    alike = (F.col("x.mark") < F.col("y.mark")) & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * min_jaccard - 1e-6)
    x.join(y, ["band", "value"]).where(alike).select(F.col("x.mark").alias("a"), F.col("y.mark").alias("b")).distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{path}/pairs")

    asked = pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct()
    signed.join(asked, "mark", "left_semi").select("mark", "terms").dropDuplicates(["mark"]).write.parquet(f"{path}/sets")
    sets = spark.read.schema("mark long, terms array<long>").parquet(f"{path}/sets")
    one, two = (sets.select(F.col("mark").alias(k), F.col("terms").alias(f"s{k}")) for k in ("a", "b"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    links = pairs.join(one, "a").join(two, "b").select("a", "b", jac.cast("double").alias("similarity")).where(F.col("similarity") >= min_jaccard)

    docs = signed.select("mark", F.col(doc_col).alias("doc"))
    first, second = (docs.select(F.col("mark").alias(k), F.col("doc").alias(f"doc_{k}")) for k in ("a", "b"))
    between = links.join(first, "a").join(second, "b").select(
        F.least("doc_a", "doc_b").alias("doc_a"), F.greatest("doc_a", "doc_b").alias("doc_b"), "similarity")
    equal = first.join(second, F.col("a") == F.col("b")).where("doc_a < doc_b").select("doc_a", "doc_b", F.lit(1.0).alias("similarity"))
    return between.unionByName(equal)


def kmeans(scores: DataFrame, k: int = 20, doc_col: str = "doc_name", max_rounds: int | None = None) -> DataFrame:
    """``doc, cluster``: Lloyd's algorithm on unit TF-IDF vectors, run until no assignment changes,
    so the result is a fixed point (centroid = mean of members; each document in the cluster whose
    centroid is nearest, ties to the smaller number). Starts from the ``k`` documents with the
    smallest name hash. Vectors and centroids stay as sparse (id, term, value) rows."""
    vec = unit_vectors(scores, doc_col).select(doc_col, "term", "w").checkpoint()
    docs = vec.select(doc_col).distinct()
    seeds = docs.withColumn("_h", F.xxhash64(doc_col)).orderBy("_h", doc_col).limit(k)
    seeds = seeds.select(doc_col, (F.row_number().over(Window.orderBy("_h", doc_col)) - 1).cast("int").alias("cluster"))
    cent = vec.join(seeds, doc_col).select("cluster", "term", F.col("w").alias("c")).checkpoint()
    assign = None
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        cnorm = cent.groupBy("cluster").agg(F.sum(F.col("c") * F.col("c")).alias("cn"))
        # One row per non-empty cluster: at most k rows reach the driver.
        norms = sorted((r["cn"], r["cluster"]) for r in cnorm.collect())
        order = F.array(*[F.struct(F.lit(float(cn)).alias("cn"), F.lit(int(c)).alias("cluster")) for cn, c in norms])
        dots = vec.join(cent, "term").groupBy(doc_col, "cluster").agg(F.sum(F.col("w") * F.col("c")).alias("dot"))
        cand = dots.join(cnorm, "cluster").select(doc_col, "cluster", (F.col("cn") - 2 * F.col("dot")).alias("v"))
        best = cand.groupBy(doc_col).agg(F.min(F.struct("v", "cluster")).alias("b"), F.collect_set("cluster").alias("seen"))
        free = F.filter(order, lambda s: ~F.array_contains(F.col("seen"), s["cluster"]))
        alt = F.when(F.size(free) > 0, F.struct(free[0]["cn"].alias("v"), free[0]["cluster"].alias("cluster")))
        choice = F.when(alt.isNull() | (F.col("b") <= alt), F.col("b")).otherwise(alt)
        new = docs.join(best, doc_col, "left").select(
            doc_col, F.coalesce(choice["cluster"], order[0]["cluster"]).alias("cluster")).checkpoint()
        if assign is not None:
            moved = new.join(assign.withColumnRenamed("cluster", "_old"), doc_col).where(F.col("cluster") != F.col("_old")).limit(1).count()
            if moved == 0:
                return new
        assign = new
        sizes = assign.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"))
        cent = (vec.join(assign, doc_col).groupBy("cluster", "term").agg(F.sum("w").alias("s"))
                .join(sizes, "cluster").select("cluster", "term", (F.col("s") / F.col("m")).alias("c"))).checkpoint()
    return assign
