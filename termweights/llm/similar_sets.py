"""Classes of similar sets, from band values of their signatures to verified links.

Sets that share a band value are candidates. A group of near copies shares many values, so candidates
are not paired all with all: first every set meets one other set of each band value, and the
links found so far are joined to components. Only sets of different components are compared after that,
large groups in chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.components import connected
from termweights.llm.shared import BROADCAST_ROWS, long_lists, small_side, stored, text_pieces, utf8

#: Gives the text number and hash (40 bits) of all distinct elements of a batch of texts.
Elements = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


#: Up to so many sets of one band are paired one by one; of more, about so many lie side by side in a
#: row, or fewer with about so many elements, while others are compared with them.
CHUNK = 64
CHUNK_ELEMENTS = 1 << 14
#: Elements that two chunks share are compared so many at a time.
COLUMNS = 1 << 14
#: Rows handed to Python at once: pairs of texts, and pairs of chunks.
PAIR_ROWS, CHUNK_ROWS = 1000, 32
#: Texts are turned into sets in pieces of so many bytes.
PIECE_BYTES = 1 << 18


def _compared(elements_of: Elements, least: float):
    """Keep pairs of texts (a, b, left, right) whose sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in text_pieces([whole], "left", PIECE_BYTES):
                for piece in text_pieces([part], "right", PIECE_BYTES):
                    sides = [elements_of(*utf8(piece.column(c))) for c in ("left", "right")]
                    keys = np.sort(np.concatenate([(row.astype(np.uint64) << np.uint64(40)) | e for row, e in sides]))
                    n = piece.num_rows
                    both = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=n)
                    sizes = sum(np.bincount(row, minlength=n) for row, _ in sides)
                    similar = (both * (1 + least) >= sizes * least - 1e-6) & (both > 0)
                    yield piece.select(["a", "b"]).filter(pa.array(similar))
    return run


def _links(pairs: DataFrame, texts: DataFrame, elements_of: Elements, least: float) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``least`` or more."""
    one, two = (texts.select(F.col("key").alias(k), F.col("text").alias(t)) for k, t in (("a", "left"), ("b", "right")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right").mapInArrow(
        _compared(elements_of, least), "a long, b long")


def _sets(texts: DataFrame, elements_of: Elements) -> DataFrame:
    """Texts (key, text) as sets: key and elements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, max_bytes=PIECE_BYTES):
            row, elements = elements_of(*utf8(piece.column("text")))
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), long_lists(elements, np.bincount(row, minlength=piece.num_rows))], ["key", "elements"])

    return texts.select("key", "text").mapInArrow(run, "key long, elements array<long>")


def _linked_parts(least: float):
    """Pairs of parts (a, b) with similar sets, from rows of two chunks of sets each."""
    def lists(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunk = column[i].values
        elements = chunk.field("elements")
        sizes = np.diff(elements.offsets.to_numpy())
        return (chunk.field("root").to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                elements.flatten().to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for i in range(batch.num_rows):
                (roots, row, own), (others, place, theirs) = (lists(batch.column(c), i) for c in ("sets", "others"))
                shared = np.intersect1d(own, theirs)
                common = np.zeros((len(roots), len(others)), np.float32)
                for at in range(0, len(shared), COLUMNS):
                    part = shared[at:at + COLUMNS]
                    common += _incidence(part, row, own, len(roots)) @ _incidence(part, place, theirs, len(others)).T
                sizes = np.bincount(row, minlength=len(roots))[:, None] + np.bincount(place, minlength=len(others))
                x, y = np.nonzero((common * (1 + least) >= sizes * least - 1e-6) & (roots[:, None] != others))
                found.append(np.unique(np.stack([roots[x], others[y]], 1), axis=0))
            links = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
    return run


def _incidence(columns: np.ndarray, row: np.ndarray, elements: np.ndarray, rows: int) -> np.ndarray:
    """Which of the sorted elements ``columns`` each set has, as a matrix of zeros and ones."""
    at = np.minimum(np.searchsorted(columns, elements), len(columns) - 1)
    has = columns[at] == elements
    matrix = np.zeros((rows, len(columns)), np.float32)
    matrix[row[has], at[has]] = 1
    return matrix


def _links_between_parts(rest: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between parts that have similar sets in one band.

    ``rest`` has band, key and root (the part), ``sets`` has key and elements. Of two sets in different
    parts one at least lies outside the band's largest part, so only those are compared with all. Sets
    of about one size lie side by side in chunks; chunks whose sizes rule out the similarity don't meet.
    """
    largest = rest.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(F.max_by("root", "n").alias("largest"))
    members = rest.select("band", "key", "root").join(stored(largest, "largest-parts"), "band").select(
        "band", "key", "root", (F.col("root") != F.col("largest")).alias("apart"))
    sized = sets.select("key", F.size("elements").alias("n"), F.floor(F.log(F.size("elements")) / -np.log(least)).alias("level"))
    members = stored(members.join(small_side(sized), "key"), "open-members")
    group = ["band", "apart", "level"]
    chunks = members.groupBy(group).agg(F.ceil(F.greatest(F.sum("n") / CHUNK_ELEMENTS, F.count(F.lit(1)) / CHUNK)).alias("chunks"))
    placed = members.join(small_side(stored(chunks, "chunk-counts")), group).withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks"))
    chunks = stored(placed.join(sets, "key").groupBy(*group, "chunk").agg(
        F.collect_list(F.struct("root", "elements")).alias("sets"), F.min("n").alias("low"), F.max("n").alias("high")), "band-chunks")
    one, two = chunks.where("apart").alias("x"), chunks.withColumnRenamed("sets", "others").alias("y")
    meet = one.join(two, "band").where(
        (F.col("x.low") * least <= F.col("y.high")) & (F.col("y.low") * least <= F.col("x.high"))
        & (~F.col("y.apart") | (F.struct("x.level", "x.chunk") <= F.struct("y.level", "y.chunk"))))
    return meet.select("sets", "others").mapInArrow(_linked_parts(least), "a long, b long").distinct()


def similar_classes(banded: DataFrame, texts_of: Callable[[DataFrame], DataFrame], elements_of: Elements,
                    least: float = 0.8) -> DataFrame:
    """Join texts to classes through links between sets of elements with similarity ``least`` or more.

    ``banded`` has key and bands, the band values of a text's signature; rows may repeat, as long as
    equal keys mean equal texts. ``texts_of`` returns key and text for a table of keys, and
    ``elements_of`` the text number and hash of all distinct elements of a batch of texts. Result:
    node and root for every key that is linked to a smaller one.
    """
    single = banded.select("key", F.explode("bands").alias("band"))
    shared = stored(single.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                    .where("low < high").select("band"), "shared-bands")
    members = stored(single.join(small_side(shared, 4 * BROADCAST_ROWS), "band").distinct(), "band-members")
    texts = stored(texts_of(stored(members.select("key").distinct(), "candidate-keys")), "candidate-texts")

    # The smallest key of a band value is as good as a random one.
    middle = stored(members.groupBy("band").agg(F.min("key").alias("middle"), F.count(F.lit(1)).alias("size")), "band-middles")
    pairs = members.join(small_side(middle), "band").where("key <> middle").select(F.col("middle").alias("a"), F.col("key").alias("b"))
    pairs = stored(pairs.distinct(), "first-pairs")
    links = stored(_links(pairs, texts, elements_of, least), "first-links", PAIR_ROWS)
    parts = connected(links)

    grouped = stored(members.join(middle.where("size > 2").select("band", "size"), "band").join(
        parts.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")), "band-parts")
    open_ = stored(grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low < high").select("band"), "open-bands")
    rest = stored(grouped.join(small_side(open_), "band"), "open-parts")
    few = rest.where(F.col("size") <= CHUNK)
    pairs_left = few.alias("x").join(few.alias("y"), "band").where("x.key < y.key and x.root <> y.root").select(
        F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _links(stored(pairs_left, "other-pairs"), texts, elements_of, least)

    rest = rest.where(F.col("size") > CHUNK)
    keys = small_side(stored(rest.select("key").distinct(), "open-keys"))
    sets = stored(_sets(texts.join(keys, "key"), elements_of), "open-sets", PAIR_ROWS)
    more = stored(more, "other-links", PAIR_ROWS).unionByName(stored(_links_between_parts(rest, sets, least), "part-links", CHUNK_ROWS))
    if more.isEmpty():
        return parts
    return connected(more.unionByName(parts.select(F.col("node").alias("a"), F.col("root").alias("b"))))
