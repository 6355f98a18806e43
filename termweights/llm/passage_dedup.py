"""Removal of repeated passages by Rabin-Karp hashes of word windows.

A passage is repeated when a window of ``size`` words also starts earlier: in a document with a
smaller id, or earlier in the same one. Most windows occur once, and counting them all would move
several times the text. Each window therefore names an anchor, the smallest hash among its short
inner grams. Equal windows have equal anchors, so windows whose anchor occurs once in the corpus are
unique and stay at home; the others are counted by their full hash. Words that a repeated window
covers form the removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.hashing import range_hashes, window_hashes, word_hashes
from termweights.llm.shared import nulls_last, small_side, stored, text_mark, text_pieces, utf8

WINDOW = 20
GRAM = 6
#: Names a document: its id, and a hash of the text where several documents share the id.
KEY = ["id", "mark"]


def _anchors(words: np.ndarray, rows: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the batch: its row, its first word and the first word of its anchor gram."""
    grams, _, gram_first = window_hashes(words, rows, gram)
    by_word = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    by_word[gram_first] = grams
    counts = np.maximum(np.diff(rows) - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(rows[:-1], counts)
    if not len(row):
        return row, first, first
    # The smallest gram of each run of `span` grams, by doubling; of equal ones the first.
    span, reach = size - gram + 1, 1
    best = np.arange(len(words))

    def lower(shift: int) -> np.ndarray:
        left, right = best[:len(best) - shift], best[shift:]
        return np.where(by_word[right] < by_word[left], right, left)

    while reach * 2 <= span:
        best, reach = lower(reach), reach * 2
    if reach < span:
        best = lower(span - reach)
    return row, first, best[first]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _of(piece: pa.RecordBatch, row: np.ndarray) -> list[pa.Array]:
    """The keys of the documents that hold each of ``row``."""
    return [_long(np.asarray(piece.column(c))[row]) for c in KEY]


def _anchor_rows(size: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words, rows = word_hashes(*utf8(piece.column("text")))
            row, _, anchor = _anchors(words, rows, size, gram)
            if not len(row):
                continue
            new = np.ones(len(row), bool)
            new[1:] = (anchor[1:] != anchor[:-1])
            row, anchor = row[new], anchor[new]
            values = range_hashes(words, anchor, anchor + gram)
            yield pa.RecordBatch.from_arrays(
                [_long(values), *_of(piece, row), pa.array((anchor - rows[row]).astype(np.int32))], ["anchor", *KEY, "at"])
    return run


def _open_windows(words, rows, single, size, gram):
    """Row and first word of the windows whose anchor occurs more than once."""
    row, first, anchor = _anchors(words, rows, size, gram)
    lists = single.fill_null([]) if single.null_count else single
    unique = np.zeros(len(words), bool)
    starts = np.repeat(rows[:-1], np.diff(np.asarray(lists.offsets)))
    at = np.asarray(lists.flatten()) + starts
    unique[at[at < len(words)]] = True
    mask = ~unique[anchor]
    return row[mask], first[mask]


def _window_rows(size: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(_unpacked(batches)):
            words, rows = word_hashes(*utf8(piece.column("text")))
            row, first = _open_windows(words, rows, piece.column("single"), size, gram)
            if len(row):
                yield pa.RecordBatch.from_arrays(
                    [_long(range_hashes(words, first, first + size)), *_of(piece, row),
                     pa.array((first - rows[row]).astype(np.int32))], ["window", *KEY, "at"])
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes with their size, so that shuffles carry less."""
    for piece in text_pieces(batches):
        data, offsets = utf8(piece.column("text"))
        raw = data.tobytes()
        packed = [pa.compress(raw[a:b], "zstd", asbytes=True) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [*map(piece.column, KEY), pa.array(packed, pa.binary()), pa.array(np.diff(offsets))], [*KEY, "packed", "size"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            texts = [pa.decompress(p, n, "zstd", asbytes=True) if n else b""
                     for p, n in zip(batch.column("packed").to_pylist(), batch.column("size").to_pylist())]
            others = [c for c in batch.schema.names if c not in ("packed", "size")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.large_string())],
                                             [*others, "text"])


def _remove(size: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(_unpacked(batches)):
            data, offsets = utf8(piece.column("text"))
            words, rows = word_hashes(data, offsets)
            row, first = _open_windows(words, rows, piece.column("single"), size, gram)
            earliest = piece.column("earliest")
            earliest = earliest.fill_null([]) if earliest.null_count else earliest
            keep = np.zeros(len(words) + 1, bool)
            at = np.asarray(earliest.flatten()) + np.repeat(rows[:-1], np.diff(np.asarray(earliest.offsets)))
            keep[at[at < len(words)]] = True
            repeated = first[~keep[first]]
            cover = np.zeros(len(words) + 1, np.int64)
            cover[repeated] += 1
            cover[repeated + size] -= 1
            kept = np.cumsum(cover[:-1]) == 0
            raw = data.tobytes()
            texts = [b" ".join(compress(raw[a:b].split(), kept[i:j].tolist()))
                     for a, b, i, j in zip(offsets[:-1], offsets[1:], rows[:-1], rows[1:])]
            n = np.diff(rows)
            left = np.diff(np.concatenate([[0], np.cumsum(kept)])[rows])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), _long(n), _long(n - left), pa.array(texts, pa.string())],
                ["id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts earlier.

    ``docs`` has id (long) and text; words are runs of characters other than ASCII white space.
    Windows are judged on the input. Result: id, n_words, n_removed and text, the kept words joined
    by single spaces. Null texts have no words. A null id counts as the largest. Different texts that
    share an id, null included, are documents of their own, in the order of a hash of their texts; rows
    that share id and text are one document given more than once and have equal results. Other columns
    are ignored.
    """
    docs = docs.select(nulls_last("id").alias("id"), "text")
    # Only where ids repeat does the hash of the text have to tell documents apart.
    shared = stored(docs.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-ids")
    docs = docs.join(small_side(shared), "id", "left").select(
        "id", F.when(F.col("n") > 1, text_mark("text")).otherwise(0).alias("mark"), "text")
    anchors = docs.mapInArrow(_anchor_rows(size, gram), "anchor long, id long, mark long, at int")
    place = F.struct(*KEY, "at")
    single = (anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in (*KEY, "at")])
              .where("n = 1").groupBy(KEY).agg(F.collect_list("at").alias("single")))
    single = stored(single, "single-anchors")
    packed = docs.mapInArrow(_pack, "id long, mark long, packed binary, size long")
    windows = packed.join(single, KEY, "left").mapInArrow(_window_rows(size, gram), "window long, id long, mark long, at int")
    earliest = stored(windows.groupBy("window").agg(F.min(place).alias("first")).select("first.*")
                      .groupBy(KEY).agg(F.collect_list("at").alias("earliest")), "first-windows")
    known = single.join(earliest, KEY, "full")
    kept = packed.join(known, KEY, "left").mapInArrow(
        _remove(size, gram), "id long, n_words long, n_removed long, text string")
    return kept.withColumn("id", F.nullif("id", F.lit(2**63 - 1)))
