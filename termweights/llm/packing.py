"""Training sequences by concatenating documents and cutting the result.

Two passes of sums give every document its place in one long row of tokens: each partition adds up its
own tokens, and the totals of the partitions before it say where it starts. The row is then cut into
windows of equal length; every piece of a document keeps the window it lies in and its place there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.byte_bpe import Vocabulary, _binary, _vocabulary
from termweights.llm.running_totals import before_slab
from termweights.llm.shared import stored, text_pieces, utf8

#: Ids are little-endian unsigned 32-bit numbers.
ID_BYTES = 4


def encode_with_specials(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray,
                         special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts, in which the strings of special tokens stand for those tokens; offsets of the texts."""
    raw = data.tobytes()
    found = []
    for token, number in special.items():
        at = raw.find(token)
        while at >= 0:
            end = at + len(token)
            if end <= offsets[np.searchsorted(offsets, at, "right")]:
                found.append((at, end, number))
                at = end - 1
            at = raw.find(token, at + 1)
    if not found:
        return vocabulary.encode(data, offsets)
    # Texts are encoded in parts; a special token's own part is replaced by its id.
    starts, ends, numbers = np.array(found, np.int64).T
    parts = np.unique(np.concatenate([offsets, starts, ends]))
    ids, at = vocabulary.encode(data, parts)
    sizes = np.diff(at)
    part = np.searchsorted(parts, starts)
    sizes[part] = 1
    new = np.cumsum(np.append(0, sizes))
    keep = np.ones(len(ids), bool)
    for p in part:
        keep[at[p] + 1:at[p + 1]] = False
    ids = ids[keep]
    ids[new[part]] = numbers
    return ids, new[np.searchsorted(parts, offsets)]


def token_rows(docs: DataFrame, ranks: bytes, end: int, special: dict[bytes, int]) -> DataFrame:
    """Texts as ids with ``end`` behind each, and their places in their partition.

    Adds ids, slab (the partition) and before (tokens of earlier documents in it) to ``docs``.
    """
    docs = docs.drop("ids", "slab", "before")
    schema = docs.drop("text").schema.add("ids", "binary").add("slab", "long").add("before", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, slab, before = _vocabulary(ranks), TaskContext.get().partitionId(), 0
        for piece in text_pieces(batches):
            ids, offsets = encode_with_specials(vocabulary, *utf8(piece.column("text")), special)
            ids = np.insert(ids, offsets[1:], end)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(c) for c in schema.names[:-3]], _binary(ids.astype("<u4").view(np.uint8), ID_BYTES * offsets),
                 pa.array(np.full(piece.num_rows, slab, np.int64)), pa.array(before + offsets[:-1])], schema.names)
            before += int(offsets[-1])

    return docs.mapInArrow(run, schema)


def window_edges(total: int, length: int) -> np.ndarray:
    """Where windows begin behind the last full one: the rest is cut into powers of two, which need no padding."""
    rest = total % length
    sizes = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return total - rest + np.cumsum([0, *sizes])


def pack_texts(docs: DataFrame, ranks: bytes, end: int, special: dict[bytes, int], length: int = 2048) -> DataFrame:
    """Pack whole texts into sequences of at most ``length`` tokens.

    ``docs`` has text, where null counts as empty, and any other columns, which stay; rows may repeat, and
    each is packed. A document is the ids of its text (see ``byte_bpe``), in which the strings of ``special``
    stand for their tokens, and then ``end``; an empty one is ``end`` alone. Result: one row for each piece
    with start (tokens of the document before it), doc_tokens, sequence_id, offset (place in the sequence)
    and ids. All sequences are full but those behind the last full one, whose lengths are powers of two.
    """
    docs = docs.drop("start", "doc_tokens", "sequence_id", "offset")
    rows = stored(token_rows(docs, ranks, end, special), "document-tokens")
    slabs = rows.groupBy("slab").agg(F.sum(F.octet_length("ids") / ID_BYTES).cast("long").alias("tokens"))
    slabs = stored(slabs, "partition-tokens")
    edges = window_edges(slabs.agg(F.sum("tokens")).first()[0] or 0, length)
    placed = rows.join(F.broadcast(before_slab(slabs, ["tokens"])), "slab").withColumn("first", F.col("_tokens") + F.col("before"))
    placed = placed.drop("slab", "before", "_tokens")
    names = [c for c in docs.columns if c != "text"]
    schema = placed.select(*names).schema
    for name in ("start", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    schema = schema.add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, "ids"):
            data, offsets = utf8(piece.column("ids"))
            first = piece.column("first").to_numpy()
            size = np.diff(offsets) // ID_BYTES
            # The windows that each document reaches into; those behind the last full one have edges of their own.
            low, high = _window(first, edges, length), _window(first + size - 1, edges, length)
            row = np.repeat(np.arange(len(first)), high - low + 1)
            window = np.arange(len(row)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1) - low, high - low + 1)
            begin = _window_start(window, edges, length)
            start = np.maximum(begin, first[row])
            stop = np.append(start[1:], 0)
            last = np.append(row[1:] != row[:-1], True)
            stop[last] = (first + size)[row[last]]
            cut = np.append(offsets[row] + ID_BYTES * (start - first[row]), len(data))
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(c).take(taken) for c in names], pa.array(start - first[row]), pa.array(size[row]),
                 pa.array(window), pa.array(start - begin), _binary(data, cut)], schema.names)

    return placed.mapInArrow(run, schema)


def _window(place: np.ndarray, edges: np.ndarray, length: int) -> np.ndarray:
    """The number of the window that holds each token."""
    return np.where(place < edges[0], place // length, edges[0] // length + np.searchsorted(edges, place, "right") - 1)


def _window_start(window: np.ndarray, edges: np.ndarray, length: int) -> np.ndarray:
    """The first token of each window."""
    full = edges[0] // length
    return np.where(window < full, window * length, edges[np.clip(window - full, 0, len(edges) - 1)])
