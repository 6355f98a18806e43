"""Byte-level BPE encoding and decoding with padded matrices.

Distinct pre-tokens of a batch are laid into matrices by length, one byte a cell. In each round every
row merges its leftmost pair of least rank; ranks come from a hashed table of pairs, and rows close up
by one cell. Rows without a pair in the table are done. Very long pre-tokens merge by a heap instead. A bounded cache keeps the ids of pre-tokens
that return in later batches.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.hashing import byte_range_hashes, mix
from termweights.llm.pretokens import HashCache, pretoken_starts
from termweights.llm.shared import text_pieces, utf8, with_field

NO_PAIR = np.int32(2**31 - 1)
CACHE_BITS = 19
POOL_IDS = 4_000_000
#: Longer pre-tokens are merged one by one, since every round would move a whole row for one merge.
LONG_WORD = 1024


class PairTable:
    """Open addressing over 64-bit keys of pairs; looks up whole matrices."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        size = 1 << int(np.ceil(np.log2(4 * max(len(left), 4))))
        self.mask = np.uint64(size - 1)
        self.keys = np.full(size, 2**64 - 1, np.uint64)
        self.merged = np.full(size, NO_PAIR, np.int32)
        keys, merged = self.key(left, right), merged.astype(np.int32)
        slot = mix(keys) & self.mask
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == 2**64 - 1)
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[free]], self.merged[slot[free]] = keys[free], merged[free]
            rest = np.ones(len(keys), bool)
            rest[free] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + np.uint64(1)) & self.mask

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, NO_PAIR if it does not merge. Padding is -1 and never merges."""
        keys = self.key(left, right).ravel()
        slot = mix(keys) & self.mask
        there = self.keys[slot]
        found = np.where(there == keys, self.merged[slot], NO_PAIR)
        open_ = np.flatnonzero((there != keys) & (there != 2**64 - 1))
        while len(open_):
            slot[open_] = (slot[open_] + np.uint64(1)) & self.mask
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (there != 2**64 - 1)]
        return found.reshape(left.shape)


class Vocabulary:
    """A rank file: one token in base 64 and its rank a line."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        size = max(tokens.values()) + 1
        by_id = [b""] * size
        for token, rank in tokens.items():
            by_id[rank] = token
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.ends = np.cumsum([len(t) for t in by_id])
        self.starts = self.ends - np.array([len(t) for t in by_id])
        self.of_byte = np.array([tokens[bytes([i])] for i in range(256)], np.int32)
        pairs = np.array([(tokens[t[:i]], tokens[t[i:]], rank) for t, rank in tokens.items()
                          for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens], np.int64).reshape(-1, 3)
        self.pairs = PairTable(*pairs.T)
        known = byte_range_hashes(self.bytes, self.starts, self.ends)
        self.whole_ids = np.argsort(known)
        self.whole = known[self.whole_ids]
        self.cache = HashCache(CACHE_BITS, 2)
        self.merges: dict[int, int] = {}
        self.pool, self.used = np.zeros(POOL_IDS, np.int32), 0

    def merge(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge padded rows of ids to the end; returns all ids one row behind the other, and counts."""
        total, width = rows.shape
        done = np.full((total, width), -1, np.int32)
        at = np.arange(total)
        ranks = self.pairs.find(rows[:, :-1], rows[:, 1:])
        while len(at) and rows.shape[1] > 1:
            where = ranks.argmin(1)
            line = np.arange(len(at))
            merged = ranks[line, where]
            going = merged != NO_PAIR
            if not going.all():
                over = ~going
                done[at[over], :rows.shape[1]] = rows[over]
                at, rows, ranks, where, merged = at[going], rows[going], ranks[going], where[going], merged[going]
                line = np.arange(len(at))
                if not len(at):
                    break
            # Each row loses the cell behind its merged pair, and ranks next to the pair are looked up anew.
            rows[line, where] = merged
            stay = np.ones(rows.shape, bool)
            stay[line, where + 1] = False
            rows = rows[stay].reshape(len(at), -1)
            ranks = ranks[stay[:, 1:]].reshape(len(at), -1)
            if not ranks.shape[1]:
                break
            before = where > 0
            ranks[line[before], where[before] - 1] = self.pairs.find(
                rows[line[before], where[before] - 1], rows[line[before], where[before]])
            behind = where < ranks.shape[1]
            ranks[line[behind], where[behind]] = self.pairs.find(
                rows[line[behind], where[behind]], rows[line[behind], where[behind] + 1])
        done[at, :rows.shape[1]] = rows
        kept = done >= 0
        return done[kept], kept.sum(1)

    def merge_long(self, row: np.ndarray) -> list[int]:
        """Merge one long row of ids, whose pairs wait in a heap by rank and place."""
        if not self.merges:
            keys = self.pairs.keys
            self.merges = dict(zip(keys[self.pairs.merged != NO_PAIR].tolist(), self.pairs.merged[self.pairs.merged != NO_PAIR].tolist()))
        ids, n, merges = row.tolist(), len(row), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.pairs.find(row[:-1], row[1:]).astype(np.int64)
        some = np.flatnonzero(ranks != NO_PAIR)
        heap = (ranks[some] << 32 | some).tolist()
        heapq.heapify(heap)
        while heap:
            rank, at = divmod(heapq.heappop(heap), 1 << 32)
            behind = after[at]
            # Pairs that have changed since they were put into the heap are passed over.
            if ids[at] < 0 or behind == n or merges.get(ids[at] << 32 | ids[behind]) != rank:
                continue
            ids[at], ids[behind] = rank, -1
            after[at] = behind = after[behind]
            if behind < n:
                before[behind] = at
                if (new := merges.get(rank << 32 | ids[behind])) is not None:
                    heapq.heappush(heap, new << 32 | at)
            if before[at] >= 0 and (new := merges.get(ids[before[at]] << 32 | rank)) is not None:
                heapq.heappush(heap, new << 32 | before[at])
        return [i for i in ids if i >= 0]

    def _encode_distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                         hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of pre-tokens in one array, with the first place and the count of each."""
        sizes = ends - starts
        first, count, ids, filled = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int64), [], 0
        near = np.minimum(np.searchsorted(self.whole, hashes), len(self.whole) - 1)
        whole = self.whole[near] == hashes
        at = np.flatnonzero(whole)
        ids.append(self.whole_ids[near[at]].astype(np.int32))
        first[at], filled = np.arange(len(at)), len(at)
        group = np.where(whole, -1, np.ceil(np.log2(np.maximum(sizes, 2))).astype(int))
        for at in np.flatnonzero(~whole & (sizes > LONG_WORD)):
            got = self.merge_long(self.of_byte[data[starts[at]:ends[at]]])
            ids.append(np.array(got, np.int32))
            first[at], count[at], group[at] = filled, len(got), -1
            filled += len(got)
        for power in np.unique(group[group >= 0]):
            at = np.flatnonzero(group == power)
            most = int(sizes[at].max())
            step = max(1, (1 << 21) // most)
            for part in (at[i:i + step] for i in range(0, len(at), step)):
                cell = starts[part][:, None] + np.arange(most)
                rows = np.where(np.arange(most) < sizes[part][:, None],
                                self.of_byte[data[np.minimum(cell, len(data) - 1)]], np.int32(-1))
                got, n = self.merge(rows)
                ids.append(got)
                count[part] = n
                first[part] = filled + np.cumsum(n) - n
                filled += len(got)
        return np.concatenate(ids), first, count

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one behind the other, and the offsets of the texts in them."""
        starts = pretoken_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        hashes = byte_range_hashes(data, starts, np.append(starts[1:], len(data)))
        (first, count), known = self.cache.get(hashes)
        first, count = first.astype(np.int64), count.astype(np.int64)
        missing = np.flatnonzero(~known)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[at]
            ends = np.append(starts[1:], len(data))[at]
            ids, begin, n = self._encode_distinct(data, starts[at], ends, new)
            if self.used + len(ids) > len(self.pool):
                # The pool starts anew with what this batch needs of it.
                old = np.flatnonzero(known)
                kept = _ranges(self.pool, first[old], count[old])
                first[old] = np.cumsum(count[old]) - count[old]
                self.cache.clear()
                self.pool = np.zeros(max(POOL_IDS, 2 * (len(kept) + len(ids))), np.int32)
                self.pool[:len(kept)], self.used = kept, len(kept)
            self.pool[self.used:self.used + len(ids)] = ids
            begin += self.used
            self.used += len(ids)
            self.cache.put(new, np.stack([begin, n]).astype(np.int32))
            first[missing], count[missing] = begin[back], n[back]
        text = np.searchsorted(starts, offsets)
        return _ranges(self.pool, first, count), np.concatenate([[0], np.cumsum(count)])[text]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of tokens one behind the other, and the end of each."""
        sizes = self.ends[ids] - self.starts[ids]
        return _ranges(self.bytes, self.starts[ids], sizes), np.cumsum(sizes)


def _ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of all ranges one behind the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


@lru_cache(2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(path: str) -> bytes:
    """The contents of a rank file, to hand to ``encode_texts`` and ``decode_ids``."""
    with open(path, "rb") as file:
        return file.read()


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode whole texts; adds ``ids``, the token ids as little-endian unsigned 32-bit numbers.

    ``docs`` has a string column text, where null counts as empty, and any other columns, which stay
    (a column named ids is replaced). An empty text has no ids. Special tokens are never produced.
    """
    docs = docs.drop("ids")
    schema = with_field(docs, "ids", "binary")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for piece in text_pieces(batches):
            ids, offsets = vocabulary.encode(*utf8(piece.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, _binary(ids.astype("<u4").view(np.uint8), 4 * offsets)], names)

    return docs.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Decode the column ``ids`` of encoded texts; adds ``decoded``, the bytes of the text."""
    encoded = encoded.drop("decoded")
    schema = with_field(encoded, "decoded", "binary")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for piece in text_pieces(batches, "ids"):
            data, offsets = utf8(piece.column("ids"))
            got, ends = vocabulary.decode(np.frombuffer(data.tobytes(), "<u4").astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, _binary(got, np.concatenate([[0], ends])[offsets // 4])], names)

    return encoded.mapInArrow(run, schema)


def token_total(ids: F.Column) -> F.Column:
    """The number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
