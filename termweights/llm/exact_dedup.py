"""Exact duplicates through an index of cuckoo filters.

Digests are dealt to index parts by hash. A part keeps its live digests with what is known of their
texts, and a cuckoo filter over them: short fingerprints in buckets of four slots. A new digest is
first looked up in the filter; only slots with the same fingerprint are compared with the full
stored digest. Deleting a digest frees its slot, and a filter that overflows is built anew at twice
the size from the stored digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.shared import nulls_last, stored

SLOTS = 4
MAX_ROUNDS = 60
#: Digests of one part of the index, about 100 bytes each while a task works on it.
PART_DIGESTS = 50_000
#: A digest reaches its part as at most so many partly combined rows.
COMBINE_LANES = 8

ENTRY_SCHEMA = "part int, digest binary, keep_id long, keep_length long, copies long"


class CuckooFilter:
    """A filter over digests held in an outside array of two 64-bit halves per digest."""

    def __init__(self, expected: int = 0):
        self.keys = np.zeros((0, 2), np.uint64)
        self._clear(max(4, 1 << int(np.ceil(np.log2(max(1, expected / (SLOTS * 0.7)))))))

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, SLOTS), np.uint16)
        self.entries = np.full((buckets, SLOTS), -1, np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.marks) - 1)
        mark = (keys[:, 1] >> np.uint64(48)).astype(np.uint16)
        one = keys[:, 0] & mask
        two = one ^ ((mark.astype(np.uint64) * np.uint64(0x5BD1E995) + np.uint64(1)) & mask)
        return mark, one.astype(np.int64), two.astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry number of each digest, -1 for those that are not live."""
        mark, one, two = self._places(keys)
        found = np.full(len(keys), -1, np.int64)
        for place in (one, two):
            for slot in range(SLOTS):
                entry = self.entries[place, slot]
                hit = np.flatnonzero((entry >= 0) & (self.marks[place, slot] == mark))
                same = (self.keys[entry[hit]] == keys[hit]).all(1)
                found[hit[same]] = entry[hit[same]]
        return found

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add digests that differ from each other and from all live ones; returns entry numbers."""
        new = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        self._settle(new)
        return new

    def delete(self, entries: np.ndarray) -> None:
        """Free the slots of live entries."""
        self.entries[np.isin(self.entries, entries)] = -1

    def _settle(self, waiting: np.ndarray) -> None:
        live = None
        place = self._places(self.keys[waiting])[1]
        rounds = 0
        while len(waiting):
            if rounds > MAX_ROUNDS:
                live = np.concatenate([self.entries[self.entries >= 0], waiting])
                self._clear(2 * len(self.marks))
                waiting, rounds = live, 0
                place = self._places(self.keys[waiting])[1]
            turn = np.zeros(len(waiting), bool)
            turn[np.unique(place, return_index=True)[1]] = True
            entry, at = waiting[turn], place[turn]
            free = self.entries[at] < 0
            slot = np.where(free.any(1), free.argmax(1), rounds % SLOTS)
            pushed = self.entries[at, slot]
            self.entries[at, slot] = entry
            self.marks[at, slot] = self._places(self.keys[entry])[0]
            out = pushed >= 0
            _, one, two = self._places(self.keys[pushed[out]])
            other = np.where(one == at[out], two, one)
            waiting = np.concatenate([pushed[out], waiting[~turn]])
            place = np.concatenate([other, place[~turn]])
            rounds += 1


def _halves(digests: pd.Series) -> np.ndarray:
    raw = b"".join(bytes(d)[:16] for d in digests)
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


def _apply_changes(rows: pd.DataFrame) -> pd.DataFrame:
    """One part: stored entries come first, then deletions, then arrivals lane by lane."""
    index = CuckooFilter(int((rows.step >= 0).sum()))
    size = len(rows)
    keep_id, length, copies = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    digests = np.empty(size, object)
    for step, lane in rows.groupby("step", sort=True):
        keys = _halves(lane.digest)
        found = index.find(keys)
        if step == -1:
            gone = found[found >= 0]
            index.delete(gone)
            copies[gone] = 0
            continue
        known = found >= 0
        at = found[known]
        a, b, n = (lane[c].to_numpy() for c in ("keep_id", "keep_length", "copies"))
        better = (b[known] > length[at]) | ((b[known] == length[at]) & (a[known] < keep_id[at]))
        keep_id[at[better]], length[at[better]] = a[known][better], b[known][better]
        copies[at] += n[known]
        new = index.insert(keys[~known])
        keep_id[new], length[new], copies[new] = a[~known], b[~known], n[~known]
        digests[new] = lane.digest.to_numpy()[~known]
    live = np.flatnonzero(copies > 0)
    return pd.DataFrame({"part": np.full(len(live), rows.part.iloc[0], np.int32), "digest": digests[live],
                         "keep_id": keep_id[live], "keep_length": length[live], "copies": copies[live]})


def update_index(index: DataFrame | None, arrivals: DataFrame, parts: int,
                 departures: DataFrame | None = None) -> DataFrame:
    """Apply departures, then arrivals, to an index and return the new one.

    ``arrivals`` has digest (at least 16 bytes), id and length, one row per text; of equal digests
    the longest text stays, then the smallest id (null ids last, kept as the largest number).
    ``departures`` has digests that are no longer live; unknown ones are ignored. ``index`` is an
    earlier result with the same ``parts``. Result: part, digest, keep_id, keep_length, copies.
    """
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part")
    lane = F.pmod(F.xxhash64("id"), F.lit(COMBINE_LANES)).cast("int") + 1
    changes = (arrivals.select("digest", nulls_last("id").alias("id"), "length", lane.alias("step"))
               .groupBy("digest", "step")
               .agg(F.max(F.struct(F.col("length").cast("long").alias("l"), (-F.col("id")).alias("i"))).alias("best"),
                    F.count(F.lit(1)).alias("copies"))
               .select(part, "digest", (-F.col("best.i")).alias("keep_id"), F.col("best.l").alias("keep_length"),
                       "copies", "step"))
    if index is not None:
        changes = changes.unionByName(index.withColumn("step", F.lit(-2)))
    if departures is not None:
        gone = departures.select("digest").distinct()
        zero = F.lit(0).cast("long")
        changes = changes.unionByName(gone.select(
            part, "digest", zero.alias("keep_id"), zero.alias("keep_length"), zero.alias("copies"),
            F.lit(-1).alias("step")))
    return changes.groupBy("part").applyInPandas(_apply_changes, ENTRY_SCHEMA)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts that are equal once ASCII white space is deleted.

    One row per input row: the id, keep_id (of equal texts the row with the most characters in the
    original, then the smallest id), group_size, kept, and text_sha256 of the reduced text. Null
    texts count as empty and form one group with them. Rows that share both id and text are one
    document given twice and are kept or dropped together. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(
        F.col(id_column).cast("long").alias("id"), F.char_length(text).cast("long").alias("length"),
        F.unhex(F.sha2(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", ""), 256)).alias("digest")), "digests")
    parts = max(rows.sparkSession.sparkContext.defaultParallelism * 8, rows.count() // PART_DIGESTS)
    index = stored(update_index(None, rows, parts), "digest-index")
    return rows.join(index, "digest").select(
        F.col("id").alias(id_column),
        F.when(F.col("keep_id") < 2**63 - 1, F.col("keep_id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (nulls_last("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
