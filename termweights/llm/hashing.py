"""Rabin-Karp hashes of words and of windows of words, over whole batches of text at once.

A prefix sum of ``value * BASE**position`` modulo 2**64 gives the hash of any range by one
subtraction and one multiplication with the inverse power, so every range costs the same.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: ASCII white space: space and the range from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (finalizer with two multiplications)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 21:  # longer texts are rare, and every worker keeps these
            _powers[base] = have
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for every pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of a buffer."""
    return range_hashes(_BYTE_VALUES[data], starts, ends)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all rows, and each row's first word number (one more entry
    than rows). Words are runs of bytes other than ASCII white space."""
    n = len(data)
    solid = ~IS_SPACE[data]
    before = np.zeros(n + 1, bool)
    before[1:] = solid
    cuts = offsets[offsets < n]
    first = solid.copy()
    first &= ~before[:-1]
    first[cuts] = solid[cuts]
    after = np.zeros(n + 1, bool)
    after[:-1] = solid
    last = solid & ~after[1:]
    ends = offsets[offsets > 0] - 1
    last[ends] = solid[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's first word number."""
    starts, ends, rows = word_bounds(data, offsets)
    return byte_range_hashes(data, starts, ends), rows


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words inside one row.

    Returns the hashes, the row of each window and its first word's number in the whole batch.
    """
    counts = np.maximum(np.diff(rows) - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(rows[:-1], counts)
    return range_hashes(words, first, first + size), row, first


def distinct_elements(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of every row, cut to their upper 40 bits: row, hash and count, in order."""
    # One sort of whole numbers: the row in the upper bits, the hash in the others.
    bits = np.uint64(64 - max(1, rows.bit_length()))
    keys = np.sort((row.astype(np.uint64) << bits) | (hashes >> (np.uint64(64) - bits)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    row, elements = (keys[new] >> bits).astype(np.int64), keys[new] & ((np.uint64(1) << bits) - np.uint64(1))
    return row, elements >> (bits - np.uint64(40)), np.diff(np.append(new, len(keys)))
