"""Where pre-tokens begin: a deterministic transducer run over whole batches of text at once.

The usual split pattern of byte-level vocabularies (contractions, runs of letters, numbers and other
signs with an optional space before them, white space) becomes eight states over eight kinds of
characters. Each transition says whether a pre-token begins. A batch is cut into chunks; every chunk
maps each possible first state to its last one, and a parallel prefix scan composes these maps, after
which all chunks know their first state and run side by side.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

#: The pattern that the transducer follows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = 256

#: Code points of white space, by their Unicode property.
WHITE_SPACE = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

# Kinds of characters: short and long contractions start at an apostrophe; a white-space character is
# the last of its run before a word (space or other) or not.
LETTER, NUMBER, SIGN, SHORT, LONG, LAST_SPACE, LAST_OTHER, SPACE = range(8)
# States: what the open pre-token consists of; NONE: the next character begins one.
NONE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACE, AFTER_SPACE, TWO_LEFT, ONE_LEFT = range(8)
STATES = 8
BEGINS = 8


@lru_cache(1)
def _character_kinds() -> np.ndarray:
    kinds = np.fromiter((LETTER if c[0] == "L" else NUMBER if c[0] == "N" else SIGN
                         for c in map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))), np.uint8)
    kinds[list(WHITE_SPACE)] = SPACE
    return kinds


@lru_cache(1)
def _transitions() -> np.ndarray:
    """Next state, plus BEGINS where a pre-token begins, by ``kind * STATES + state``; kinds from 8 on
    are the same characters at the start of a text."""
    fresh = [IN_LETTERS, IN_NUMBERS, IN_SIGNS, ONE_LEFT, TWO_LEFT, AFTER_SPACE, NONE, IN_SPACE]
    table = np.zeros((16, STATES), np.uint8)
    table[:8] = table[8:] = np.array(fresh)[:, None] + BEGINS
    for state, kind in ((IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_SPACE, SPACE)):
        table[kind, state] = state
    table[[SIGN, SHORT, LONG], IN_SIGNS] = IN_SIGNS
    table[[LETTER, NUMBER, SIGN, SHORT, LONG], AFTER_SPACE] = [IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SIGNS, IN_SIGNS]
    table[:8, TWO_LEFT], table[:8, ONE_LEFT] = ONE_LEFT, NONE
    return table.ravel()


def _kinds(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The kind of every character; ``firsts`` are the first characters of the texts."""
    n = len(codes)
    kinds = _character_kinds()[codes]
    space = kinds == SPACE
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:]
    before_word[firsts[firsts > 0] - 1] = False
    kinds[before_word] = np.where(codes[before_word] == 32, LAST_SPACE, LAST_OTHER)
    at = np.flatnonzero(codes == 39)
    if len(at):
        end = np.append(firsts, n)[np.searchsorted(firsts, at, "right")]
        padded = np.append(codes, [0, 0]).astype(np.uint32)
        one = np.where(at + 1 < end, padded[at + 1], 0)
        two = np.where(at + 2 < end, padded[at + 2], 0)
        kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | (
            (one == ord("l")) & (two == ord("l")))
        kinds[at[long]] = LONG
    kinds[firsts] += 8
    return kinds


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all pre-tokens of UTF-8 texts that lie one behind the other in ``data``."""
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    rows = offsets[:-1][np.diff(offsets) > 0]
    kinds = _kinds(codes, np.searchsorted(lead, rows))
    table = _transitions()
    n, chunks = len(codes), -(-len(codes) // CHUNK)
    steps = np.zeros(chunks * CHUNK, np.uint8)
    steps[:n] = kinds * np.uint8(STATES)
    steps = np.ascontiguousarray(steps.reshape(chunks, CHUNK).T)

    maps = np.tile(np.arange(STATES, dtype=np.uint8)[:, None], chunks)
    for step in steps:
        maps = table[step + maps] & np.uint8(7)
    reach = 1
    while reach < chunks:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], 0)
        reach *= 2
    state = np.zeros(chunks, np.uint8)
    state[1:] = maps[NONE, :-1]
    begins = np.empty((CHUNK, chunks), bool)
    for i, step in enumerate(steps):
        state = table[step + state]
        begins[i] = state >= BEGINS
        state = state & np.uint8(7)
    return lead[np.flatnonzero(begins.T.reshape(-1)[:n])]


class HashCache:
    """Values by 64-bit hash in a fixed number of slots; a newer value takes over its slot."""

    def __init__(self, bits: int, columns: int):
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros((columns, 1 << bits), np.int32)
        self.mask = np.uint64((1 << bits) - 1)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values by column, and which keys are known."""
        slot = keys & self.mask
        return self.values[:, slot], self.keys[slot] == keys

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        slot, at = np.unique(keys & self.mask, return_index=True)
        self.keys[slot] = keys[at]
        self.values[:, slot] = values[:, at]

    def clear(self) -> None:
        self.keys[:] = 0
