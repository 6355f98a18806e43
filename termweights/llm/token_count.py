"""Token counts by deterministic transducers, without producing tokens.

A first transducer cuts texts into pre-tokens (see ``pretokens``: chunk maps composed by a parallel
prefix scan). A second one reads the pre-tokens; each transition carries the change of the token count,
so the sum along the path is the count. Long pre-tokens are cut into chunks as well, whose maps from
entry state to exit state and count are composed by a prefix scan.

Its states rest on a property of merge-based vocabularies: the last token of a prefix is the one
token that ends there and stands unmerged behind the last token of what comes before it. A state
therefore keeps, for every place from which a longer token may still grow, the last token before that
place and the count up to it. States and transitions are compiled when a text first needs them and
kept for later batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweights.llm.hashing import byte_range_hashes
from termweights.llm.pretokens import HashCache, pretoken_starts
from termweights.llm.shared import text_pieces, utf8

CACHE_BITS = 20
#: Compiled transitions kept at once, about 17 bytes each and their states.
MOST_TRANSITIONS = 3_000_000
#: Longer pre-tokens are read in chunks of this many bytes.
CHUNK_BYTES = 256


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabulary files: printable Latin-1 ones for
    themselves, the others in order from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class CountingTransducer:
    """The compiled part of the transducer of one vocabulary, given by its merges in order."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.merges = merges
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.made = {a + b: i for i, (a, b) in enumerate(merges)}
        if len(self.made) < len(merges):
            raise ValueError("a token that several merges make is not supported")
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.growing = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.alone: dict[bytes, bool] = {}
        self.beside: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        # A place: the bytes read since it, the last token before it, the count up to it less the count here.
        self.states: list[tuple] = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.keys, self.to = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.change = np.zeros(0, np.int64)

    def _alone(self, token: bytes) -> bool:
        """Whether the bytes of a token are encoded as that token."""
        if token not in self.alone:
            parts = [bytes([b]) for b in token]
            while len(parts) > 1:
                ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
                best = ranks.index(min(ranks))
                if ranks[best] == len(self.rank):
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self.alone[token] = len(parts) == 1
        return self.alone[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens side by side are the encoding of their joined bytes.

        Goes back through the merges that made both, the latest first. At each moment two parts meet at
        the border; they would join if their merge comes before either part is taken up by another.
        """
        pair = (left, right)
        if pair not in self.beside:
            apart = self._alone(right)
            left_taken = right_taken = len(self.rank)
            while apart and left:
                join = self.rank.get((left, right))
                if join is not None and join < left_taken and join <= right_taken:
                    apart = False
                a, b = self.made.get(left, -1), self.made.get(right, -1)
                if a == b == -1:
                    break
                if a > b:
                    left_taken, left = a, self.merges[a][1]
                else:
                    right_taken, right = b, self.merges[b][0]
            self.beside[pair] = apart
        return self.beside[pair]

    def _compile(self, key: int) -> tuple[int, int]:
        byte = bytes([key & 255])
        grown = [(since + byte, last, count) for since, last, count in self.states[key >> 8]]
        token, count = next((since, count + 1) for since, last, count in grown
                            if since in self.tokens and self._stay_apart(last, since))
        state = (*((since, last, n - count) for since, last, n in grown if since in self.growing), (b"", token, 0))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state], count

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = state << 8 | byte
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            new = np.unique(keys[~known])
            made = np.array([self._compile(k) for k in new.tolist()], np.int64).reshape(-1, 2)
            place = np.searchsorted(self.keys, new)
            self.to, self.change = np.insert(self.to, place, made[:, 0]), np.insert(self.change, place, made[:, 1])
            self.keys = np.insert(self.keys, place, new)
            at = np.searchsorted(self.keys, keys)
        return self.to[at], self.change[at]

    def _read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and change of the count of byte ranges that start in the states ``entry``, read side by side."""
        order = np.argsort(starts - ends, kind="stable")
        at, left = starts[order], (ends - starts)[order]
        state, total = entry[order], np.zeros(len(at), np.int64)
        for i in range(int(left[0]) if len(left) else 0):
            n = np.searchsorted(-left, -i, "left")  # ranges are ordered by falling length
            state[:n], change = self._step(state[:n], data[at[:n] + i].astype(np.int64))
            total[:n] += change
        back = np.argsort(order)
        return state[back], total[back]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Token counts of byte ranges.

        Long ranges are cut into chunks. The map of a chunk leads from each state in which the chunk before it
        can end to an exit state and a count; all chunks are read side by side, at first from the start state,
        then from the exits that are new. A prefix scan composes the maps of each range.
        """
        if len(self.keys) > MOST_TRANSITIONS:
            self.clear()
        chunks = np.maximum(1, -(-(ends - starts) // CHUNK_BYTES))
        first = np.cumsum(chunks) - chunks
        owner = np.repeat(np.arange(len(starts)), chunks)
        place = np.arange(len(owner)) - first[owner]
        begin, last = starts[owner] + place * CHUNK_BYTES, place == chunks[owner] - 1
        end = np.where(last, ends[owner], begin + CHUNK_BYTES)

        # An entry of a map is numbered by its chunk (upper half) and the state before it (lower half).
        entries, leads_to, totals = (np.zeros(0, np.int64) for _ in range(3))
        new = np.arange(len(owner)) << 32
        while len(new):
            chunk = new >> 32
            state, total = self._read(data, begin[chunk], end[chunk], new & 0xFFFFFFFF)
            entries, totals = np.append(entries, new), np.append(totals, total)
            following = np.where(last[chunk], -1, chunk + 1 << 32 | state)
            leads_to = np.append(leads_to, following)
            new = np.setdiff1d(following[following >= 0], entries)

        order = np.argsort(entries)
        entries, totals, leads_to = entries[order], np.append(totals[order], 0), leads_to[order]
        none = len(entries)
        jump = np.append(np.where(leads_to < 0, none, np.searchsorted(entries, leads_to)), none)
        while (jump < none).any():
            totals, jump = totals + totals[jump], jump[jump]
        return totals[np.searchsorted(entries, first << 32)]


class TokenCounter:
    """Counts tokens of whole texts for a byte-level vocabulary file in JSON."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.words = CountingTransducer([tuple(bytes(letters[c] for c in side) for side in pair) for pair in pairs])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.cache = HashCache(CACHE_BITS, 1)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text; a special token's string counts as that one token."""
        raw = data.tobytes()
        specials = np.zeros(len(offsets) - 1, np.int64)
        cuts = []
        for token in (t.encode() for t in self.special):
            at = raw.find(token)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                if at + len(token) <= offsets[row + 1]:
                    specials[row] += 1
                    cuts.append((at, at + len(token)))
                at = raw.find(token, at + len(token))
        # Around special tokens, the parts of a text are split on their own.
        bounds = np.unique(np.concatenate([offsets, np.array(cuts, np.int64).ravel()]))
        starts = pretoken_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        for first, last in cuts:
            inside = (starts >= first) & (starts < last)
            starts, ends = starts[~inside], ends[~inside]
        hashes = byte_range_hashes(data, starts, ends)
        (counts,), known = self.cache.get(hashes)
        missing = np.flatnonzero(~known)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[at]
            found = self.words.count(data, starts[at], ends[at])
            self.cache.put(new, found[None].astype(np.int32))
            counts[missing] = found[back]
        sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return np.diff(sums[np.searchsorted(starts, offsets)]) + specials


@lru_cache(2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def read_vocabulary(path: str) -> str:
    """The contents of a byte-level vocabulary file in JSON, to hand to ``count_tokens``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of whole texts, without added begin or end tokens.

    ``docs`` has id and text; null texts count as empty and have no tokens. Result: one row per input
    row with id, n_bytes (UTF-8) and n_tokens. Other columns are ignored.
    """
    docs = docs.select("id", "text")
    schema = docs.select("id").schema.add("n_bytes", "long").add("n_tokens", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for piece in text_pieces(batches):
            data, offsets = utf8(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(offsets)), pa.array(counter.count(data, offsets))],
                ["id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(run, schema)
