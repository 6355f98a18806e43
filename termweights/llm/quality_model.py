"""A quality classifier: a generalised additive model with pairwise interactions.

Texts become a few measures of their letters, signs, words and lines. Boosting goes round the
measures in turn; each step fits a tree with two cuts to the bins of one measure and adds it to that
measure's lookup table. Afterwards the strongest pairs get tables of their own in the same way. A
score is the sum of table entries, so a prediction can be read off term by term.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from termweights.llm.hashing import byte_range_hashes, word_bounds
from termweights.llm.shared import text_pieces, utf8, with_field

MEASURES = ("log_words", "word_length", "upper", "digit", "sign", "mark", "long_words", "repeated_neighbour",
            "distinct_words", "line_words", "upper_words", "sign_words", "commonest_word")
#: Labelled rows that the model is fitted on at most; more are thinned out by a hash of the id.
SAMPLE_ROWS = 40_000

_UPPER, _DIGIT, _MARK, _SIGN = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91], _DIGIT[48:58] = True, True
_MARK[[ord(c) for c in ".,;:'\"-()?"]] = True
_SIGN[33:127] = True
_SIGN &= ~(_UPPER | _DIGIT | _MARK)
_SIGN[97:123] = False


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures for each text, in the order of MEASURES; zeros for texts without words."""
    starts, ends, rows = word_bounds(data, offsets)
    words = np.diff(rows)
    row = np.repeat(np.arange(len(words)), words)
    some = np.maximum(words, 1)

    def in_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[rows])

    def in_text(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / size

    sizes = ends - starts
    size = np.maximum(np.diff(np.concatenate([[0], np.cumsum(sizes)])[rows]), 1)
    hashes = byte_range_hashes(data, starts, ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    # Words of a text side by side, so that runs of equal hashes are its distinct words.
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    most = np.zeros(len(words), np.int64)
    np.maximum.at(most, row[order][new], runs)
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets]) + 1
    signs = np.concatenate([[0], np.cumsum(_SIGN[data])])
    table = np.stack([
        np.log1p(words), size / some, in_text(_UPPER), in_text(_DIGIT), in_text(_SIGN), in_text(_MARK),
        in_words(sizes > 12) / some, in_words(same) / some,
        np.bincount(row[order][new], minlength=len(words)) / some, words / lines,
        in_words(_UPPER[data[starts]]) / some, in_words(signs[ends] > signs[starts]) / some, most / some], 1)
    table[words == 0] = 0
    return table.astype(np.float32)


class AdditiveModel:
    """Lookup tables over binned measures, for single measures and for pairs."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, rounds: int = 150, pair_rounds: int = 50, pairs: int = 6,
                 rate: float = 0.2, smoothing: float = 2.0):
        self.bins, self.pair_bins, self.rounds, self.pair_rounds = bins, pair_bins, rounds, pair_rounds
        self.pairs, self.rate, self.smoothing = pairs, rate, smoothing
        self.base, self.cuts, self.pair_cuts, self.tables, self.pair_tables = 0.0, [], [], [], {}

    def _binned(self, table: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, table[:, i], "right") for i, c in enumerate(cuts)])

    def fit(self, table: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit to rows of measures and labels 0 or 1; without rows, every score is one half."""
        def quantiles(n: int) -> list[np.ndarray]:
            return [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in table.T]

        self.cuts, self.pair_cuts = quantiles(self.bins), quantiles(self.pair_bins)
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        if not len(labels):
            return self
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(labels), self.base)
        single, paired = self._binned(table, self.cuts), self._binned(table, self.pair_cuts)

        def slopes(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-margin))
            return (np.bincount(where, labels - chance, size), np.bincount(where, chance * (1 - chance), size))

        for _ in range(self.rounds):
            for i, where in enumerate(single):
                step = self.rate * self._tree(*slopes(where, len(self.tables[i])), cuts=2)
                self.tables[i] += step
                margin += step[where]
        cell = {(a, b): paired[a] * self.pair_bins + paired[b] for a, b in combinations(range(len(single)), 2)}
        gains = {}
        for pair, where in cell.items():
            up, weight = slopes(where, self.pair_bins**2)
            gains[pair] = (up**2 / (weight + self.smoothing)).sum()
        best = sorted(gains, key=lambda p: (-gains[p], p))[:self.pairs]
        self.pair_tables = {p: np.zeros(self.pair_bins**2) for p in best}
        for _ in range(self.pair_rounds):
            for pair in best:
                up, weight = (x.reshape(self.pair_bins, -1) for x in slopes(cell[pair], self.pair_bins**2))
                step = self.rate * self._pair_tree(up, weight).ravel()
                self.pair_tables[pair] += step
                margin += step[cell[pair]]
        return self

    def _gain(self, up: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return up**2 / (weight + self.smoothing)

    def _tree(self, up: np.ndarray, weight: np.ndarray, cuts: int) -> np.ndarray:
        """Leaf values by bin of a tree over one ordered measure."""
        bounds = [0, len(up)]
        sums, weights = np.append(0, np.cumsum(up)), np.append(0, np.cumsum(weight))
        for _ in range(cuts):
            best = (1e-9, None)
            for a, b in zip(bounds[:-1], bounds[1:]):
                at = np.arange(a + 1, b)
                if len(at):
                    gain = (self._gain(sums[at] - sums[a], weights[at] - weights[a])
                            + self._gain(sums[b] - sums[at], weights[b] - weights[at])
                            - self._gain(sums[b] - sums[a], weights[b] - weights[a]))
                    best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
            if best[1] is None:
                break
            bounds = sorted([*bounds, best[1]])
        edges = np.array(bounds)
        leaves = np.diff(sums[edges]) / (np.diff(weights[edges]) + self.smoothing)
        return np.repeat(leaves, np.diff(edges))

    def _pair_tree(self, up: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Leaf values of a tree that cuts one measure, then the other on both sides."""
        best = (-1.0, np.zeros_like(up))
        for turned in (False, True):
            u, w = (up.T, weight.T) if turned else (up, weight)
            for cut in range(1, len(u)):
                parts = [self._tree(u[a:b].sum(0), w[a:b].sum(0), 1) for a, b in ((0, cut), (cut, len(u)))]
                leaf = np.concatenate([np.tile(p, (n, 1)) for p, n in zip(parts, (cut, len(u) - cut))])
                gain = float((leaf * u - leaf**2 * (w + 1e-9) / 2).sum())
                if gain > best[0]:
                    best = (gain, leaf.T if turned else leaf)
        return best[1]

    def score(self, table: np.ndarray) -> np.ndarray:
        """Chances of label 1."""
        margin = np.full(len(table), self.base)
        for where, values in zip(self._binned(table, self.cuts), self.tables):
            margin += values[where]
        if self.pair_tables:
            where = self._binned(table, self.pair_cuts)
            for (a, b), values in self.pair_tables.items():
                margin += values[where[a] * self.pair_bins + where[b]]
        return 1 / (1 + np.exp(-margin))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Measures of whole texts: id and one array of numbers for each row of ``docs`` (id, text)."""
    docs = docs.select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            table = text_measures(*utf8(piece.column("text")))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(MEASURES)).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([piece.column("id"), lists], ["id", "measures"])

    return docs.mapInArrow(run, with_field(docs.select("id"), "measures", ArrayType(FloatType())))


def fit_quality(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model to labelled rows; ``labels`` has id and label (0 or 1).

    Rows with a null id or label are left out, and of several labels for an id the lowest counts. At
    most about ``sample_rows`` rows, chosen by a hash of the id, come to the driver.
    """
    labels = labels.where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = measured.join(chosen, "id").select("id", "measures", "label").toPandas().sort_values("id", kind="stable")
    table = np.stack(rows.measures.to_numpy()) if len(rows) else np.zeros((0, len(MEASURES)), np.float32)
    return AdditiveModel().fit(table.astype(np.float32), rows.label.to_numpy(float))


def score_measures(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Scores from stored measures: id and score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.asarray(batch.column("measures").flatten()).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(table))], ["id", "score"])

    return measured.mapInArrow(run, measured.select("id").schema.add("score", "double"))


def score_texts(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add the column score to documents with a text; a column of that name is replaced, others stay.
    Null texts count as empty and get the score of texts without words."""
    docs = docs.drop("score")
    schema = with_field(docs, "score", "double")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            scores = model.score(text_measures(*utf8(piece.column("text"))))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores)], names)

    return docs.mapInArrow(run, schema)
