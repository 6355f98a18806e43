"""Near-duplicate texts by ProbMinHash signatures of word shingles.

Every shingle sends arrivals at a rate given by its weight, each to a register of the signature, which
keeps the earliest one. The chance that two texts agree in a register is their probability Jaccard
similarity; with equal weights that is the Jaccard similarity of their shingle sets. A shingle stops once
its next arrival comes later than all registers of its text have been reached, so long texts need little
more than one arrival a shingle. Bands of registers name candidates, which are then verified on their
whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from termweights.llm.hashing import distinct_elements, mix, range_hashes, window_hashes, word_hashes
from termweights.llm.shared import long_lists, nulls_last, small_side, stored, text_mark, text_pieces, utf8
from termweights.llm.similar_sets import similar_classes

SHINGLE = 5
REGISTERS = 128
BANDS, BAND_ROWS = 25, 5

#: Gives the weights of shingles from their counts in a text.
Weights = Callable[[np.ndarray], np.ndarray]


def text_keys(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash of each text's whole word sequence."""
    return range_hashes(words, rows[:-1], rows[1:])


def shingle_counts(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number, shingle hash and count, ordered by text.

    A text with fewer than ``size`` words is one shingle; a text without words has none.
    """
    hashes, row, _ = window_hashes(words, rows, size)
    n = np.diff(rows)
    short = np.flatnonzero((n > 0) & (n < size))
    hashes = np.concatenate([hashes, range_hashes(words, rows[short], rows[short + 1])])
    row = np.concatenate([row, short])
    return distinct_elements(row, hashes, len(n))


def text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct shingles of a batch of texts."""
    return shingle_counts(*word_hashes(data, offsets))[:2]


def signatures(row: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
               registers: int = REGISTERS) -> np.ndarray:
    """The element that came first in every register of every text; zeros for texts without elements."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    latest = np.full(texts, np.inf)
    time, number = np.zeros(len(row)), 0
    rate = 1 / weights
    at = 1
    while len(row):
        # Arrivals are drawn in growing blocks; what comes later than `latest` changes no register.
        step = min(at, 64)
        draws = mix((elements[:, None] * np.uint64(0x9FB21C651E98DF25))
                    + (np.arange(number, number + step, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) * rate[:, None]
        times = time[:, None] + np.cumsum(gaps, 1)
        place = row[:, None] * registers + (draws & np.uint64(registers - 1)).astype(np.int64)
        early = times < latest[row][:, None]
        times, place = times[early], place[early]
        np.minimum.at(first, place, times)
        won = np.flatnonzero(first[place] == times)
        winner[place[won]] = np.broadcast_to(elements[:, None], early.shape)[early][won]
        touched = np.unique(row)
        latest[touched] = first.reshape(texts, registers)[touched].max(1)
        time = time + gaps.sum(1)
        number, at = number + step, at * 2
        going = time < latest[row]
        row, elements, rate, time = row[going], elements[going], rate[going], time[going]
    return winner.reshape(texts, registers)


def band_values(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of registers."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(signature[:, :bands * rows]) * factors).reshape(len(signature), bands, rows).sum(2))


def equal_weights(counts: np.ndarray) -> np.ndarray:
    """The same weight for every shingle, however often its text repeats it."""
    return np.ones(len(counts))


def sign_texts(docs: DataFrame, weights: Weights = equal_weights) -> DataFrame:
    """Sign whole texts; ``docs`` has id, mark and text.

    Result: id, mark, key (equal for equal word sequences) and bands, empty for texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words, rows = word_hashes(*utf8(piece.column("text")))
            row, elements, counts = shingle_counts(words, rows)
            bands = band_values(signatures(row, elements, weights(counts), piece.num_rows), BANDS, BAND_ROWS)
            some = np.diff(rows) > 0
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("mark"), pa.array(text_keys(words, rows).view(np.int64)),
                 long_lists(bands[some].ravel(), np.where(some, BANDS, 0))], ["id", "mark", "key", "bands"])

    return docs.select("id", "mark", "text").mapInArrow(
        run, docs.select("id", "mark").schema.add("key", "long").add("bands", ArrayType(LongType())))


def near_duplicates(docs: DataFrame, least: float = 0.8, weights: Weights = equal_weights) -> DataFrame:
    """Classes of near-duplicate texts.

    ``docs`` has id and text. Texts are linked when the Jaccard similarity of their sets of five-word
    shingles is ``least`` or more, and classes are what links connect. Words are runs of characters
    other than ASCII white space. One row per input row: id, class_id (smallest id of the class, null
    only if all are), class_size (rows), kept (the row that stays has the smallest id) and mark, the
    hash of the text. Texts with equal words are one class; so are all texts without words, null
    included. Rows that share id and text are one document given twice. Other columns are ignored.

    ``weights`` only steers which texts are compared. Equal weights look for the similarity that links are
    judged by; with weights that grow with the counts, texts that repeat a passage unequally often may be missed.
    """
    docs = docs.select("id", text_mark("text").alias("mark"), "text")
    signed = stored(sign_texts(docs, weights), "text-signatures")

    def texts_of(keys: DataFrame) -> DataFrame:
        asked = signed.join(small_side(keys), "key").groupBy("key").agg(
            F.min(F.struct(nulls_last("id").alias("at"), "mark")).alias("row")).select("row.*", "key")
        asked = small_side(stored(asked, "candidate-texts"))
        return docs.withColumn("at", nulls_last("id")).join(asked, ["at", "mark"]).select("key", "text")

    classes = stored(similar_classes(signed.select("key", "bands"), texts_of, text_shingles, least), "text-classes")
    rows = signed.join(small_side(classes.withColumnRenamed("node", "key")), "key", "left").select(
        "id", "mark", F.coalesce("root", "key").alias("root"))
    rows = stored(rows, "class-rows")
    heads = rows.groupBy("root").agg(F.min(F.struct(nulls_last("id").alias("id"), "mark")).alias("head"),
                                     F.count(F.lit(1)).alias("class_size"))
    return rows.join(stored(heads, "class-heads"), "root").select(
        "id", F.when(F.col("head.id") < 2**63 - 1, F.col("head.id")).alias("class_id"), "class_size",
        ((nulls_last("id") == F.col("head.id")) & (F.col("mark") == F.col("head.mark"))).alias("kept"), "mark")
