"""Removal of fuzzy copies of lines by MinHash.

Every distinct line gets a signature of its character shingles: each shingle is hashed once and counts
in one register, and registers that stay empty borrow from others in a fixed order. Bands of registers
name candidates; their shingle sets are compared exactly, and links between similar lines join to
components. The first line of each component stays, all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from termweights.llm.hashing import BASE, IS_SPACE, distinct_elements, range_hashes
from termweights.llm.near_duplicates import band_values
from termweights.llm.shared import TEXT_ROWS, long_lists, nulls_last, small_side, stored, text_mark, text_pieces, utf8
from termweights.llm.similar_sets import similar_classes

SHINGLE = 5
#: Texts are read in pieces of so many bytes, whose arrays fit a processor's cache.
PIECE_BYTES = 1 << 18
BANDS, BAND_ROWS = 16, 6
REGISTERS = BANDS * BAND_ROWS
EMPTY = np.uint64(2**64 - 1)

#: For every register the others in a fixed random order, to borrow from while it is empty.
_LENDERS = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)) + 2 * np.eye(REGISTERS), 1)[:, :-1]


class TextLines:
    """The lines with other characters than white space of a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        rows = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
        breaks = np.flatnonzero(codes == 10)
        # A line begins at each text and behind each break; a text's own lines come before the next text.
        start = np.concatenate([breaks + 1, rows[:-1]])
        row = np.concatenate([np.searchsorted(rows, breaks, "right") - 1, np.arange(len(rows) - 1)])
        order = np.lexsort((start, row))
        start, row = start[order], row[order]
        end = np.minimum(np.append(breaks, len(codes))[np.searchsorted(breaks, start)], rows[row + 1])
        at = np.arange(len(row)) - np.searchsorted(row, row)
        solid = np.concatenate([[0], np.cumsum((codes > 32) | ~IS_SPACE[np.minimum(codes, 255)])])
        some = solid[end] > solid[start]
        self.start, self.end, self.row, self.at = start[some], end[some], row[some], at[some]
        values = codes.astype(np.uint64)
        values += np.uint64(1)
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        self.values = values

    def keys(self) -> np.ndarray:
        """One hash of each whole line."""
        return range_hashes(self.values, self.start, self.end)

    def shingles(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``lines`` and hash of every shingle; a shorter line is one shingle."""
        n = len(self.values)
        hashes = np.zeros(n, np.uint64)
        some = hashes[:max(0, n - SHINGLE + 1)]
        for i in range(SHINGLE if len(some) else 0):
            some *= np.uint64(BASE)
            some += self.values[i:i + len(some)]
        _stir(hashes)
        size = self.end[lines] - self.start[lines]
        short = size < SHINGLE
        hashes[self.start[lines[short]]] = _stir(range_hashes(self.values, self.start[lines[short]], self.end[lines[short]]))
        counts = np.where(short, 1, size - SHINGLE + 1)
        # Lines are in order, so their shingles are too, with gaps at their ends and at other lines.
        cover = np.zeros(n + 1, np.int8)
        cover[self.start[lines]] += 1
        cover[self.start[lines] + counts] -= 1
        return np.repeat(np.arange(len(lines)), counts), hashes[np.cumsum(cover[:-1], dtype=np.int8).view(bool)]


def _stir(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, in place."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def line_signatures(of: np.ndarray, hashes: np.ndarray, lines: int) -> np.ndarray:
    """MinHash signatures from one hash per shingle; every line has at least one shingle."""
    register = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    table = np.full(lines * REGISTERS, EMPTY)
    np.minimum.at(table, of * REGISTERS + register, hashes)
    table = table.reshape(lines, REGISTERS)
    full = table.copy()
    line, register = np.nonzero(table == EMPTY)
    for turn in range(REGISTERS - 1):
        if not len(line):
            break
        lent = table[line, _LENDERS[register, turn]]
        full[line, register] = lent
        line, register = line[lent == EMPTY], register[lent == EMPTY]
    return full


def sign_lines(docs: DataFrame) -> DataFrame:
    """All lines of ``docs`` (id, mark, text) but blank ones: id, mark, at (number in the text, from 0),
    key (equal for equal lines) and bands, which only one of several equal lines in a batch has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, max_bytes=PIECE_BYTES):
            lines = TextLines(*utf8(piece.column("text")))
            if not len(lines.row):
                continue
            keys = lines.keys()
            _, new = np.unique(keys, return_index=True)
            new.sort()
            bands = band_values(line_signatures(*lines.shingles(new), len(new)), BANDS, BAND_ROWS)
            sizes = np.zeros(len(keys), np.int64)
            sizes[new] = BANDS
            row = pa.array(lines.row)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(row), piece.column("mark").take(row), pa.array(lines.at.astype(np.int32)),
                 pa.array(keys.view(np.int64)), long_lists(bands.ravel(), sizes)], ["id", "mark", "at", "key", "bands"])

    return docs.select("id", "mark", "text").mapInArrow(
        run, docs.select("id", "mark").schema.add("at", "integer").add("key", "long").add("bands", ArrayType(LongType())))


def line_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of the distinct shingles of a batch of single lines."""
    lines = TextLines(data, offsets)
    of, hashes = lines.shingles(np.arange(len(lines.row)))
    return distinct_elements(lines.row[of], hashes, len(offsets) - 1)[:2]


def remove_copied_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Remove lines that nearly repeat an earlier line of the corpus.

    ``docs`` has id, text and any other columns, which stay. Lines are split at line feeds; two are
    linked when the Jaccard similarity of their sets of five-character shingles is ``least`` or more,
    or when they are equal. Of all lines that links connect, the first stays (smallest id, null ids
    last, then its place in the text). Blank lines stay where they are. Columns n_lines (not blank) and
    n_removed are added, and replace others of these names. Null texts have no lines and stay null.
    Rows that share id and text are one document given twice and lose the same lines.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    given, docs = docs, docs.select("id", "text", text_mark("text").alias("mark"))
    lines = stored(sign_lines(docs), "text-lines", TEXT_ROWS)
    place = F.struct(nulls_last("id").alias("id"), "mark", "at")
    firsts = stored(lines.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "distinct-lines")

    def texts_of(keys: DataFrame) -> DataFrame:
        asked = firsts.join(small_side(keys), "key").select("first.*", "key")
        asked = asked.groupBy(F.col("id").alias("place"), "mark").agg(F.collect_list(F.struct("at", "key")).alias("asked"))
        asked = small_side(stored(asked, "candidate-places"))
        split = docs.select(nulls_last("id").alias("place"), "mark", F.split("text", "\n").alias("lines"))
        found = split.join(asked, ["place", "mark"])
        return found.select(F.explode(F.transform("asked", lambda a: F.struct(
            a["key"].alias("key"), F.col("lines")[a["at"]].alias("text")))).alias("line")).select("line.*")

    classes = similar_classes(lines.where(F.size("bands") > 0).select("key", "bands"), texts_of, line_shingles, least)
    named = stored(firsts.join(small_side(classes.withColumnRenamed("node", "key")), "key", "left")
                   .select("key", "first", "n", F.coalesce("root", "key").alias("root")), "named-lines")
    kept = named.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("n")).where("n > 1").select("root", "keep")
    repeated = stored(named.join(stored(kept, "kept-lines"), "root").select("key", "keep"), "repeated-lines")
    gone = (lines.select("id", "mark", "at", "key").join(small_side(repeated), "key").where(place != F.col("keep"))
            .groupBy(nulls_last("id").alias("gone_id"), F.col("mark").alias("gone_mark")).agg(F.collect_set("at").alias("gone_lines")))

    def lines_left(split: F.Column) -> F.Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("gone_lines"))
        return F.array_join(F.transform(numbers, lambda i: split[i]), "\n")

    # As the variable of an outer function the text is split once, not again for every line.
    left = F.transform(F.array(F.split("text", "\n")), lines_left)[0]
    removed = stored(gone, "removed-lines")
    # Keys are columns of their own, since a join would hash the text anew for every comparison.
    given = given.withColumns({"document_place": nulls_last("id"), "document_mark": text_mark("text")})
    joined = given.join(removed, (F.col("document_place") == F.col("gone_id")) & (F.col("document_mark") == F.col("gone_mark")), "left")
    solid = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D][^\\n]*")), F.lit(0))
    return joined.select(*[F.when(removed["gone_lines"].isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else given[c]
                           for c in columns],
                         solid.cast("long").alias("n_lines"),
                         F.coalesce(F.size(removed["gone_lines"]), F.lit(0)).cast("long").alias("n_removed"))
