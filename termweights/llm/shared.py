"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from termweights.config import new_run_dir

#: Lookup sides are broadcast up to this many rows of a few numbers each; larger ones are shuffled.
BROADCAST_ROWS = 500_000


#: Whole texts handed to Python at once.
TEXT_ROWS = 1000
#: Sets how many rows Spark hands to Python at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so later steps start from files.

    A lost executor then costs its own tasks only, and Spark can split skewed joins between two
    stored tables, since both sides are plain shuffles. Where rows are long, ``batch_rows`` bounds how
    many of them Python and Spark hold at once; the session's own setting returns afterwards.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows or usual))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast only when it has at most ``rows`` rows.

    Meant for stored tables, which are cheap to count. Tables of a single number may have more rows.
    """
    return F.broadcast(df) if df.count() <= rows else df


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows that hold about ``max_bytes`` of text.

    Every row is passed on once; a longer text forms a run of its own, so memory is bounded by the
    larger of ``max_bytes`` and the longest single text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(utf8(batch.column(column))[1])
        start, held = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        yield batch.slice(start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def long_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Lists of 64-bit numbers that lie one behind the other in ``values``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).view(np.int64)))


def text_mark(column: str) -> F.Column:
    """A hash of a text; with the id it names a row even where ids are null or repeat."""
    return F.xxhash64(F.coalesce(column, F.lit("")))


def nulls_last(column: str) -> F.Column:
    """Sort key that puts null ids behind all others."""
    return F.coalesce(F.col(column), F.lit(2**63 - 1))


def with_field(docs: DataFrame, name: str, kind: str | DataType) -> StructType:
    """The schema of ``docs`` with one more column."""
    return StructType(list(docs.schema.fields)).add(name, kind)
