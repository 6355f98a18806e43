"""PDF records to text as a distributed job.

The parser is the only Python step of the PDF path. It runs as an Arrow UDF over ``(content, length)``, so Spark partitions the records, keeps every other column in the JVM, and a bad
record becomes a row with a reason instead of a failed task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweights.config import spread
from termweights.functions import pdfparse

# The parser travels with the task (pickled by value), so executors need no installed copy of
# this package for the PDF step.
cloudpickle.register_pickle_by_value(pdfparse)

#: Records whose texts are held in Python at once.
RUN = 64
EXTRACT_TYPE = T.StructType([T.StructField("text", T.StringType()), T.StructField("reason", T.StringType())])


def _make_udf(extractor: Callable[[bytes, int], tuple] | None):
    fn = extractor or pdfparse.extract

    @F.arrow_udf(EXTRACT_TYPE)
    def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Texts go back to Spark in small runs, so Python holds one batch of records, whose bytes Spark bounds, and one run of texts.
        for content, length in batches:
            for start in range(0, len(content), RUN):
                pairs = [fn(c.as_py(), n.as_py()) for c, n in zip(content.slice(start, RUN), length.slice(start, RUN))]
                yield pa.StructArray.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["text", "reason"])
            del content, length

    # Spark would otherwise repeat the call in filters on its result.
    return _extract.asNondeterministic()


def extract_pdf_records(pdf_files: DataFrame, extractor=None, keep: tuple[str, ...] = ("doc_name", "length", "modified_at")) -> DataFrame:
    """One row per record with ``text`` (null when rejected) and ``reason`` (null when accepted).

    Only the first ``length`` bytes of ``content`` are read and handed to Python. ``extractor`` may replace the built-in
    parser: a function ``(bytes, length) -> (text, reason)``.
    """
    cols = [c for c in keep if c in pdf_files.columns]
    x = _make_udf(extractor)(F.col("content"), F.col("length")).alias("x")
    others = [c for c in (*cols, "length") if c != "content"]
    valid = F.substring("content", F.lit(1), F.greatest("length", F.lit(0))).alias("content")
    src = pdf_files.select(*dict.fromkeys(others), valid)
    src = src if src.isStreaming else spread(src)
    return src.select(*cols, x).select(*cols, "x.text", "x.reason")


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` of extracted records."""
    return records.where(F.col("reason").isNull()), records.where(F.col("reason").isNotNull())


def extract_pdf_text(pdf_files: DataFrame, extractor=None) -> DataFrame:
    """Accepted records as ``doc_name, text``, repeats kept."""
    acc, _ = split_records(extract_pdf_records(pdf_files, extractor, ("doc_name",)))
    return acc.select("doc_name", "text")


def quarantine_rejected(pdf_files: DataFrame, extractor=None) -> DataFrame:
    """Rejected records as ``doc_name, length, reason``, one row per occurrence."""
    _, rej = split_records(extract_pdf_records(pdf_files, extractor, ("doc_name", "length")))
    return rej.select("doc_name", "length", "reason")


def read_pdf_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a folder tree as records: ``doc_name, content, length, modified_at``.

    A file's name is its path below ``folder``, with ``/`` between the parts and nothing encoded. Empty files
    (without a modification time) and files that are no PDFs come along and are rejected later with a reason.
    As in all of Spark's readers, names that begin with ``_`` or ``.`` are passed over. Small files share tasks.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(root).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", "content", F.col("length").cast("int").alias("length"), F.col("modificationTime").alias("modified_at"))
    # Spark lists empty files but does not read them; it writes local paths in two ways.
    listed = spark.createDataFrame([(re.sub("^file:/+", "file:/", unquote(f)),) for f in files.inputFiles()], "path string")
    empty = listed.join(files.select("path"), "path", "left_anti").select(
        "path", F.lit(b"").alias("content"), F.lit(0).alias("length"), F.lit(None).cast("timestamp").alias("modified_at"))
    return files.unionByName(empty).select(F.substr("path", F.lit(len(root) + 2)).alias("doc_name"), "content", "length", "modified_at")
