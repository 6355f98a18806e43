"""Structured Streaming jobs over PDF records arriving in a folder.

Ingestion figures, copies of records and first days of terms are streaming aggregations in update mode
(state kept by Spark, checkpointed) with no watermark, so a late record still updates its own key,
however late. Counts per document and term are as many as the corpus has terms, too many for that state:
each micro-batch is counted by itself, and readers add the counts up. Rows of every micro-batch go through ``foreachBatch`` into a changelog folder: one folder per epoch, one attempt
subfolder per execution of that epoch. A replayed epoch writes a new attempt; readers take the newest
complete attempt of each epoch and the newest epoch of each key, so a restart neither loses nor
double counts. Static inputs (stop list, tag lexicon, lexicon) join the stream as broadcast tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.config import is_complete, list_dir
from termweights.functions.text import month_of
from termweights.operators import weights as W
from termweights.plans.pipeline import counts_together, pdf_terms
from termweights.sources.pdf import extract_pdf_records, split_records

DOC = "doc_name"


def read_pdf_stream(spark: SparkSession, path: str, schema, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """PDF records (``doc_name, content, length, modified_at``) as a file stream of Parquet files.

    ``path`` is a folder, one file, or a pattern.
    """
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


class Changelog:
    """Epoch folders of updated rows; ``latest`` gives the current row of every key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        path = f"{self.root}/epoch={epoch_id:012d}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.parquet(path, compression="zstd")

    def _newest_complete(self, folder: str) -> str | None:
        done = [a for a in sorted(list_dir(self.spark, folder)) if is_complete(self.spark, f"{folder}/{a}")]
        return f"{folder}/{done[-1]}" if done else None

    def complete_paths(self) -> list[str]:
        """The newest complete attempt of every epoch."""
        found = (self._newest_complete(f"{self.root}/{name}") for name in list_dir(self.spark, self.root))
        return [path for path in found if path]

    def total(self, schema: str) -> DataFrame:
        """The sum of every value over all epochs, for batches that hold what they add, one row for each key."""
        paths = self.complete_paths()
        rows = self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        if len(paths) == 1:
            return rows.drop("_epoch")
        values = [c for c in rows.columns if c not in self.keys and c != "_epoch"]
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])

    def latest(self, schema: str | None = None) -> DataFrame:
        paths = self.complete_paths()
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{self.root} holds no complete epoch")
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(*paths)
        vals = [c for c in rows.columns if c not in self.keys and c != "_epoch"]
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*vals), "_epoch").alias("_v"))
        return best.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in vals])


def run_to_end(stream: DataFrame, log: Changelog, checkpoint: str, mode: str = "update"):
    """Process everything available now, then stop; state and progress live in ``checkpoint``."""
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(log.write_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def append_to_end(stream: DataFrame, path: str, checkpoint: str):
    """Append a stream to a Parquet folder (exactly once through the file sink's log)."""
    q = (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def _records(stream: DataFrame) -> DataFrame:
    return extract_pdf_records(stream, None, (DOC, "length", "modified_at"))


def records_by_hour(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: records, accepted, rejected and bytes per UTC hour of modification."""
    recs = _records(stream)
    hour = F.window("modified_at", "1 hour").start
    rej = F.col("reason").isNotNull()
    return recs.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum((~rej).cast("long")).alias("accepted"),
        F.sum(rej.cast("long")).alias("rejected"), F.sum(F.col("length").cast("long")).alias("bytes"))


def record_digest(stream: DataFrame) -> DataFrame:
    """Add ``digest``: SHA-256 of the record's valid bytes (stale trailing bytes ignored)."""
    return stream.withColumn("digest", F.sha2(F.expr("substring(content, 1, length)"), 256))


def distinct_records(stream: DataFrame) -> DataFrame:
    """Each distinct record (name and valid bytes) passed on once, at its first arrival."""
    return record_digest(stream).dropDuplicates([DOC, "digest"]).drop("digest")


def duplicate_stats(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per distinct record: ``doc_name, digest, length, first_modified_at, copies``."""
    return record_digest(stream).groupBy(DOC, "digest").agg(
        F.first("length").alias("length"), F.min("modified_at").alias("first_modified_at"),
        F.count(F.lit(1)).alias("copies"))


def term_counts_stream(stream: DataFrame, stopwords, word_tags, lexicon, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(terms, rejected)``: term occurrences of accepted records and the rejected records."""
    accepted, rejected = split_records(_records(stream))
    return pdf_terms(accepted, stopwords, word_tags, lexicon, keep=keep), rejected.select(DOC, "length", "modified_at", "reason")


class RecordStream:
    """Base of jobs over PDF records as they arrive, below ``root``.

    A first stream parses every record once and appends it to ``records``, exactly once also after a
    restart. What follows reads from there: one stream counts each micro-batch and stores the counts, and another
    passes rejected records on to ``quarantine``. A batch that runs again replaces its own counts, so none is lost or
    counted twice.
    """

    keys: list[str]

    def __init__(self, spark: SparkSession, root: str, stopwords, word_tags, lexicon):
        self.spark, self.root, self.lists = spark, root.rstrip("/"), (stopwords, word_tags, lexicon)
        self.results = Changelog(spark, f"{self.root}/results", self.keys)

    def count(self, records: DataFrame) -> DataFrame:
        """What one batch of parsed records adds to the counts: the keys and ``n``."""
        raise NotImplementedError

    def run(self, stream: DataFrame) -> None:
        """Take in all that has arrived, then stop; a later run goes on from there."""
        records = _records(stream)
        append_to_end(records, f"{self.root}/records", f"{self.root}/checkpoint-records")
        parsed = self.spark.readStream.schema(records.schema).parquet(f"{self.root}/records")
        query = (parsed.writeStream.option("checkpointLocation", f"{self.root}/checkpoint-results").trigger(availableNow=True)
                 .foreachBatch(lambda batch, epoch: self.results.write_batch(self.count(batch), epoch)).start())
        query.awaitTermination()
        append_to_end(split_records(parsed)[1].drop("text"), f"{self.root}/quarantine", f"{self.root}/checkpoint-quarantine")

    def rejected(self) -> DataFrame:
        """Records that could not be read, with the reason."""
        return self.spark.read.parquet(f"{self.root}/quarantine")


class TermTrends(RecordStream):
    """Documents and occurrences per term and month."""

    keys = ["term", "month", DOC]

    def count(self, records: DataFrame) -> DataFrame:
        terms = pdf_terms(split_records(records)[0], *self.lists, keep=("modified_at",))
        return terms.groupBy("term", month_of("modified_at").alias("month"), DOC).agg(F.count(F.lit(1)).alias("n"))

    def current(self) -> DataFrame:
        """``term, month, docs, occurrences``; a document counts once, in however many batches it came."""
        seen = self.results.total(f"term string, month date, {DOC} string, n bigint")
        return seen.groupBy("term", "month").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("occurrences"))


class TermCounts(RecordStream):
    """Term counts per document name, and scores of everything that has arrived so far."""

    keys = [DOC, "term"]

    def count(self, records: DataFrame) -> DataFrame:
        return counts_together(split_records(records)[0], lambda accepted: pdf_terms(accepted, *self.lists))

    def current(self) -> DataFrame:
        return self.results.total(f"{DOC} string, term string, n bigint")

    def scores(self, cut_percent: float = 0.04) -> DataFrame:
        """TF-IDF of the whole corpus as of now: ``doc_name, term, n, doc_len, df, tf, idf, tfidf``.

        A new document changes the corpus size and with it every score, so scores are computed from the
        current counts when they are read; a micro-batch writes the counts that it changes only.
        """
        return W.score_corpus(self.current(), DOC, cut_percent, None, self.spark.read.parquet(f"{self.root}/records"))
