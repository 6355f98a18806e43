"""Monthly trends from a stream equal those of one batch, whatever the order and number of micro-batches."""

import os

from pyspark.sql import functions as F

from termweights.plans import runs
from termweights.sources.tables import Lexicon, read_table
from termweights.streaming import streams as SS


def test_streamed_trends_equal_a_batch(spark, sf0001, scratch):
    want = sorted(map(tuple, runs.term_trends_by_month(spark, sf0001).collect()))
    pdf = read_table(spark, sf0001, "pdf_files")
    rejected = runs.quarantine_rejected_records(spark, sf0001).count()
    job = SS.TermTrends(spark, f"{scratch}/job", *(read_table(spark, sf0001, t) for t in ("stop_words", "word_tags")),
                        Lexicon.from_folder(spark, sf0001))
    os.makedirs(f"{scratch}/in")
    stream = SS.read_pdf_stream(spark, f"{scratch}/in", pdf.schema, max_files_per_trigger=1)
    # Parts by hash split documents over batches; the second run goes on where the first one stopped.
    for part in (2, 0, 1):
        pdf.where(F.pmod(F.xxhash64("content", "modified_at"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{scratch}/in")
        if part != 2:
            job.run(stream)
    job.run(stream)
    assert sorted(map(tuple, job.current().collect())) == want
    assert spark.read.parquet(f"{scratch}/job/quarantine").count() == rejected


def test_counts_of_terms_stay_out_of_the_stream_state(spark, sf0001, scratch):
    # A batch stores its own counts; state per document and term would outgrow the memory of the executors.
    pdf = read_table(spark, sf0001, "pdf_files")
    pdf.limit(3).write.parquet(f"{scratch}/in")
    for job in (SS.TermTrends, SS.TermCounts):
        started = job(spark, f"{scratch}/{job.__name__}", *(read_table(spark, sf0001, t) for t in ("stop_words", "word_tags")),
                      Lexicon.from_folder(spark, sf0001))
        started.run(SS.read_pdf_stream(spark, f"{scratch}/in", pdf.schema))
        assert os.listdir(f"{scratch}/{job.__name__}/checkpoint-results/commits")
        assert not os.path.exists(f"{scratch}/{job.__name__}/checkpoint-results/state")


def test_streamed_counts_of_a_document_lie_together(spark, sf0001, scratch):
    pdf = read_table(spark, sf0001, "pdf_files")
    pdf.limit(20).write.parquet(f"{scratch}/in")
    job = SS.TermCounts(spark, f"{scratch}/job", *(read_table(spark, sf0001, t) for t in ("stop_words", "word_tags")),
                        Lexicon.from_folder(spark, sf0001))
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        job.run(SS.read_pdf_stream(spark, f"{scratch}/in", pdf.schema))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    rows = spark.read.parquet(*job.results.complete_paths()).select("doc_name", F.input_file_name().alias("file")).distinct().collect()
    assert len({r.file for r in rows}) > 1
    assert len(rows) == len({r.doc_name for r in rows})
