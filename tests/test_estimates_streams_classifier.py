"""Near-duplicates against brute-force Jaccard, the classifier on held-out rows, and streams
fed in several files across a restart, compared with the batch jobs."""

import itertools
import os

from pyspark.sql import functions as F

from termweights.operators import classify as CL
from termweights.operators import similarity as SM
from termweights.operators import weights as W
from termweights.plans import pipeline as P
from termweights.sources.pdf import quarantine_rejected
from termweights.sources.tables import Lexicon, read_table
from termweights.streaming import streams as SS


def _folder(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_near_duplicates_recall_and_precision(spark):
    docs = read_table(spark, _folder(), "documents")
    terms = P.featurize_text_table(docs).select("doc_id", "term")
    sets = {}
    for r in terms.collect():
        sets.setdefault(r.doc_id, set()).add(r.term)
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r.doc_a, r.doc_b): r.similarity for r in SM.minhash_near_duplicates(terms).collect()}
    high = [k for k, v in truth.items() if v >= 0.8]
    assert all(k in got for k in high) or len([k for k in high if k in got]) >= 0.9 * len(high)
    for k, v in got.items():
        assert k in truth and abs(truth[k] - v) < 1e-12


def test_classifier_beats_majority_on_held_out_rows(spark):
    docs = read_table(spark, _folder("sf0.01"), "documents")
    labels = read_table(spark, _folder("sf0.01"), "labels")
    feats = CL.hashed_features(docs)
    train = labels.where(F.xxhash64("doc_id") % 4 != 0)
    test = labels.where(F.xxhash64("doc_id") % 4 == 0)
    scored, _ = CL.train_and_score(feats, train)
    rows = scored.join(test.select("doc_id", F.col("quality").alias("gold")), "doc_id").collect()
    assert rows
    acc = sum(r.prediction == r.gold for r in rows) / len(rows)
    majority = max(sum(r.gold == 1 for r in rows), sum(r.gold == 0 for r in rows)) / len(rows)
    assert acc > majority
    assert scored.count() == feats.count()


def test_streams_across_restart_equal_batch(spark, scratch):
    folder = _folder()
    pdf = read_table(spark, folder, "pdf_files")
    stop, tags, lex = read_table(spark, folder, "stop_words"), read_table(spark, folder, "word_tags"), Lexicon.from_folder(spark, folder)
    landing = f"{scratch}/landing"
    parts = pdf.withColumn("_part", F.pmod(F.xxhash64("doc_name", "modified_at"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/part={i}")
    log = SS.Changelog(spark, f"{scratch}/rows", ["doc_name", "term"])
    hours = SS.Changelog(spark, f"{scratch}/hours", ["hour_start"])
    for upto in (2, 4):
        # The landing folder grows between the two runs; the second run restarts from the checkpoint.
        stream = SS.read_pdf_stream(spark, f"{landing}/part={{{','.join(str(i) for i in range(upto))}}}", pdf.schema,
                                    max_files_per_trigger=1)
        terms, _ = SS.term_counts_stream(stream, stop, tags, lex)
        SS.run_to_end(terms.groupBy("doc_name", "term").agg(F.count(F.lit(1)).alias("n")), log, f"{scratch}/ck-counts")
        SS.run_to_end(SS.records_by_hour(stream), hours, f"{scratch}/ck-hours")
    batch = P.pdf_word_counts(pdf, stop, tags, lex)
    assert sorted(map(tuple, log.latest().select("doc_name", "term", "n").collect())) == sorted(map(tuple, batch.collect()))
    got_hours = {r.hour_start: (r.records, r.bytes) for r in hours.latest().collect()}
    want = pdf.groupBy(F.window("modified_at", "1 hour").start.alias("h")).agg(F.count(F.lit(1)).alias("c"), F.sum("length").alias("b"))
    assert got_hours == {r.h: (r.c, r.b) for r in want.collect()}
    assert W is not None


def test_dedupe_and_new_terms_streams_match_batch(spark, scratch):
    import hashlib
    from collections import defaultdict
    import pyarrow.parquet as pq
    from termweights.plans import runs
    folder = _folder()
    rows = pq.read_table(os.path.join(folder, "pdf_files.parquet")).to_pylist()
    want = defaultdict(list)
    for r in rows:
        want[(r["doc_name"], hashlib.sha256(bytes(r["content"][: r["length"]])).hexdigest())].append(r)
    got = runs.stream_dedupe_records(spark, folder).collect()
    assert len(got) == len(want)
    by = {(r.doc_name, r.length, r.first_modified_at, r.copies) for r in got}
    import datetime as dt

    def naive(t):
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    assert by == {(k[0], v[0]["length"], naive(min(x["modified_at"] for x in v)), len(v)) for k, v in want.items()}
    pdf = read_table(spark, folder, "pdf_files")
    stop, tags, lex = read_table(spark, folder, "stop_words"), read_table(spark, folder, "word_tags"), Lexicon.from_folder(spark, folder)
    from termweights.sources.pdf import extract_pdf_records, split_records
    from termweights.functions.text import utc_date
    acc, _ = split_records(extract_pdf_records(pdf, None, ("doc_name", "modified_at")))
    firsts = P.pdf_terms(acc, stop, tags, lex, keep=("modified_at",)).groupBy("term").agg(F.min("modified_at").alias("f"))
    batch = firsts.groupBy(utc_date(F.col("f")).alias("day")).agg(F.count(F.lit(1)).alias("new_terms"))
    assert sorted(map(tuple, runs.stream_new_terms_by_day(spark, folder).collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_counts_and_scores_equal_batch(spark, scratch):
    folder = _folder()
    pdf = read_table(spark, folder, "pdf_files")
    stop, tags, lex = read_table(spark, folder, "stop_words"), read_table(spark, folder, "word_tags"), Lexicon.from_folder(spark, folder)
    landing = f"{scratch}/landing"
    parts = pdf.withColumn("_part", F.pmod(F.xxhash64("doc_name", "modified_at"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/part={i}")
    job = SS.TermCounts(spark, f"{scratch}/counts", stop, tags, lex)
    job.run(SS.read_pdf_stream(spark, f"{landing}/part=*", pdf.schema, max_files_per_trigger=1))
    want, _ = P.featurize_pdf_corpus(spark, pdf, stop, tags, lex, f"{scratch}/batch")
    cols = ["doc_name", "term", "n", "doc_len", "df", "tf", "idf", "tfidf"]
    got = sorted(map(tuple, job.scores().select(*cols).collect()))
    exp = sorted(map(tuple, want.select(*cols).collect()))
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert a[:5] == b[:5] and all(abs(x - y) < 1e-12 for x, y in zip(a[5:], b[5:]))
    assert sorted(map(tuple, job.current().collect())) == sorted(map(tuple, P.pdf_word_counts(pdf, stop, tags, lex).collect()))
    assert job.rejected().count() == quarantine_rejected(pdf).count()


def test_near_duplicates_sign_whole_sets_and_pair_copies(spark):
    texts = {1: "a b c d e f g h i j", 2: "j i h g f e d c b a a", 3: "a b c d e f g h i x", 4: "p q r", 5: "p q r"}
    terms = spark.createDataFrame([(d, w) for d, t in texts.items() for w in t.split()], "doc_id long, term string").repartition(16)
    signed = {r.doc_id: r for r in SM.signed_sets(terms).collect()}
    assert {d: len(r.terms) for d, r in signed.items()} == {1: 10, 2: 10, 3: 10, 4: 3, 5: 3}
    assert signed[1].mark == signed[2].mark != signed[3].mark and signed[1].bands == signed[2].bands and len(signed[1].bands) == 20
    got = {(r.doc_a, r.doc_b): r.similarity for r in SM.minhash_near_duplicates(terms, bands=100, rows=1).collect()}
    assert got == {(1, 2): 1.0, (4, 5): 1.0, (1, 3): 9 / 11, (2, 3): 9 / 11}
