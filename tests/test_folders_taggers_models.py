"""PDF folders, taggers that see context, stored corpora to score others by, and stores that keep every name."""

import os

import pytest
from pdfmaker import make_pdf
from pyspark.sql import functions as F

from termweights.operators import weights as W
from termweights.operators.tagging import tag_records, tag_tokens, verbs_after_nouns
from termweights.operators.text import record_tokens, stopword_table, surface_filters, tokenize
from termweights.plans import runs
from termweights.plans import stores as ST
from termweights.plans.pipeline import FeatureRun
from termweights.sources.pdf import read_pdf_folder
from termweights.sources.tables import Lexicon, read_table


def _inputs(spark, folder):
    return read_table(spark, folder, "stop_words"), read_table(spark, folder, "word_tags"), Lexicon.from_folder(spark, folder)


def test_folder_of_loose_files(spark, sf0001, scratch):
    files = {"a b/100%25 #1.pdf": make_pdf(["harbour engine"]), "deep/er/ü.pdf": make_pdf(["harbour"]), "top.pdf": make_pdf(["lantern"]),
             "empty.pdf": b"", "notes.txt": b"no pdf"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in put/{name}"), exist_ok=True)
        with open(f"{scratch}/in put/{name}", "wb") as file:
            file.write(content)
    records = read_pdf_folder(spark, f"{scratch}/in put/")
    assert {r.doc_name: (bytes(r.content), r.length) for r in records.collect()} == {n: (c, len(c)) for n, c in files.items()}
    run = FeatureRun(spark, f"{scratch}/out")
    scores = {(r.doc_name, r.term): r for r in run.run(records, *_inputs(spark, sf0001)).collect()}
    assert {d for d, _ in scores} == {"a b/100%25 #1.pdf", "deep/er/ü.pdf", "top.pdf"}
    assert scores["top.pdf", "lantern"].idf == pytest.approx(0.69897, abs=1e-5)  # one of five files
    assert {r.doc_name for r in run.output("rejects").collect()} == {"empty.pdf", "notes.txt"}
    assert run.output("tfidf").count() == run.output("tf").count() == 3
    assert {r.term for r in run.output("vocabulary").collect()} == {t for _, t in scores}


def test_tokens_of_whole_records_equal_filtered_tokens(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text")
    stop = stopword_table(read_table(spark, sf0001, "stop_words"))
    want = surface_filters(tokenize(docs), stop).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("position", "token"))).alias("t"))
    got = record_tokens(docs, stop)
    assert {r.doc_id: r.tokens for r in got.collect() if r.tokens} == {r.doc_id: [t.token for t in r.t] for r in want.collect()}


def test_tagger_sees_records_and_its_faults_reject_them(spark):
    records = spark.createDataFrame([("a", ["one", "two", "one"]), ("b", []), ("c", ["fail"]), ("d", ["short", "x"]), ("e", ["blank"])],
                                    "name string, tokens array<string>")

    def tagger(tokens):
        assert tokens, "a record without tokens needs no tags"
        if tokens == ["fail"]:
            raise KeyError("made up for the test")
        return ["NN"] if "short" in tokens else [""] if "blank" in tokens else [f"{i}{t}" for i, t in enumerate(tokens)]

    got = {r.name: (r.tags, r.reason) for r in tag_records(records, tagger).collect()}
    assert got == {"a": (["0one", "1two", "2one"], None), "b": ([], None), "c": (None, "tagger failed: KeyError"),
                   "d": (None, "missing tag"), "e": (None, "missing tag")}


def test_verbs_after_nouns(spark):
    tags = spark.createDataFrame([("dogs", "NNS", 9), ("bark", "NN", 5), ("bark", "VB", 2), ("loud", "JJ", 3)], "word string, tag string, freq long")
    assert verbs_after_nouns(tags)(["dogs", "Bark", "bark", "loud", "bark", "other"]) == ["NNS", "VB", "VB", "JJ", "NN", "NN"]


def test_lookup_as_context_tagger_gives_the_same_counts(spark, sf0001):
    tags = read_table(spark, sf0001, "word_tags")
    words = runs.tag_pos(spark, sf0001).collect()
    known = {r.token: r.tag for r in words}
    assert tag_tokens(spark.createDataFrame([("Qqq",)], "token string"), tags).first().tag == "NN"
    got = runs.pdf_word_frequency_tagged_by_context(spark, sf0001, lambda tokens: [known[t] for t in tokens])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, runs.pdf_word_frequency_job(spark, sf0001).collect()))


def test_new_documents_scored_alone_or_together(spark, scratch):
    kept = spark.createDataFrame([("d1", "x", 2), ("d1", "y", 1), ("d2", "x", 3)], "doc_name string, term string, n long")
    model = ST.write_corpus_model(kept, 100, f"{scratch}/model")
    new = spark.createDataFrame([("d1", "x", 3), ("d1", "new", 1), ("d9", "y", 5)], "doc_name string, term string, n long")
    together = {(r.doc_name, r.term): (r.n, r.doc_len, r.df, round(r.tfidf, 9)) for r in model.score(new).collect()}
    assert together == {("d1", "x"): (3, 4, 2, round(0.75 * 1.6989700043, 9)), ("d1", "new"): (1, 4, 0, 0.5), ("d9", "y"): (5, 5, 1, 2.0)}
    alone = ST.read_corpus_model(spark, f"{scratch}/model").score(new.where("doc_name = 'd1'")).collect()
    assert {(r.doc_name, r.term): (r.n, r.doc_len, r.df, round(r.tfidf, 9)) for r in alone} == {k: v for k, v in together.items() if k[0] == "d1"}


def test_count_store_keeps_names_that_lines_cannot_hold(spark, scratch):
    schema = "doc_name string, term string, n long"
    seed = spark.createDataFrame([("a@old\t2",)], "line string")
    odd = spark.createDataFrame([("x\ty.pdf", "b", 1), ("line\nbreak.pdf", "c", 2)], schema)
    ST.upsert_document_counts(spark, f"{scratch}/store", odd, seed)
    more = ST.upsert_document_counts(spark, f"{scratch}/store", spark.createDataFrame([("old", "d", 4)], schema))
    assert {tuple(r) for r in more.collect()} == {("x\ty.pdf", "b", 1), ("line\nbreak.pdf", "c", 2), ("old", "d", 4)}


def test_hot_documents_and_terms_are_split(spark, scratch):
    """Half of all rows belong to one document; totals read from files let Spark split it."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    rows = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("doc_name"),
                                       F.sha1(F.col("id").cast("string")).alias("term"), F.lit(1).cast("long").alias("n"))
    rows.repartition(16).write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    W.length_table(counts, "doc_name").write.parquet(f"{scratch}/lengths")
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = W.document_lengths(counts, "doc_name", spark.read.parquet(f"{scratch}/lengths"))
        joined.write.parquet(f"{scratch}/joined")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
