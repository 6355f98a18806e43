"""PDF records, stage-folder layouts and the resumable feature run."""

import math
import os

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from termweights.functions.pdfparse import extract
from termweights.operators import weights as W
from termweights.plans import pipeline as P
from termweights.plans.pipeline import FeatureRun
from termweights.sources.pdf import RUN, _make_udf, extract_pdf_records, split_records
from termweights.sources.stage_text import format_stage_lines, parse_stage_lines
from termweights.sources.tables import Lexicon, read_table

from pdfmaker import make_pdf


def test_extract_pages_escapes_and_rejects():
    text, reason = extract(make_pdf(["spark \\(table\\) stream", "graph"], flate=True), 10**6)
    assert reason is None and text.split() == ["spark", "(table)", "stream", "graph"]
    pdf = make_pdf(["one two"])
    assert extract(pdf + b"stale stale", len(pdf)) == (extract(pdf, len(pdf))[0], None)
    reasons = {extract(b"", 0)[1], extract(b"PK\x03\x04zip", 7)[1], extract(make_pdf(["x"], encrypt=True), 10**6)[1],
               extract(make_pdf(["x" * 50]), 40)[1]}
    assert None not in reasons and len(reasons) == 4


def test_records_split_and_names_kept(spark):
    pdf = make_pdf(["alpha beta"])
    rows = [("a@b.pdf", bytearray(pdf), len(pdf)), ("k=v.pdf", bytearray(pdf), len(pdf)), ("bad", bytearray(b"<html>"), 6),
            ("empty", bytearray(b""), 0)]
    df = spark.createDataFrame(rows, "doc_name string, content binary, length int")
    acc, rej = split_records(extract_pdf_records(df, None, ("doc_name", "length")))
    assert sorted(r.doc_name for r in acc.collect()) == ["a@b.pdf", "k=v.pdf"]
    assert sorted(r.doc_name for r in rej.collect()) == ["bad", "empty"]


def test_stage_lines_round_trip_and_refusals(spark):
    rows = spark.createDataFrame(
        [("d@x", "graph", 0.3010299956639812, 0.5), ("d2", "tiny", 2.5e-4, 1e-300), ("d3", "bad@term", 1.0, 1.0),
         ("d4", "tab\tterm", 1.0, 1.0)], "doc_name string, term string, tfidf double, tf double")
    lines, refused = format_stage_lines(rows, "scores")
    assert sorted(r.term for r in refused.collect()) == ["bad@term", "tab\tterm"]
    back, rejected = parse_stage_lines(lines, "scores")
    assert rejected.count() == 0
    got = {(r.doc_name, r.term): (r.tfidf, r.tf) for r in back.collect()}
    assert got == {("d@x", "graph"): (0.3010299956639812, 0.5), ("d2", "tiny"): (2.5e-4, 1e-300)}


def test_counts_parser_rejects_malformed(spark):
    lines = spark.createDataFrame([("a@d\t3",), ("a@d@e\t1",), ("a@d\t-1",), ("a@d\t2\r",), ("ad\t2",), ("a@d 2",),
                                   ("@d\t1",), ("a@\t1",), ("a@d\t1\t2",), ("",)], "line string")
    valid, rejected = parse_stage_lines(lines, "counts")
    assert sorted((r.doc_name, r.term, r.n) for r in valid.collect()) == [("d", "a", 3), ("d@e", "a", 1)]
    assert rejected.count() == 8


def _lexicon(spark):
    senses = spark.createDataFrame([("spark", "n", 1, "n1")], "lemma string, pos string, sense_no int, synset_id string")
    synsets = spark.createDataFrame([("n1", "n", "noun.act", ["spark", "flicker"], "g")],
                                    "synset_id string, pos string, category string, words array<string>, gloss string")
    irregular = spark.createDataFrame([], "form string, pos string, base string, rank int")
    return Lexicon(senses, synsets, None, irregular)


def test_feature_run_resumes_to_the_same_result(spark, scratch):
    texts = {"d1": "spark spark table stream", "d2": "spark table table graph graph graph", "d3": "spark vector"}
    rows = []
    for name, text in texts.items():
        pdf = make_pdf([text], flate=name == "d2")
        rows.append((name, bytearray(pdf), len(pdf)))
    pdf = make_pdf(["vector"])
    rows.append(("d3", bytearray(pdf), len(pdf)))  # a second record of d3 adds to its counts
    rows.append(("bad", bytearray(b"junk"), 4))
    pdfs = spark.createDataFrame(rows, "doc_name string, content binary, length int")
    stop = spark.createDataFrame([("the",)], "word string")
    tags = spark.createDataFrame([("spark", "NN", 1)], "word string, tag string, freq long")
    lex = _lexicon(spark)
    once = FeatureRun(spark, f"{scratch}/once").run(pdfs, stop, tags, lex)
    FeatureRun(spark, f"{scratch}/twice").run(pdfs, stop, tags, lex, stop_after="kept")
    resumed = FeatureRun(spark, f"{scratch}/twice", mode="resume").run(pdfs, stop, tags, lex)
    a = sorted(tuple(r) for r in once.collect())
    b = sorted(tuple(r) for r in resumed.collect())
    assert a == b
    s = {(r.doc_name, r.term): r for r in once.collect()}
    assert s[("d1", "spark")].n == 2 and s[("d1", "flicker")].n == 2 and s[("d1", "spark")].doc_len == 6
    assert s[("d3", "vector")].n == 2
    assert math.isclose(s[("d2", "graph")].idf, math.log10(4 / 1))
    run = FeatureRun(spark, f"{scratch}/twice", mode="resume")
    maps = run.output("tfidf").collect()
    assert {r.doc_name for r in maps} == {"d1", "d2", "d3"}
    assert {r.term for r in run.output("vocabulary").collect()} == {k[1] for k in s}
    assert run.output("rejects").count() == 1


def test_refuses_existing_output(spark, scratch):

    pdf = make_pdf(["alpha"])
    pdfs = spark.createDataFrame([("d", bytearray(pdf), len(pdf))], "doc_name string, content binary, length int")
    stop = spark.createDataFrame([("the",)], "word string")
    tags = spark.createDataFrame([("alpha", "NN", 1)], "word string, tag string, freq long")
    FeatureRun(spark, f"{scratch}/o").run(pdfs, stop, tags, _lexicon(spark))
    with pytest.raises(FileExistsError):
        FeatureRun(spark, f"{scratch}/o")
    with pytest.raises(ValueError):
        FeatureRun(spark, f"{scratch}/p").run(pdfs, stop, tags, _lexicon(spark), n_docs=0)
    assert W is not None and F is not None


def _small_inputs(spark, texts):
    rows = [(name, bytearray(make_pdf([text])), len(make_pdf([text]))) for name, text in texts.items()]
    return (spark.createDataFrame(rows, "doc_name string, content binary, length int"),
            spark.createDataFrame([("the",)], "word string"),
            spark.createDataFrame([("spark", "NN", 1)], "word string, tag string, freq long"), _lexicon(spark))


def test_names_with_tabs_and_line_breaks_keep_their_scores(spark, scratch):
    inputs = _small_inputs(spark, {"a\nb.pdf": "table graph", "c\td.pdf": "graph stream"})
    run = FeatureRun(spark, f"{scratch}/odd-names")
    scores = run.run(*inputs)
    assert {(r.doc_name, r.term) for r in scores.collect()} == {
        ("a\nb.pdf", "table"), ("a\nb.pdf", "graph"), ("c\td.pdf", "graph"), ("c\td.pdf", "stream")}
    assert run.output("counts_text").count() == 0 and run.output("counts_refused").count() == 4


@pytest.mark.parametrize("stop", ["records", "counts", "kept", "scores", "maps"])
def test_resume_goes_on_with_the_newest_run(spark, scratch, stop):
    old, new = _small_inputs(spark, {"old": "table table"}), _small_inputs(spark, {"new": "graph stream", "more": "graph"})
    out = f"{scratch}/{stop}"
    FeatureRun(spark, out).run(*old)
    FeatureRun(spark, out, mode="overwrite").run(*new, stop_after=stop)
    resumed = FeatureRun(spark, out, mode="resume").run(*new)
    fresh = FeatureRun(spark, f"{scratch}/fresh-{stop}").run(*new)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))


def test_page_with_font_dictionary_and_length_given_elsewhere():
    import random
    import zlib
    from termweights.functions.pdfparse import extract
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices("abcdefgh ", k=rng.randint(1, 40)))
        data = zlib.compress(f"BT ({text}) Tj ET".encode())
        pdf = (b"%PDF-1.4\n1 0 obj << /Type /Catalog /Pages 2 0 R >> endobj\n2 0 obj << /Type /Pages /Kids [3 0 R] /Count 1 >> endobj\n"
               b"3 0 obj << /Resources << /Font << /F1 << /Type /Font >> >> >> /Type /Page /Contents 4 0 R >> endobj\n"
               b"4 0 obj << /Filter /FlateDecode /Length 5 0 R >> stream\n" + data + b"\nendstream endobj\n5 0 obj "
               + str(len(data)).encode() + b" endobj\ntrailer << /Root 1 0 R >>\n%%EOF")
        assert extract(pdf, len(pdf)) == (text, None)


def test_terms_without_occurrences_and_empty_documents_are_scored(spark):
    from termweights.operators.weights import document_lengths, tfidf
    counts = spark.createDataFrame([("a", "x", 2), ("a", "zero", 0), ("b", "x", 0)], "doc_id string, term string, n long")
    got = {(r.doc_id, r.term): (r.df, r.tf) for r in tfidf(document_lengths(counts), 2).collect()}
    assert got == {("a", "x"): (1, 1.0), ("a", "zero"): (0, 0.0), ("b", "x"): (1, 0.0)}


def test_rejected_tagged_documents(spark):
    from termweights.operators.tagging import rejected_tagged
    docs = spark.createDataFrame([(1, "a_NN b c_d_e"), (2, "a_NN"), (3, None), (4, " ")], "doc_id long, tagged string")
    assert [tuple(r) for r in rejected_tagged(docs).collect()] == [(1, "a_NN b c_d_e", ["b", "c_d_e"])]


def test_only_valid_bytes_reach_the_parser(spark):
    records = spark.createDataFrame([("a", bytearray(b"12345678"), 3), ("b", bytearray(b"12"), 0), ("c", None, 5)],
                                    "doc_name string, content binary, length int")
    got = extract_pdf_records(records, lambda content, length: (f"{content and len(content)} {length}", None))
    assert {r.doc_name: r.text for r in got.collect()} == {"a": "3 3", "b": "b'' 0", "c": "None 5"}


def test_texts_leave_python_in_small_runs():
    parsed = []
    udf = _make_udf(lambda content, length: (parsed.append(length) or content.decode(), None))
    batch = pa.array([b"text"] * (RUN + 5), pa.binary()), pa.array(range(RUN + 5), pa.int32())
    texts = udf.func(iter([batch, batch]))
    assert len(next(texts)) == len(parsed) == RUN  # the rest of the batch has not been parsed yet
    assert [len(some) for some in texts] == [5, RUN, 5]


def test_stage_lines_are_compressed(spark, sf0001, scratch):
    tables = [read_table(spark, sf0001, t) for t in ("pdf_files", "stop_words", "word_tags")]
    run = FeatureRun(spark, scratch)
    run.run(tables[0].limit(5), *tables[1:], Lexicon.from_folder(spark, sf0001), stop_after="counts")
    files = [name for name in os.listdir(run.complete_path("counts_text").removeprefix("file:")) if name.startswith("part-")]
    assert files and all(name.endswith(".txt.gz") for name in files)
    assert run.output("counts_text").count() == run.output("counts").count()


def test_counts_of_a_document_lie_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "WHOLE", 2)
    rows = [(f"d{i % 7}", "graph spark table") for i in range(14)] + [("large", "graph graph")] * 9 + [(None, "spark")] * 3
    records = spark.createDataFrame(rows, "doc_name string, text string").repartition(5)
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        P.counts_together(records, lambda r: r.select("doc_name", F.explode(F.split("text", " ")).alias("term"))).write.parquet(f"{tmp_path}/counts")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    stored = spark.read.parquet(f"{tmp_path}/counts").withColumn("file", F.input_file_name()).collect()
    small = {f"d{i}" for i in range(7)}
    assert sorted((str(r.doc_name), r.term, r.n) for r in stored) == sorted(
        [(d, t, 2) for d in small for t in ("graph", "spark", "table")] + [("large", "graph", 18), ("None", "spark", 3)])
    assert len({(r.doc_name, r.file) for r in stored if r.doc_name in small}) == len(small)


def test_larger_texts_are_counted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(P, "TEXT_BYTES", 100)
    records = spark.createDataFrame([(f"d{i}", "graph spark table") for i in range(200)], "doc_name string, text string")
    counts = P.counts_together(records, lambda r: r.select("doc_name", F.explode(F.split("text", " ")).alias("term")))
    assert counts.rdd.getNumPartitions() == 34  # 200 texts of 17 bytes
    assert counts.count() == 600
