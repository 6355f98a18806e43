"""Hand-derived cases for tokens, filters, scores and the frequency cut."""

import math

from pyspark.sql import functions as F

from termweights.operators import text as TX
from termweights.operators import weights as W
from termweights.plans.pipeline import featurize_text_table


def test_tokens_and_surface_filters(spark):
    docs = spark.createDataFrame(
        [("a", "The café's Data-base"), ("b", "x2y H2O can't"), ("c", "foo_barbaz ABOUT naïve"),
         ("d", "a" * 300), ("e", ""), ("f", None)], "doc_id string, text string")
    stop = TX.stopword_table(spark.createDataFrame([("the",), ("about",)], "word string"))
    toks = TX.tokenize(docs)
    got = {r.doc_id: [] for r in docs.collect()}
    for r in toks.orderBy("doc_id", "position").collect():
        got[r.doc_id].append(r.token)
    assert got["a"] == ["The", "café", "s", "Data", "base"]
    assert got["b"] == ["x", "y", "H", "O", "can", "t"]
    assert [len(t) for t in got["d"]] == [255, 45]
    assert got["e"] == [] and got["f"] == []
    kept = TX.surface_filters(toks, stop).orderBy("doc_id", "position").collect()
    assert [(r.doc_id, r.token) for r in kept] == [("a", "Data"), ("a", "base"), ("c", "barbaz"), ("d", "a" * 255), ("d", "a" * 45)]


def _f2(spark):
    return spark.createDataFrame(
        [("d1", "spark spark table stream"), ("d2", "spark table table graph graph graph"), ("d3", "spark vector"),
         ("d4", "a 42 of")], "doc_id string, text string")


def test_scores_match_hand_values(spark):
    scores = {(r.doc_id, r.term): r for r in featurize_text_table(_f2(spark), min_len=1).collect()}
    assert ("d4", "a") in scores  # single letters pass with min_len=1
    s = {k: v for k, v in {(r.doc_id, r.term): r for r in featurize_text_table(_f2(spark).where("doc_id != 'd4'").unionByName(
        spark.createDataFrame([("d4", "42")], "doc_id string, text string"))).collect()}.items()}
    assert math.isclose(s[("d1", "spark")].tfidf, 0.062469368, abs_tol=1e-9)
    assert math.isclose(s[("d2", "graph")].tfidf, 0.301029996, abs_tol=1e-9)
    assert math.isclose(s[("d2", "spark")].tf, 1 / 6)
    assert s[("d1", "spark")].df == 3
    assert not any(k[0] == "d4" for k in s)


def test_n_docs_override_and_refusal(spark):
    counts = spark.createDataFrame([("d1", "spark", 2), ("d2", "spark", 1), ("d3", "spark", 1), ("d3", "x", 1)],
                                   "doc_id string, term string, n long")
    zero = W.score_corpus(counts, "doc_id", 0.04, 3).where("term = 'spark'").collect()
    assert all(r.tfidf == 0.0 for r in zero)
    neg = W.score_corpus(counts, "doc_id", 0.04, 2).where("term = 'spark'").collect()
    assert all(r.tfidf < 0 for r in neg)
    import pytest
    with pytest.raises(ValueError):
        W.score_corpus(counts, "doc_id", 0.04, 0)


def test_cut_rounds_half_up(spark):
    rows = []
    for d, (a, b) in enumerate([(3748, 1), (3749, 1), (6247, 2), (6248, 2)]):
        rows += [(f"d{d}", "alpha", a), (f"d{d}", "beta", b)]
    counts = spark.createDataFrame(rows, "doc_id string, term string, n long")
    kept = W.frequency_cut(W.document_lengths(counts, "doc_id"), 0.04)
    beta = sorted(r.doc_id for r in kept.where("term = 'beta'").collect())
    assert beta == ["d0", "d2"]
    dfs = {r.term: r.df for r in W.document_frequency(kept, "doc_id").collect()}
    assert dfs == {"alpha": 4, "beta": 2}
    lens = {r.doc_id: r.doc_len for r in kept.collect()}
    assert lens["d1"] == 3750


def test_higher_cut_never_adds_rows(spark):
    counts = spark.createDataFrame([(f"d{i % 7}", f"t{i % 13}", i % 5 + 1) for i in range(300)], "doc_id string, term string, n long")
    counts = counts.groupBy("doc_id", "term").agg(F.sum("n").alias("n"))
    lens = W.document_lengths(counts, "doc_id")
    sizes = [W.frequency_cut(lens, p).count() for p in (0, 0.04, 1, 5, 20)]
    assert sizes == sorted(sizes, reverse=True)


def test_maps_share_keys_and_tf_sums_to_one_without_cut(spark):
    scores = featurize_text_table(_f2(spark), min_len=4)
    maps = W.feature_maps(scores, "doc_id").collect()
    for r in maps:
        assert set(r.tfidf_map) == set(r.tf_map)
        assert math.isclose(sum(r.tf_map.values()), 1.0)


def test_scores_of_a_text_table_do_not_count_it_again(spark):
    docs = spark.createDataFrame([(1, "Graph table graph"), (1, "table"), (2, "graph"), (3, None)], "doc_id long, text string")
    scores = featurize_text_table(docs)
    assert "regexp_extract_all" not in scores._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r.doc_id, r.term, r.n, r.doc_len, r.df, round(r.idf, 6)) for r in scores.collect())
    assert got == [(1, "graph", 2, 4, 2, 0.176091), (1, "table", 2, 4, 1, 0.477121), (2, "graph", 1, 1, 2, 0.176091)]
