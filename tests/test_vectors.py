"""Sparse document vectors against plain Python."""

from termweights.operators.vectors import document_vectors, write_numbered_vocabulary
from termweights.plans import runs


def test_terms_are_numbered_in_code_point_order(spark, scratch):
    terms = ["b", "a", "Z", "é", "a", None, "\U0001f600", "～", "ab"]
    numbered = write_numbered_vocabulary(spark.createDataFrame([(t,) for t in terms], "term string"), f"{scratch}/few")
    assert {r.term: r["index"] for r in numbered.collect()} == {
        t: i for i, t in enumerate(sorted({t for t in terms if t is not None}))}


def test_no_scores_give_no_vectors(spark, scratch):
    scores = spark.createDataFrame([], "doc_id string, term string, tfidf double, tf double")
    assert document_vectors(scores, write_numbered_vocabulary(scores, f"{scratch}/none")).collect() == []


def test_vectors_and_vocabulary_give_back_the_scores(spark, sf0001):
    scores = {(r.doc_name, r.term): (r.tfidf, r.tf) for r in runs.corpus_tfidf_job(spark, sf0001).collect()}
    terms = sorted({term for _, term in scores})
    rows = runs.document_term_matrix(spark, sf0001).collect()
    assert {r["size"] for r in rows} == {len(terms)}
    assert all(list(r.indices) == sorted(set(r.indices)) for r in rows)
    assert {(r.doc_name, terms[i]): (x, y) for r in rows for i, x, y in zip(r.indices, r.tfidf, r.tf)} == scores
