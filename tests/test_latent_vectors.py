"""Latent dimensions against a plain singular value decomposition."""

import numpy as np
import pytest

from termweights.operators.latent import latent_vectors
from termweights.plans import runs
from termweights.plans import stage_jobs as SJ
from termweights.sources.tables import read_table


def _check(scores, got, dimensions):
    """Strengths equal the plain ones, and values keep lengths and right angles."""
    rows = [(r.doc_name, r.term, r.tfidf) for r in scores.collect() if r.tfidf]
    docs, terms = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    matrix = np.zeros((len(docs), len(terms)))
    for doc, term, value in rows:
        matrix[docs[doc], terms[term]] = value
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    left, strengths, _ = np.linalg.svd(matrix, full_matrices=False)
    want = strengths[:dimensions][strengths[:dimensions] > 1e-6]
    values = np.zeros((len(docs), len(want)))
    found = np.zeros(len(want))
    for r in got:
        values[docs[r.doc_name], r.dimension - 1], found[r.dimension - 1] = r.value, r.strength
    assert len(got) == values.size
    assert np.allclose(found, want, atol=1e-7)
    assert np.allclose(values.T @ values, np.diag(want**2), atol=1e-7)
    space = left[:, :len(want)] * want  # the same space, whatever directions equal strengths have
    assert np.allclose(values @ values.T, space @ space.T, atol=1e-3)


def test_latent_vectors_of_stored_counts(spark, sf0001):
    scores = SJ.corpus_tfidf_job(read_table(spark, sf0001, "count_lines").select("line"))
    _check(scores, runs.latent_semantic_vectors(spark, sf0001).collect(), 20)


@pytest.mark.parametrize("docs", [1, 5])
def test_fewer_documents_than_dimensions(spark, docs):
    rows = [(f"d{d}", f"t{t}", float((d + 1) * (t + 1) % 7)) for d in range(docs) for t in range(9)] + [("zero", "t1", 0.0), ("d0copy", "t0", 1.0)]
    scores = spark.createDataFrame([(*r, 1) for r in rows], "doc_name string, term string, tfidf double, df long")
    _check(scores, latent_vectors(scores).collect(), 20)


def test_no_documents(spark):
    assert latent_vectors(spark.createDataFrame([], "doc_name string, term string, tfidf double, df long")).collect() == []
