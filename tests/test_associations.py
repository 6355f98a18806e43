"""Terms that share documents, against counting all pairs."""

import itertools
import math
from collections import Counter

import numpy as np

from termweights.operators import associations
from termweights.operators.associations import associated_terms


def _plain(docs, best=10, least=3):
    n = len(docs)
    df = Counter(t for terms in docs.values() for t in terms)
    both = Counter(p for terms in docs.values() for p in itertools.permutations(sorted(terms), 2))
    rows = {}
    for (x, y), k in both.items():
        a, b = df[x], df[y]
        if k >= least and k * n > a * b:
            cells = [(k, a * b), (a - k, a * (n - b)), (b - k, (n - a) * b), (n - a - b + k, (n - a) * (n - b))]
            strength = round(2 * sum(o * math.log(o * n / e) for o, e in cells if o), 6)
            rows.setdefault(x, []).append((-strength, y, k))
    return {(x, i): (y, k, -s) for x, found in rows.items() for i, (s, y, k) in enumerate(sorted(found)[:best], 1)}


def test_ties_repeats_and_nulls_over_several_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(associations, "BLOCK_DOCS", 20)
    rng = np.random.default_rng(11)
    docs = {f"d{i:03}": {f"t{int(t)}" for t in rng.zipf(1.4, 30) if t < 60} | {"everywhere"} for i in range(300)}
    for i in range(0, 300, 50):
        docs[f"d{i:03}"] |= {"left", "right", "Übung", "z"}  # always together, so their strengths are equal
    rows = [(d, t) for d, terms in docs.items() for t in terms]
    rows += rows[:50] + [(None, "left"), ("d000", None)]
    got = associated_terms(spark.createDataFrame(rows, "doc_name string, term string"), scratch, best=4)
    found = {(r.term, r["rank"]): (r.associated, r.both, r.strength) for r in got.collect()}
    want = _plain(docs, best=4)
    assert found.keys() == want.keys()
    assert all(found[k][:2] == want[k][:2] and abs(found[k][2] - want[k][2]) < 2e-6 for k in want)
    assert [found["left", i][0] for i in (1, 2, 3)] == ["right", "z", "Übung"]
    assert not any(t == "everywhere" for t, _ in found)


def test_no_documents_have_no_associations(spark, scratch):
    assert associated_terms(spark.createDataFrame([], "doc_name string, term string"), scratch).collect() == []
