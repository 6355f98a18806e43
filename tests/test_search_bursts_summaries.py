"""Search, bursts, drift and summaries against plain computations."""

import datetime
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweights.operators.bursts import term_bursts
from termweights.operators.search import search, write_search_index
from termweights.plans import runs
from termweights.plans import stage_jobs as SJ
from termweights.sources.tables import read_table


def test_definitions_as_queries_equal_a_plain_scan(spark, sf0001):
    scores = defaultdict(dict)
    for r in SJ.corpus_tfidf_job(read_table(spark, sf0001, "count_lines").select("line")).collect():
        scores[r.term][r.doc_name] = r.tfidf
    want = {}
    runs_of = F.array_distinct(F.regexp_extract_all(F.lower("gloss"), F.lit(r"\p{L}{1,255}"), 0))
    for r in read_table(spark, sf0001, "lexicon_synsets").select("synset_id", runs_of.alias("terms")).collect():
        sums = defaultdict(list)
        for term in r.terms:
            for doc, score in scores.get(term, {}).items():
                sums[doc].append(score)
        best = sorted((-round(math.fsum(s), 9), doc, len(s)) for doc, s in sums.items())[:10]
        want |= {(r.synset_id, i): (doc, pytest.approx(-score, abs=2e-9), n) for i, (score, doc, n) in enumerate(best, 1)}
    got = {(r.query_id, r["rank"]): (r.doc_name, r.score, r.matched) for r in runs.search_query_table(spark, sf0001).collect()}
    assert got == want


def test_search_skips_blocks(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(f"d{d:04}", t, round(float(rng.random()) * (0.01 if t == "common" else 1), 3) - (0.3 if t == "low" else 0))
            for d in range(3000) for t in ("common", "low", f"rare{d % 40}") if t != "low" or d % 3 == 0]
    index = write_search_index(spark.createDataFrame(rows, "doc_name string, term string, tfidf double"), f"{scratch}/index", block_docs=50)
    asked = {"a": ["common", "rare7"], "b": ["low"], "c": ["nowhere"], "d": ["common", "rare3", "rare4", "low"]}
    queries = spark.createDataFrame([(q, t) for q, ts in asked.items() for t in [*ts, ts[0], None]], "query_id string, term string")
    answers = search(index, queries, f"{scratch}/all")
    want = []
    for q, terms in asked.items():
        sums = defaultdict(list)
        for doc, term, score in rows:
            if term in terms:
                sums[doc].append(score)
        best = sorted((-round(sum(s), 9), doc, len(s)) for doc, s in sums.items())[:10]
        want += [(q, i, doc, -score, n) for i, (score, doc, n) in enumerate(best, 1)]
    assert sorted(map(tuple, answers.best.collect())) == want
    alone = search(index, queries.where("query_id = 'a'"), f"{scratch}/alone").best
    assert sorted(map(tuple, alone.collect())) == [r for r in want if r[0] == "a"]
    read = {r.query_id: (r.blocks, r.read) for r in answers.read.collect()}
    assert set(read) == {"a", "b", "d"} and read["a"][1] < read["a"][0]


def _plain_bursts(counts, totals):
    """The cheapest of all sequences of calm (0) and burst (1) months, one term's runs."""
    p = sum(counts) / sum(totals)
    if not 0 < 2 * p < 1:
        return []
    cost = [[-r * math.log(q) - (d - r) * math.log(1 - q) for q in (p, 2 * p)] for r, d in zip(counts, totals)]
    best = min(itertools.product((0, 1), repeat=len(counts)), key=lambda s: (round(
        sum(c[x] for c, x in zip(cost, s)) + math.log(len(s)) * sum(b > a for a, b in zip((0, *s), s)), 9), sum(s)))
    found = []
    for at, busy in enumerate(best):
        if busy and (at == 0 or not best[at - 1]):
            found.append([at, at, 0, 0.0])
        if busy:
            found[-1][1:] = [at, found[-1][2] + counts[at], found[-1][3] + cost[at][0] - cost[at][1]]
    return found


def test_bursts_equal_the_best_of_all_sequences(spark):
    rng = np.random.default_rng(6)
    totals = [40, 35, 50, 0, 45, 38, 60, 41]
    months = [datetime.date(2025 + (i + 9) // 12, (i + 9) % 12 + 1, 1) for i in range(len(totals))]
    counts = {f"t{i}": [int(rng.binomial(d, min(0.9, rng.choice([0.02, 0.05, 0.4])))) for d in totals] for i in range(40)}
    counts |= {"steady": [4, 4, 5, 0, 4, 4, 6, 4], "planted": [1, 1, 1, 0, 20, 19, 1, 1], "everywhere": totals, "first": [12, 0, 0, 0, 0, 0, 0, 0]}
    trends = [(t, m, n) for t, c in counts.items() for m, n in zip(months, c) if n]
    got = term_bursts(spark.createDataFrame(trends, "term string, month date, docs long"),
                      spark.createDataFrame([(m, d) for m, d in zip(months, totals) if d], "month date, docs long"))
    want = {(t, months[a]): (months[b], n, pytest.approx(w)) for t, c in counts.items() for a, b, n, w in _plain_bursts(c, totals)}
    found = {(r.term, r.first_month): (r.last_month, r.docs, r.weight) for r in got.collect()}
    assert found == want and ("planted", months[4]) in want and not any(t in ("steady", "everywhere") for t, _ in want)
