"""Lexicon graph walks on a small hand-made graph; similarity, clusters and estimates checked
against brute force on the stored counts of the smallest corpus."""

import itertools
import math
import os
from collections import defaultdict

import pytest

from termweights.operators import relations as RL
from termweights.operators import similarity as SM
from termweights.operators import sketches as SK
from termweights.plans import stage_jobs as SJ
from termweights.sources.tables import read_table


def _graph(spark):
    names = ["poodle", "dog", "canine", "pet", "animal", "wolf", "loopa", "loopb", "rex", "tail", "head", "ear",
             "hot_dog", "dogma", "big_dog_house", "endogenous"]
    sid = {n: f"n{i:08d}" for i, n in enumerate(names)}
    synsets = spark.createDataFrame([(sid[n], "n", "noun.act", [n], "g") for n in names],
                                    "synset_id string, pos string, category string, words array<string>, gloss string")
    senses = spark.createDataFrame([(n, "n", 1, sid[n]) for n in names], "lemma string, pos string, sense_no int, synset_id string")
    links = [("poodle", "hypernym", "dog"), ("dog", "hypernym", "canine"), ("dog", "hypernym", "pet"), ("wolf", "hypernym", "canine"),
             ("canine", "hypernym", "animal"), ("pet", "hypernym", "animal"), ("loopa", "hypernym", "loopb"),
             ("loopb", "hypernym", "loopa"), ("rex", "instance_hypernym", "poodle"), ("dog", "part_meronym", "tail"),
             ("animal", "part_meronym", "head"), ("head", "part_meronym", "ear")]
    inverse = {"hypernym": "hyponym", "instance_hypernym": "instance_hyponym", "part_meronym": "part_holonym"}
    rows = [(sid[a], r, sid[b], 0, 0) for a, r, b in links] + [(sid[b], inverse[r], sid[a], 0, 0) for a, r, b in links]
    rows.append((sid["dog"], "hypernym", "n99999999", 0, 0))  # a pointer to a synset that does not exist
    relations = spark.createDataFrame(rows, "src string, rel string, dst string, src_word int, dst_word int")
    back = {v: k for k, v in sid.items()}
    return senses, synsets, relations, sid, back


def _senses_of(spark, terms, senses, synsets):
    t = spark.createDataFrame([(x,) for x in terms], "term string")
    return RL.attach_senses(RL.match_lexicon(t, senses), senses, synsets)


def test_match_spellings(spark):
    senses, synsets, *_ = _graph(spark)
    t = spark.createDataFrame([("Hot-Dog",), ("zzz",)], "term string")
    got = {r.term: (r.lemma, r.known) for r in RL.match_lexicon(t, senses).collect()}
    assert got == {"Hot-Dog": ("hot_dog", True), "zzz": (None, False)}


def test_closure_cycle_coordinates_parts(spark):
    senses, synsets, relations, sid, back = _graph(spark)
    s = _senses_of(spark, ["poodle", "loopa", "dog", "rex"], senses, synsets)
    clo = {(r.term, back[r.ancestor]): r.depth for r in RL.relation_closure(s, relations, synsets).collect()}
    assert {k: v for k, v in clo.items() if k[0] == "poodle"} == {
        ("poodle", "dog"): 1, ("poodle", "canine"): 2, ("poodle", "pet"): 2, ("poodle", "animal"): 3}
    assert {k: v for k, v in clo.items() if k[0] == "loopa"} == {("loopa", "loopb"): 1, ("loopa", "loopa"): 2}
    coords = {(back[r.parent], back[r.coordinate]) for r in RL.coordinate_terms(s, relations, synsets).where("term = 'dog'").collect()}
    assert coords == {("canine", "dog"), ("canine", "wolf"), ("pet", "dog")}
    parts = {(r.term, back[r.part]) for r in RL.inherited_parts(s, relations, synsets).collect()}
    assert {p for t, p in parts if t == "poodle"} == {"tail", "head", "ear"}
    assert not {p for t, p in parts if t == "rex"}
    wholes = {(r.term, back[r.whole]): r.depth for r in RL.transitive_wholes(
        _senses_of(spark, ["ear"], senses, synsets), relations, synsets).collect()}
    assert wholes == {("ear", "head"): 1, ("ear", "animal"): 2}


def test_compounds(spark):
    senses, *_ = _graph(spark)
    t = spark.createDataFrame([("dog",)], "term string")
    got = {r.lemma for r in RL.find_compounds(t, senses).collect()}
    assert got == {"dog", "dogma", "hot_dog", "big_dog_house"}


def _scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return SJ.corpus_tfidf_job(read_table(spark, folder, "count_lines").select("line"))


def _vectors(rows):
    vec = defaultdict(dict)
    for r in rows:
        if r.tfidf != 0:
            vec[r.doc_name][r.term] = r.tfidf
    return {d: v for d, v in vec.items() if math.sqrt(sum(x * x for x in v.values())) > 0}


def _cos(a, b):
    dot = sum(a[t] * b[t] for t in a.keys() & b.keys())
    return dot / (math.sqrt(sum(x * x for x in a.values())) * math.sqrt(sum(x * x for x in b.values())))


def test_cosine_pairs_and_neighbours_match_brute_force(spark):
    scores = _scores(spark)
    vec = _vectors(scores.collect())
    brute = {(a, b): _cos(vec[a], vec[b]) for a, b in itertools.combinations(sorted(vec), 2)}
    for t in (0.5, 0.1):
        want = {k for k, v in brute.items() if v >= t}
        got = {(r.doc_a, r.doc_b) for r in SM.cosine_pairs(scores, t).collect()}
        assert got == want
    nn = SM.nearest_neighbours(scores, 5).collect()
    for d in vec:
        others = sorted(((-(brute.get((d, o)) or brute.get((o, d)) or 0.0), o) for o in vec if o != d))[:5]
        mine = sorted((r.rank, r.neighbor, r.cosine) for r in nn if r.doc_name == d)
        assert [n for _, n, _ in mine] == [o for _, o in others]


def test_documents_compared_in_several_blocks(spark, monkeypatch):
    # All share the term "all", so no term rules a pair out; b0 to b5 are copies of a0 to a5.
    monkeypatch.setattr(SM, "BLOCK_ENTRIES", 7)
    rows = [(f"{side}{i}", term, 1, x) for side in "ab" for i in range(6) for term, x in (("all", 0.5), (f"t{i}", 1.0), (f"t{i // 2}x", 0.4))]
    scores = spark.createDataFrame(rows, "doc_name string, term string, df int, tfidf double")
    vec = _vectors(scores.collect())
    brute = {(a, b): _cos(vec[a], vec[b]) for a, b in itertools.combinations(sorted(vec), 2)}
    got = {(r.doc_a, r.doc_b): r.cosine for r in SM.cosine_pairs(scores, 0.25).collect()}
    assert got == pytest.approx({pair: c for pair, c in brute.items() if c >= 0.25})
    near = {(r.doc_name, r.rank): r.neighbor for r in SM.nearest_neighbours(scores, 4).collect()}
    for d in vec:
        others = sorted((-round(brute.get((d, o)) or brute[o, d], 9), o) for o in vec if o != d)[:4]
        assert [near[d, rank] for rank in range(1, 5)] == [o for _, o in others]


def test_kmeans_is_a_fixed_point(spark):
    scores = _scores(spark)
    vec = _vectors(scores.collect())
    unit = {d: {t: x / math.sqrt(sum(y * y for y in v.values())) for t, x in v.items()} for d, v in vec.items()}
    assign = {r.doc_name: r.cluster for r in SM.kmeans(scores, 5).collect()}
    assert set(assign) == set(unit)
    cents = defaultdict(lambda: defaultdict(float))
    sizes = defaultdict(int)
    for d, c in assign.items():
        sizes[c] += 1
        for t, x in unit[d].items():
            cents[c][t] += x
    for c in cents:
        for t in cents[c]:
            cents[c][t] /= sizes[c]
    for d, c in assign.items():
        dist = {k: sum((unit[d].get(t, 0) - cents[k].get(t, 0)) ** 2 for t in set(unit[d]) | set(cents[k])) for k in cents}
        best = min(dist.values())
        assert dist[c] <= best + 1e-9


def test_estimates_within_bounds(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = SJ.document_cut_job(read_table(spark, folder, "count_lines").select("line"))
    true_terms = kept.select("term").distinct().count()
    est = SK.approx_vocabulary_size(kept).collect()[0].terms_est
    assert abs(est - true_terms) <= 0.02 * true_terms
    lens = sorted(r.doc_len for r in kept.select("doc_name", "doc_len").distinct().collect())
    for r in SK.approx_length_quantiles(kept.select("doc_name", "doc_len").distinct()).collect():
        ranks = [i for i, v in enumerate(lens) if v == r.value_est]
        assert ranks and min(abs(i - r.q * len(lens)) for i in ranks) <= 0.01 * len(lens) + 1


def test_synonym_components_match_union_find(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    senses = read_table(spark, folder, "lexicon_senses")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_synset = defaultdict(list)
    for r in senses.collect():
        find(r.lemma)
        by_synset[r.synset_id].append(r.lemma)
    for lemmas in by_synset.values():
        for other in lemmas[1:]:
            a, b = find(lemmas[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.lemma: (r.component, r.size) for r in RL.synonym_components(senses).collect()}
    assert got == want
