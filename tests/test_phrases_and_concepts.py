"""Multi-word terms, terms close in meaning and senses in context against plain computations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from termweights.operators.concepts import score_concepts, senses_in_context, similar_terms
from termweights.operators.phrases import phrase_counts


def test_phrases_in_running_text(spark):
    lemmas = [("ice_cream", "n"), ("ice_cream_cone", "n"), ("cone_of_light", "n"), ("give_up", "v"), ("attorney_general", "n"), ("red_hot", "a"),
              ("hot_dog", "n"), ("cone", "n"), ("dog", "n"), ("give", "v"), ("go", "v"), ("go_by", "v"), ("spoon_rack", "n"), ("cream", "n"), ("up", "r")]
    senses = spark.createDataFrame([(lemma, pos, 1, f"{pos}{i}") for i, (lemma, pos) in enumerate(lemmas)],
                                   "lemma string, pos string, sense_no int, synset_id string")
    irregular = spark.createDataFrame([("attorneys_general", "n", "attorney_general", 1), ("gave", "v", "give", 1), ("went", "v", "go", 1)],
                                      "form string, pos string, base string, rank int")
    texts = {
        "long": [["ice", "cream", "cones", "of", "light"]],               # the longer match wins, another one overlaps
        "whole": [["the", "attorneys", "general", "gave", "up"]],          # an irregular phrase, then word by word
        "noun": [["two", "hot", "dogs", "hot", "dog"], ["hot", "dog"]],    # both texts of a document count
        "repeat": [["red", "hot", "dog"] * 3],
        "cut": [["ice"], ["cream"], [], None],                             # no match across texts
        "end": [["went", "by"], ["by", "went"]],
    }
    docs = spark.createDataFrame([(d, words) for d, many in texts.items() for words in many], "doc_name string, words array<string>")
    got = {(r.doc_name, r.term): r.n for r in phrase_counts(docs, senses, irregular).collect()}
    assert got == {("long", "ice_cream_cone"): 1, ("long", "cone_of_light"): 1, ("whole", "attorney_general"): 1, ("whole", "give_up"): 1,
                   ("noun", "hot_dog"): 3, ("repeat", "red_hot"): 3, ("repeat", "hot_dog"): 3, ("end", "go_by"): 1}
    assert phrase_counts(docs.limit(0), senses, irregular).count() == 0
    assert phrase_counts(docs, senses.where("lemma = 'dog'"), irregular).count() == 0


@pytest.mark.parametrize("root", [True, False])
def test_similar_terms_equal_all_pairs(spark, root):
    rng = np.random.default_rng(8)
    use = {f"t{i:02}": int(rng.choice([0, 1, 2, 2, 5, 40, 300])) for i in range(60)}
    concepts = {t: {f"c{c}" for c in rng.choice(15, 3)} | ({"all"} if root else set()) for t in use}
    used = {t: f for t, f in use.items() if f}
    total, size = sum(used.values()), Counter()
    for t, f in used.items():
        size.update(dict.fromkeys(concepts[t], f))
    want = {}
    for a, fa in used.items():
        near = []
        for b, fb in used.items():
            shared = min(((size[c], c) for c in concepts[a] & concepts[b]), default=None)
            if a != b and shared:
                near.append((-round(2 * math.log10(total / shared[0]) / (math.log10(total / fa) + math.log10(total / fb)), 9), b, shared[1]))
        want |= {(a, i): (b, c, pytest.approx(-s, abs=2e-9)) for i, (s, b, c) in enumerate(sorted(near)[:10], 1)}
    rows = spark.createDataFrame([(t, c) for t, cs in concepts.items() for c in cs], "term string, concept string")
    got = similar_terms(rows, spark.createDataFrame(list(use.items()), "term string, f long"))
    assert {(r.term, r["rank"]): (r.neighbor, r.concept, r.similarity) for r in got.collect()} == want
    assert similar_terms(rows.limit(0), spark.createDataFrame(list(use.items()), "term string, f long")).count() == 0


def test_senses_fit_their_documents(spark):
    synsets = spark.createDataFrame([
        ("n1", ["bank", "Shore"], "land beside a river"), ("n2", ["bank"], "keeps money; a bank lends money"),
        ("v1", ["trust(p)", "bank"], "rely"), ("n3", ["river"], None)], "synset_id string, words array<string>, gloss string")
    senses = spark.createDataFrame([("bank", "n", 1, "n1"), ("bank", "n", 2, "n2"), ("bank", "v", 1, "v1"), ("river", "n", 1, "n3"),
                                    ("money", "v", 1, "gone"), ("money", "n", 2, "away"), ("shore", "n", 1, "n1")],
                                   "term string, pos string, sense_no int, synset_id string")
    docs = {"a": {"bank": 3, "river": 1, "shore": 2}, "b": {"bank": 1, "money": 1, "lends": 4}, "c": {"bank": 2}, "d": {"bank": 1, "trust": 1}, "e": {"other": 1}}
    kept = spark.createDataFrame([(d, t, n, sum(ts.values())) for d, ts in docs.items() for t, n in ts.items()],
                                 "doc_name string, term string, n long, doc_len long")
    chosen = senses_in_context(kept, senses, synsets)
    assert {(r.doc_name, r.term): r.synset_id for r in chosen.collect()} == {
        ("a", "bank"): "n1", ("a", "river"): "n3", ("a", "shore"): "n1", ("b", "bank"): "n2", ("b", "money"): "away", ("c", "bank"): "n1", ("d", "bank"): "v1"}
    got = {(r.doc_name, r.synset_id): r for r in score_concepts(chosen, 5).collect()}
    sizes = defaultdict(set)
    for doc, synset in got:
        sizes[synset].add(doc)
    row = got["a", "n1"]
    assert (row.n, row.terms, row.df, row.tf) == (5, 2, len(sizes["n1"]), 5 / 6)
    assert row.tfidf == pytest.approx(5 / 6 * math.log10(5 / 2))
