"""The PDF word-frequency job against a plain-Python computation of the same rules on the smallest
corpus: letter runs, stop list, character range and length, tag lookup, block list, lemmas tried
rule by rule, first-sense synonyms."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from termweights.functions.pdfparse import extract
from termweights.functions.tags import ADJECTIVE_TAGS, BLOCKED_TAGS, MORPH_RULES, NOUN_TAGS, VERB_TAGS
from termweights.plans import runs


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _brute_counts(folder):
    stop = {r["word"].lower() for r in _rows(folder, "stop_words") if r["word"]}
    best = {}
    for r in _rows(folder, "word_tags"):
        k = (-r["freq"], r["tag"])
        if r["word"] not in best or k < best[r["word"]]:
            best[r["word"]] = k
    senses = _rows(folder, "lexicon_senses")
    lemmas = defaultdict(set)
    for r in senses:
        lemmas[r["pos"]].add(r["lemma"])
    irregular = {}
    for r in sorted(_rows(folder, "irregular_forms"), key=lambda r: r["rank"]):
        irregular.setdefault((r["form"], r["pos"]), r["base"])
    words = {r["synset_id"]: r["words"] for r in _rows(folder, "lexicon_synsets")}
    first = {(r["lemma"], r["pos"]): r["synset_id"] for r in senses if r["sense_no"] == 1}

    def synonyms(lemma, pos):
        if (lemma, pos) not in first:
            return []
        ws = [regex.sub(r"\([a-z]+\)$", "", w.lower()) for w in words.get(first[(lemma, pos)], [])[:3]]
        return [w for w in ws if w != lemma and len(w) >= 4]

    def lemma_of(tok, pos):
        w = tok.lower()
        if (w, pos) in irregular:
            return irregular[(w, pos)]
        end = ""
        stem = w
        if pos == "n":
            if w.endswith("ful"):
                stem, end = w[:-3], "ful"
            elif w.endswith("ss") or len(w) <= 2:
                return w
        for x, y in MORPH_RULES.get(pos, []):
            if stem.endswith(x):
                base = stem[: len(stem) - len(x)] + y
                if base != stem and base in lemmas[pos]:
                    return base + end
        return w

    counts = Counter()
    for r in _rows(folder, "pdf_files"):
        text, reason = extract(r["content"], r["length"])
        if reason is not None:
            continue
        for tok in regex.findall(r"\p{L}{1,255}", text):
            if tok.lower() in stop or any(not 32 <= ord(c) <= 122 for c in tok) or len(tok) < 4:
                continue
            tag = best.get(tok, best.get(tok.lower(), (0, "NN")))[1]
            if tag in BLOCKED_TAGS:
                continue
            pos = "n" if tag in NOUN_TAGS else "v" if tag in VERB_TAGS else "a" if tag in ADJECTIVE_TAGS else "n"
            term = lemma_of(tok, pos)
            counts[(r["doc_name"], term)] += 1
            for s in synonyms(term, pos):
                counts[(r["doc_name"], s)] += 1
    return counts


def test_word_frequency_job_equals_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {(r.doc_name, r.term): r.n for r in runs.pdf_word_frequency_job(spark, folder).collect()}
    assert got == dict(_brute_counts(folder))
