"""Tagged text, lemmas, synonyms and tag lookup on small hand-made tables."""

from termweights.operators.lexicon import expand_synonyms, first_sense_synonyms, lemmatize
from termweights.operators.tagging import best_tags, coarse_pos, filter_pos, parse_tagged, tag_tokens


def test_parse_filter_coarse(spark):
    docs = spark.createDataFrame(
        [(1, "tables_NNS grew_VBD swiftly_RB larger_JJR"), (2, "eleven_CD item_LS"), (3, "good_JJ data_grid_NN"),
         (4, "good_JJ untagged"), (5, "good_JJ word_"), (6, None), (7, "  spaced_NN   out_IN  ")], "doc_id long, tagged string")
    kept = coarse_pos(filter_pos(parse_tagged(docs)))
    got = sorted((r.doc_id, r.token, r.pos) for r in kept.collect())
    assert got == [(1, "grew", "v"), (1, "larger", "a"), (1, "tables", "n"), (2, "item", "n"), (7, "spaced", "n")]


def test_lemmas_follow_rules_and_exceptions(spark):
    senses = spark.createDataFrame(
        [(w, p, 1, f"{p}{i:08d}") for i, (w, p) in enumerate(
            [("table", "n"), ("box", "n"), ("boxful", "n"), ("hope", "v"), ("hop", "v"), ("large", "a"), ("glass", "n")])],
        "lemma string, pos string, sense_no int, synset_id string")
    irregular = spark.createDataFrame([("mice", "n", "mouse", 1), ("axes", "n", "ax", 1), ("axes", "n", "axis", 2)],
                                      "form string, pos string, base string, rank int")
    pairs = spark.createDataFrame(
        [("Tables", "n"), ("boxes", "n"), ("mice", "n"), ("axes", "n"), ("boxesful", "n"), ("glass", "n"),
         ("hoping", "v"), ("larger", "a"), ("zorbs", "n")], "token string, pos string")
    got = {(r.token, r.pos): r.term for r in lemmatize(pairs, senses, irregular).collect()}
    assert got == {("Tables", "n"): "table", ("boxes", "n"): "box", ("mice", "n"): "mouse", ("axes", "n"): "ax",
                   ("boxesful", "n"): "boxful", ("glass", "n"): "glass", ("hoping", "v"): "hope",
                   ("larger", "a"): "large", ("zorbs", "n"): "zorbs"}


def test_first_sense_synonyms_slice_then_filter(spark):
    synsets = spark.createDataFrame(
        [("s1", "n", "noun.act", ["spark", "flicker", "arc", "glint"], "g"),
         ("s2", "n", "noun.act", ["table", "data_grid", "Tabulation", "chart"], "g"),
         ("s3", "n", "noun.act", ["spark", "discharge"], "g")],
        "synset_id string, pos string, category string, words array<string>, gloss string")
    senses = spark.createDataFrame(
        [("spark", "n", 1, "s1"), ("flicker", "n", 1, "s1"), ("table", "n", 1, "s2"), ("chart", "n", 1, "s2"),
         ("spark", "n", 2, "s3"), ("discharge", "n", 1, "s3")], "lemma string, pos string, sense_no int, synset_id string")
    syn = {(r.lemma, r.pos): r.synonyms for r in first_sense_synonyms(senses, synsets).collect()}
    assert syn[("spark", "n")] == ["flicker"]
    assert syn[("table", "n")] == ["data_grid", "tabulation"]
    assert syn[("chart", "n")] == ["table", "data_grid", "tabulation"]
    occ = spark.createDataFrame([(1, 0, "spark", "n"), (1, 1, "spark", "n"), (1, 2, "table", "n"), (1, 3, "spark", "v")],
                                "doc_id long, position int, term string, pos string")
    terms = [r.term for r in expand_synonyms(occ, first_sense_synonyms(senses, synsets)).collect()]
    assert sorted(terms) == sorted(["spark", "flicker"] * 2 + ["table", "data_grid", "tabulation", "spark"])


def test_tag_lookup_exact_then_lower_then_default(spark):
    tags = spark.createDataFrame([("Rome", "NNP", 5), ("rome", "NN", 1), ("run", "VB", 3), ("run", "NN", 3), ("fast", "RB", 2)],
                                 "word string, tag string, freq long")
    toks = spark.createDataFrame([("Rome",), ("ROME",), ("Run",), ("zzz",)], "token string")
    got = {r.token: r.tag for r in tag_tokens(toks, tags).collect()}
    assert got == {"Rome": "NNP", "ROME": "NN", "Run": "NN", "zzz": "NN"}
    assert {r.word: r.tag for r in best_tags(tags).collect()}["run"] == "NN"


def test_stopword_file_and_caller_tagger(spark, scratch):
    from termweights.operators.tagging import tag_tokens_with
    from termweights.sources.stopwords import read_stopwords
    path = f"{scratch}/stop.txt"
    with open(path, "w") as f:
        f.write("The\nthe\n\nabout \n")
    assert sorted(r.word for r in read_stopwords(spark, path).collect()) == ["about ", "the"]
    toks = spark.createDataFrame([("Spark",), ("runs",)], "token string")
    got = {r.token: r.tag for r in tag_tokens_with(toks, lambda s: s.str.endswith("s").map({True: "VBZ", False: "NNP"})).collect()}
    assert got == {"Spark": "NNP", "runs": "VBZ"}
