"""Multi-word lexicon terms in running text.

A place in a text is looked at only if its word, as it stands or in base form, begins a phrase. From there the
next words, as many as the longest phrase has, decide about a match, so equal runs of words in a document are
counted first and matched once. All tables that the text is joined with come from the lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small
from termweights.operators.lexicon import irregular_bases, lemmatize, rule_forms

#: Parts of speech in which a phrase is looked for word by word, the preferred one first. The empty one stands for words as they are.
READINGS = ["", "n", "v", "a"]


def phrase_patterns(senses: DataFrame, irregular: DataFrame) -> DataFrame:
    """``reading, pattern, phrase, way``: how a phrase can look once words are joined by ``_``.

    Ways, the smallest first: the phrase itself (0), an inflected form of the whole phrase as a noun (1) or an
    adjective (2), and the base forms of its words as nouns, verbs or adjectives (3 to 5).
    """
    phrases = senses.where(F.contains("lemma", F.lit("_"))).select(F.col("lemma").alias("phrase"), "pos").distinct()
    as_is = phrases.select(F.lit("").alias("reading"), F.col("phrase").alias("pattern"), "phrase", F.lit(0).alias("way"))

    forms = rule_forms(senses).select("form", "pos").unionByName(irregular_bases(irregular).select("form", "pos"))
    forms = forms.unionByName(forms.where("pos = 'n'").select(F.concat("form", F.lit("ful")).alias("form"), "pos"))
    forms = forms.where(F.col("pos").isin("n", "a") & F.contains("form", F.lit("_"))).distinct()
    inflected = lemmatize(forms, senses, irregular, "form", "phrase").join(phrases, ["phrase", "pos"], "left_semi").select(
        F.lit("").alias("reading"), F.col("form").alias("pattern"), "phrase", F.when(F.col("pos") == "n", 1).otherwise(2).alias("way"))

    word_by_word = phrases.where(F.col("pos").isin(READINGS[1:])).select(
        F.col("pos").alias("reading"), F.col("phrase").alias("pattern"), "phrase",
        (F.array_position(F.lit(READINGS), F.col("pos")) + 1).cast("int").alias("way"))
    every = as_is.unionByName(inflected).unionByName(word_by_word)
    return every.groupBy("reading", "pattern").agg(F.min(F.struct("way", "phrase")).alias("m")).select("reading", "pattern", "m.phrase", "m.way")


def phrase_counts(texts: DataFrame, senses: DataFrame, irregular: DataFrame, doc_col: str = "doc_name") -> DataFrame:
    """``doc, term, n``: matches of multi-word lexicon terms in lower-case ``words``, all texts of a document together.

    From each word the longest match counts, in the first way that succeeds for it (see :func:`phrase_patterns`); matches
    from different words may overlap. Null and one-word texts have none.
    """
    patterns = phrase_patterns(senses, irregular).checkpoint()
    length = F.size(F.split("pattern", "_"))
    longest = patterns.agg(F.max(length)).first()[0] or 2
    firsts = broadcast_if_small(patterns.groupBy("reading", F.substring_index("pattern", "_", 1).alias("first")).agg(F.max(length).alias("reach")))

    starts = F.when(F.size("words") > 1, F.sequence(F.lit(1), F.size("words") - 1))
    runs = texts.select(doc_col, F.explode(F.transform(starts, lambda at: F.slice("words", at, longest))).alias("run"))
    read = runs.select(doc_col, "run", F.col("run")[0].alias("word"), F.explode(F.lit(READINGS)).alias("pos"))
    read = lemmatize(read, senses, irregular, "word", "base")
    begun = read.join(firsts, (F.substring_index("base", "_", 1) == firsts["first"]) & (read["pos"] == firsts["reading"]))
    begun = begun.groupBy(doc_col, "run", "pos", "reach").agg(F.count(F.lit(1)).alias("copies"))

    words = begun.select(doc_col, "run", "pos", "copies", F.posexplode(F.slice("run", F.lit(1), F.col("reach"))).alias("at", "word"))
    words = lemmatize(words, senses, irregular, "word", "base").groupBy(doc_col, "run", "pos", "copies").agg(
        F.array_sort(F.collect_list(F.struct("at", "base"))).alias("bases"))
    joined = F.transform(F.sequence(F.lit(2), F.size("bases")), lambda n: F.struct(
        n.alias("length"), F.array_join(F.slice("bases.base", F.lit(1), n), "_").alias("text")))
    tried = words.where(F.size("bases") > 1).select(doc_col, "run", "pos", "copies", F.inline(joined))
    side = broadcast_if_small(patterns)
    found = tried.join(side, (tried["text"] == side["pattern"]) & (tried["pos"] == side["reading"]))
    best = found.groupBy(doc_col, "run", "copies").agg(F.min(F.struct(-F.col("length"), "way", "phrase")).alias("m"))
    return best.groupBy(doc_col, F.col("m.phrase").alias("term")).agg(F.sum("copies").alias("n"))
