"""Concepts of terms: neighbours in meaning, and the senses that fit a document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small
from termweights.functions.text import letter_runs, strip_marker
from termweights.operators import weights as W


def similar_terms(concepts: DataFrame, use: DataFrame, k: int = 10) -> DataFrame:
    """``term, rank, neighbor, concept, similarity``: the ``k`` terms closest in meaning to each term.

    ``concepts`` (term, concept) holds all concepts of each term, ``use`` (term, f) how often terms are used; terms
    without use are left out. Two terms are compared by the least used concept that they share: twice its
    information over the sum of theirs (information: ``log10(all use / own use)``), rounded to 9 decimals. Ties
    go to the neighbor first in code-point order.

    Terms are never paired within a concept. There, the most used terms are the closest ones to every other term,
    so the first ``k + 1`` of each concept hold all neighbours that can win a place through it. A concept that
    all terms share says nothing; its terms count in code-point order. Where two similarities differ by less than
    the rounding, the more used term is kept.
    """
    known = concepts.join(use.where("f > 0"), "term").select("term", "concept", "f").checkpoint()
    total = F.coalesce(known.select("term", "f").distinct().select(F.sum("f")).scalar(), F.lit(0)).cast("double")
    size = broadcast_if_small(known.groupBy("concept").agg(F.sum("f").alias("concept_f")))
    sized = known.join(size, "concept").withColumn("total", total)

    closest = Window.partitionBy("concept").orderBy(F.when(F.col("concept_f") < F.col("total"), -F.col("f")).otherwise(0), "term")
    first = sized.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1).select(
        "concept", "concept_f", "total", F.col("term").alias("neighbor"), F.col("f").alias("neighbor_f")).checkpoint()
    pairs = known.join(broadcast_if_small(first), "concept").where(F.col("term") != F.col("neighbor"))
    shared = pairs.groupBy("term", "neighbor", "f", "neighbor_f", "total").agg(F.min(F.struct("concept_f", "concept")).alias("s"))

    def information(of: str) -> F.Column:
        return F.log10(F.col("total") / F.col(of))

    similarity = F.round(2 * information("s.concept_f") / (information("f") + information("neighbor_f")), 9)
    scored = shared.select("term", "neighbor", F.col("s.concept").alias("concept"), similarity.alias("similarity"))
    best = Window.partitionBy("term").orderBy(F.desc("similarity"), "neighbor")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "term", "rank", "neighbor", "concept", "similarity")


def sense_words(synsets: DataFrame) -> DataFrame:
    """``synset_id, word``: the distinct lower-case words of each synset's gloss and its members."""
    none = F.array().cast("array<string>")
    gloss = F.transform(letter_runs(F.coalesce("gloss", F.lit(""))), F.lower)
    members = F.transform(F.coalesce("words", none), strip_marker)
    return synsets.select("synset_id", F.explode(F.array_distinct(F.concat(gloss, members))).alias("word")).distinct()


def senses_in_context(kept: DataFrame, senses: DataFrame, synsets: DataFrame, doc_col: str = "doc_name") -> DataFrame:
    """``doc, term, n, doc_len, synset_id``: for each count row with a known term, the sense that fits its document.

    That is the sense whose gloss and members hold most of the document's other terms, ignoring case; ties go to nouns, then
    verbs, adjectives and adverbs, then to the smaller sense number. ``senses``: term, pos, sense_no, synset_id.

    The words of a possible sense are looked up among the terms of the document by an equi-join, once for all terms
    that can have the sense, so work grows with the rows and not with pairs of terms.
    """
    words = broadcast_if_small(sense_words(synsets))
    own = words.select(F.col("synset_id").alias("_s"), F.col("word").alias("_w"))
    senses = senses.select("term", "pos", "sense_no", "synset_id").distinct()
    senses = senses.join(own, (senses["synset_id"] == own["_s"]) & (F.lower("term") == own["_w"]), "left")
    senses = broadcast_if_small(senses.select("term", "pos", "sense_no", "synset_id", F.col("_w").isNotNull().cast("int").alias("own")))

    possible = kept.select(doc_col, "term", "n", "doc_len").join(senses, "term")
    asked = possible.select(doc_col, "synset_id").distinct().join(words, "synset_id")
    present = kept.select(doc_col, F.lower("term").alias("word"))
    held = asked.join(present, [doc_col, "word"]).groupBy(doc_col, "synset_id").agg(F.count(F.lit(1)).alias("held"))
    overlap = F.coalesce("held", F.lit(0)) - F.col("own")
    order = F.struct((-overlap).alias("overlap"), F.position(F.col("pos"), F.lit("nvar")).alias("pos"), "sense_no", "synset_id")
    return possible.join(held, [doc_col, "synset_id"], "left").groupBy(doc_col, "term", "n", "doc_len").agg(
        F.min(order).alias("best")).select(doc_col, "term", "n", "doc_len", "best.synset_id")


def score_concepts(chosen: DataFrame, n_docs, doc_col: str = "doc_name") -> DataFrame:
    """``doc, synset_id, n, terms, df, tf, tfidf`` of the senses chosen for the terms of each document."""
    rows = chosen.groupBy(doc_col, "synset_id", "doc_len").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("terms"))
    df = rows.groupBy("synset_id").agg(F.count(F.lit(1)).alias("df"))
    return W.term_frequency(rows.join(df, "synset_id")).select(
        doc_col, "synset_id", "n", "terms", "df", "tf", (F.col("tf") * W.idf_column(n_docs, F.col("df"))).alias("tfidf"))
