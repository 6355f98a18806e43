"""Lemmas and first-sense synonyms from a lexicon.

Both are lookups keyed by a surface form. Instead of trying inflection rules on each corpus token,
the rules are run backwards once over the lexicon: every lemma of a part of speech yields the forms
each rule would map to it, with the rule's priority. That table, and the synonym table, depend only
on the lexicon, so they are broadcast after a size check and the corpus is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small
from termweights.functions.tags import MORPH_RULES
from termweights.functions.text import strip_marker


def rule_forms(senses: DataFrame) -> DataFrame:
    """``form, pos, base, prio``: for each lemma and rule x/y of its pos, the form stem+x maps to it.

    For one rule a form determines its lemma, so the smallest ``prio`` per (form, pos) is the rule
    that would be tried first and succeed.
    """
    lemmas = senses.select("lemma", "pos").where(F.col("pos").isin(list(MORPH_RULES))).distinct()
    lemma, pos = F.col("lemma"), F.col("pos")
    cands = []
    for p, rules in MORPH_RULES.items():
        for prio, (ending, repl) in enumerate(rules):
            stem = F.expr(f"substring(lemma, 1, length(lemma) - {len(repl)})") if repl else lemma
            cond = (pos == p) & (lemma.endswith(repl) if repl else F.lit(True))
            cands.append(F.when(cond, F.struct(F.concat(stem, F.lit(ending)).alias("form"), F.lit(prio).alias("prio"))))
    exploded = lemmas.select("lemma", "pos", F.explode(F.filter(F.array(*cands), lambda c: c.isNotNull())).alias("c"))
    return (exploded.groupBy(F.col("c.form").alias("form"), "pos")
            .agg(F.min(F.struct(F.col("c.prio").alias("prio"), F.col("lemma"))).alias("b"))
            .select("form", "pos", F.col("b.lemma").alias("base"), F.col("b.prio").alias("prio")))


def irregular_bases(irregular: DataFrame) -> DataFrame:
    """``form, pos, base``: the base of smallest rank of each irregular form."""
    return irregular.groupBy("form", "pos").agg(F.min_by("base", "rank").alias("base"))


def lemma_column(w: Column, pos: Column, irr_base: Column, rule_base: Column) -> Column:
    """Combine lookups: irregular base, else rule base (with ``ful`` restored), else the word."""
    ful = (pos == "n") & w.endswith("ful")
    skip = (pos == "n") & ~ful & (w.endswith("ss") | (F.length(w) <= 2))
    by_rule = F.when(skip, F.lit(None)).when(ful & rule_base.isNotNull(), F.concat(rule_base, F.lit("ful"))).otherwise(rule_base)
    return F.coalesce(irr_base, by_rule, w)


def lemmatize(tagged: DataFrame, senses: DataFrame, irregular: DataFrame | None,
              token_col: str = "token", out_col: str = "term") -> DataFrame:
    """Add ``out_col``: the base form of the lower-cased token for its ``pos``.

    An irregular form wins with its first base; otherwise the first rule whose result is a lemma of
    that pos; otherwise the lower-cased token. Nouns ending in ``ss`` or of at most two letters skip
    the rules; a noun ending in ``ful`` is looked up without it and gets it back.
    """
    forms = broadcast_if_small(rule_forms(senses)).select(
        F.col("form").alias("_rf"), F.col("pos").alias("_rp"), F.col("base").alias("_rb"))
    w = F.lower(F.col(token_col))
    key = F.when((F.col("pos") == "n") & w.endswith("ful"), F.expr(f"substring(lower({token_col}), 1, length({token_col}) - 3)")).otherwise(w)
    out = tagged.withColumn("_w", w).withColumn("_k", key)
    out = out.join(forms, (out["_k"] == forms["_rf"]) & (out["pos"] == forms["_rp"]), "left")
    irr_base = F.lit(None).cast("string")
    if irregular is not None:
        irr = broadcast_if_small(irregular_bases(irregular)).select(
            F.col("form").alias("_if"), F.col("pos").alias("_ip"), F.col("base").alias("_ib"))
        out = out.join(irr, (out["_w"] == irr["_if"]) & (out["pos"] == irr["_ip"]), "left")
        irr_base = F.col("_ib")
    out = out.withColumn(out_col, lemma_column(F.col("_w"), F.col("pos"), irr_base, F.col("_rb")))
    return out.drop("_w", "_k", "_rf", "_rp", "_rb", "_if", "_ip", "_ib")


def first_sense_synonyms(senses: DataFrame, synsets: DataFrame, max_members: int = 3, min_len: int = 4) -> DataFrame:
    """``lemma, pos, synonyms``: first three members of the first sense, lower-cased, markers removed,
    then the lemma itself and words shorter than ``min_len`` dropped (slice first, filter second)."""
    keys = senses.select("lemma", "pos").distinct()
    first = senses.where(F.col("sense_no") == 1).select("lemma", "pos", "synset_id")
    syn = synsets.select("synset_id", "words")
    joined = keys.join(first, ["lemma", "pos"], "left").join(syn, "synset_id", "left")
    members = F.transform(F.slice(F.coalesce("words", F.array().cast("array<string>")), 1, max_members), strip_marker)
    kept = F.filter(members, lambda x: (x != F.col("lemma")) & (F.length(x) >= min_len))
    return joined.select("lemma", "pos", kept.alias("synonyms"))


def expand_synonyms(occurrences: DataFrame, synonyms: DataFrame, term_col: str = "term") -> DataFrame:
    """Each occurrence followed by its synonyms: adds ``syn_rank`` (0 for the lemma) and replaces
    ``term_col``. Terms without a lexicon entry pass through alone; synonyms are not expanded again."""
    syn = broadcast_if_small(synonyms).select(F.col("lemma").alias("_sl"), F.col("pos").alias("_sp"), F.col("synonyms").alias("_ss"))
    out = occurrences.join(syn, (occurrences[term_col] == syn["_sl"]) & (occurrences["pos"] == syn["_sp"]), "left")
    seq = F.concat(F.array(F.col(term_col)), F.coalesce(F.col("_ss"), F.array().cast("array<string>")))
    rest = [c for c in occurrences.columns if c != term_col]
    return out.select(*rest, F.posexplode(seq).alias("syn_rank", term_col))
