"""Part-of-speech steps: tag lookup, parsing pre-tagged text, the tag block list and coarse tags.

Tagging is a lookup in a tag lexicon (word, tag, freq). The lexicon is a fixed resource: it is
reduced to one best tag per word and broadcast after a size check, so tagging a corpus of any size
is a map-side join with no shuffle of the tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.config import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from termweights.functions.tags import ADJECTIVE_TAGS, BLOCKED_TAGS, DEFAULT_TAG, NOUN_TAGS, VERB_TAGS

# A well-formed pre-tagged item: exactly one underscore with text on both sides.
TAGGED_ITEM = r"^[^_]+_[^_]+$"


def best_tags(word_tags: DataFrame) -> DataFrame:
    """``word, tag``: the tag with the largest count per word, ties to the first tag in code-point order."""
    best = F.min(F.struct((-F.col("freq")).alias("k"), F.col("tag").alias("tag")))
    return word_tags.groupBy("word").agg(best["tag"].alias("tag"))


def tag_tokens(tokens: DataFrame, word_tags: DataFrame, token_col: str = "token") -> DataFrame:
    """Add ``tag``: the exact word's best tag, else the lower-cased word's, else NN."""
    best = broadcast_if_small(best_tags(word_tags))
    exact = best.select(F.col("word").alias("_w1"), F.col("tag").alias("_t1"))
    lower = best.select(F.col("word").alias("_w2"), F.col("tag").alias("_t2"))
    out = (tokens.join(exact, tokens[token_col] == exact["_w1"], "left")
           .join(lower, F.lower(tokens[token_col]) == lower["_w2"], "left"))
    return out.withColumn("tag", F.coalesce("_t1", "_t2", F.lit(DEFAULT_TAG))).drop("_w1", "_t1", "_w2", "_t2")


def tag_tokens_with(tokens: DataFrame, tagger, token_col: str = "token") -> DataFrame:
    """Add ``tag`` from a caller's model: ``tagger`` maps a pandas Series of tokens to a Series of
    tags. It runs as an Arrow-batched pandas UDF, once per batch, never once per row."""
    @F.pandas_udf("string")
    def _tag(col: pd.Series) -> pd.Series:
        return pd.Series(tagger(col), index=col.index).astype("object")

    return tokens.withColumn("tag", _tag(F.col(token_col)))


#: Gives one tag for each token of a record, which it sees in text order.
Tagger = Callable[[list[str]], Sequence[str]]


def tag_records(records: DataFrame, tagger: Tagger, token_col: str = "tokens") -> DataFrame:
    """Tag whole token sequences with a caller's model that sees words in context.

    ``records`` has an array of tokens in ``token_col`` and any other columns, which stay. Adds ``tags``
    and ``reason``: null, or why the record is rejected, because the tagger raised an error, gave another
    number of tags, or left a tag out. Records travel in Arrow batches; one without tokens is not shown
    to the tagger.
    """
    def one(tokens: list[str]) -> tuple[list[str] | None, str | None]:
        try:
            tags = list(tagger(tokens)) if tokens else []
        except Exception as error:  # any fault of the caller's model rejects this record alone
            return None, f"tagger failed: {type(error).__name__}"
        if len(tags) != len(tokens) or not all(isinstance(t, str) and t for t in tags):
            return None, "missing tag"
        return tags, None

    kind = pa.struct([("tags", pa.list_(pa.string())), ("reason", pa.string())])

    @F.arrow_udf("tags array<string>, reason string")
    def _tag(col: pa.Array) -> pa.Array:
        # Only one record's tokens are held as Python objects at a time.
        found = [pa.array([dict(zip(("tags", "reason"), one(tokens.as_py())))], kind) for tokens in col]
        return pa.concat_arrays(found) if found else pa.array([], kind)

    # Spark would otherwise call the tagger again for each use of its result.
    tagged = records.withColumn("_tagged", _tag.asNondeterministic()(F.col(token_col)))
    return tagged.withColumns({"tags": F.col("_tagged.tags"), "reason": F.col("_tagged.reason")}).drop("_tagged")


def verbs_after_nouns(word_tags: DataFrame) -> Tagger:
    """A tagger that looks one word back: as :func:`tag_tokens`, but a word that can be a verb is one (VB)
    behind a noun. The tag lexicon travels with the tasks, so its size is checked."""
    if word_tags.limit(DEFAULT_BROADCAST_ROWS + 1).count() > DEFAULT_BROADCAST_ROWS:
        raise ValueError(f"the tag lexicon has more than {DEFAULT_BROADCAST_ROWS} rows")
    best = {r.word: r.tag for r in best_tags(word_tags).collect()}
    verbs = {r.word for r in word_tags.where("tag = 'VB'").select("word").distinct().collect()}

    def tag(tokens: list[str]) -> list[str]:
        alone = [best.get(t) or best.get(t.lower()) or DEFAULT_TAG for t in tokens]
        after_noun = [False, *(t.startswith("NN") for t in alone[:-1])]
        return ["VB" if noun and (t in verbs or t.lower() in verbs) else own for t, own, noun in zip(tokens, alone, after_noun)]

    return tag


def tag_pos(tokens: DataFrame, word_tags: DataFrame, token_col: str = "token") -> DataFrame:
    """``token, tag`` for every distinct token value."""
    distinct = tokens.select(F.col(token_col).alias("token")).distinct()
    return tag_tokens(distinct, word_tags).select("token", "tag")


def _items(text_col: str):
    return F.regexp_extract_all(F.col(text_col), F.lit(r"\S+"), 0)


def parse_tagged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "tagged") -> DataFrame:
    """``id, position, token, tag`` of ``word_TAG`` items; a malformed item rejects its document."""
    with_items = docs.select(F.col(id_col), _items(text_col).alias("items"))
    good = with_items.where(F.forall("items", lambda x: x.rlike(TAGGED_ITEM)))
    return (good.select(F.col(id_col), F.posexplode("items").alias("position", "item"))
            .select(id_col, "position",
                    F.split_part("item", F.lit("_"), F.lit(1)).alias("token"),
                    F.split_part("item", F.lit("_"), F.lit(2)).alias("tag")))


def rejected_tagged(docs: DataFrame, text_col: str = "tagged") -> DataFrame:
    """Documents with at least one malformed item, unchanged, with those items in ``malformed``."""
    bad = F.filter(_items(text_col), lambda x: ~x.rlike(TAGGED_ITEM))
    return docs.withColumn("malformed", bad).where(F.size("malformed") > 0)


def filter_pos(tagged: DataFrame) -> DataFrame:
    """Drop rows whose tag is on the block list (case-sensitive)."""
    return tagged.where(~F.col("tag").isin(BLOCKED_TAGS))


def coarse_pos_column(tag):
    return (F.when(tag.isin(NOUN_TAGS), "n").when(tag.isin(VERB_TAGS), "v")
            .when(tag.isin(ADJECTIVE_TAGS), "a").otherwise("n"))


def coarse_pos(tagged: DataFrame) -> DataFrame:
    """Add ``pos``: n, v or a from the fine tag; every other tag counts as n."""
    return tagged.withColumn("pos", coarse_pos_column(F.col("tag")))


def tag_model(items: DataFrame) -> DataFrame:
    """``word, tag, count, total`` learnt from tagged items: each lower-cased word's most frequent tag.

    Two partial aggregations; the per-word choice is a min over a struct, never a collected list.
    """
    per = items.groupBy(F.lower("token").alias("word"), "tag").agg(F.count(F.lit(1)).alias("count"))
    return per.groupBy("word").agg(
        F.min(F.struct((-F.col("count")).alias("k"), F.col("tag"), F.col("count"))).alias("b"),
        F.sum("count").alias("total"),
    ).select("word", F.col("b.tag").alias("tag"), F.col("b.count").alias("count"), "total")


def tag_accuracy(items: DataFrame, word_tags: DataFrame) -> DataFrame:
    """``tag, items, correct, accuracy`` of the lookup tagger against given (gold) tags."""
    pred = tag_tokens(items.withColumnRenamed("tag", "gold"), word_tags)
    return pred.groupBy(F.col("gold").alias("tag")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum((F.col("tag") == F.col("gold")).cast("long")).alias("correct"),
    ).withColumn("accuracy", F.col("correct").cast("double") / F.col("items").cast("double"))
