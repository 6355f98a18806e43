"""From raw documents to token ids: a pipeline of stages, each written before the next one reads it.

Documents of poor quality go first, then lines and documents that nearly repeat others. What is left is
mixed to the target weights of its sources and encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality_model
from termweights.llm.runs import quality_labels, rank_file, word_count
from termweights.llm.shared import TEXT_ROWS, stored, text_mark
from termweights.sources.tables import read_table


def _others(docs: DataFrame) -> F.Column:
    """All columns of documents but those that follow the text, as one, whatever their names are."""
    return F.struct(*[docs[c] for c in docs.columns if c not in ("text", "n_chars")]).alias("document")


def _with_texts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with the columns of old and their new texts, from text and document."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted to the labels in ``folder``, scores below one half.

    Null texts are scored like empty ones. Repeated rows have equal scores, so all of them stay or go.
    """
    measured = stored(quality_model.measure_texts(docs.select(F.col("doc_id").alias("id"), "text")), "text-measures", TEXT_ROWS)
    model = quality_model.fit_quality(measured, quality_labels(spark, folder))
    scored = quality_model.score_texts(docs.withColumnRenamed("score", "_score"), model).where("score >= 0.5").drop("score")
    return scored.withColumnRenamed("_score", "score")


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat earlier ones, and documents with no other line.

    Texts without any line, null included, stay as they are. Of equal lines the one of the smallest
    doc_id stays (null last), then the earliest. Rows that share doc_id and text lose the same lines.
    """
    kept = line_dedup.remove_copied_lines(docs.select(F.col("doc_id").alias("id"), "text", _others(docs)))
    return _with_texts(kept.where("n_removed = 0 or n_removed < n_lines"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates (null ids last).

    Texts without words, null included, are one class. Rows that share doc_id and text are one
    document given twice and stay or go together.
    """
    classes = near_duplicates.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    gone = classes.where(~F.col("kept")).select(F.col("id").alias("gone_id"), F.col("mark").alias("gone_mark"))
    return docs.join(gone, docs.doc_id.eqNullSafe(F.col("gone_id")) & (text_mark("text") == F.col("gone_mark")), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the mix of their sources wants them; repeats are rows of their own.

    Of the document at which a source's budget ends, one more row holds the first words only. A null source
    is a source of its own. Texts without words, null included, take no room and go with the
    others around them. Rows that share doc_id and text are taken equally often.
    """
    mark = F.xxhash64("doc_id", text_mark("text"))
    mix = mixing.mix_sources(docs.select(mark.alias("id"), "source", word_count(F.col("text")).alias("size")))
    mix = mix.where("times > 0 or part > 0").groupBy(F.col("id").alias("mix_id"), F.col("source").alias("mix_source")).agg(
        F.max("times").alias("mix_times"), F.max("part").alias("mix_part"))
    # Pieces end behind each word, so the first ones joined are the text up to that word.
    start = F.array_join(F.slice(F.split("text", "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"), 1, F.col("mix_part").cast("int")), "")
    whole = F.array_repeat(F.col("text"), F.col("mix_times").cast("int"))
    texts = F.when(F.col("mix_part") > 0, F.concat(whole, F.array(start))).otherwise(whole)
    taken = docs.join(mix, (mark == F.col("mix_id")) & docs.source.eqNullSafe(F.col("mix_source")))
    return _with_texts(taken.select(_others(docs), F.explode(texts).alias("text")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers, with their count.

    Null texts count as empty and have no ids. Every row is encoded, repeated ones too.
    """
    ranks = rank_file(os.environ["TOKENIZER_DIR"])
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "source", "text"), ranks)
    return encoded.select("doc_id", "source", byte_bpe.token_total(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_copied_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each reads what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
