"""The operators applied to the tables of a corpus folder, one function per run.

Each takes ``(spark, folder)`` and returns a DataFrame with a row per document (or per query and
rank for the search), with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm import (byte_bpe, exact_dedup, inner_product_search, line_dedup, mixing, near_duplicates, packing,
                             passage_dedup, quality_model, secret_scan, token_count)
from termweights.llm.shared import stored
from termweights.sources.tables import read_table

#: Most tokens of a document that fits one training sequence.
SEQUENCE_TOKENS = 1024

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: F.Column) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and which document stays."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates.near_duplicates(docs).select(
        F.col("id").alias("doc_id"), "class_id", "class_size", "kept")


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document nearly repeat earlier ones, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return line_dedup.remove_copied_lines(docs).select(
        F.col("id").alias("doc_id"), "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    docs = read_table(spark, folder, "documents")
    mix = mixing.mix_sources(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("times") + F.col("part")).alias("taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in each document."""
    docs = read_table(spark, folder, "documents")
    found, _ = secret_scan.scan_versions(docs.select(F.col("doc_id").alias("path"), "text"))
    base = [r.kind for r in secret_scan.RULES[:3]]
    spans = F.col("found")
    return found.select(
        F.col("path").alias("doc_id"),
        *[F.coalesce(F.size(spans[k]), F.lit(0)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(secret_scan.span_text(spans, base), 256).alias("base_sha256"),
        secret_scan.span_text(spans, [r.kind for r in secret_scan.RULES]).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    kept = passage_dedup.remove_repeated_passages(docs)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    table = read_table(spark, folder, "embeddings")
    vectors = inner_product_search.whole_vectors(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return inner_product_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of whole documents, and which ones exceed a training sequence.

    ``tokenizers`` is the folder of vocabulary files; by default the setting TOKENIZER_DIR names it.
    """
    vocabulary = token_count.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return token_count.count_tokens(docs, vocabulary).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def held_out(doc_id: F.Column) -> F.Column:
    """Documents that no model may learn labels from: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models learn from."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of each document to be of good quality, learned from labelled ones."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    measured = stored(quality_model.measure_texts(docs), "text-measures")
    model = quality_model.fit_quality(measured, quality_labels(spark, folder))
    return quality_model.score_measures(measured, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rank_file(tokenizers: str | None = None) -> bytes:
    """The byte-level ranks in the folder of vocabulary files, by default that of TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoded_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode whole documents, decode the ids again, and return digests of both."""
    ranks = rank_file(tokenizers)
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", byte_bpe.token_total(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


#: The special token of the byte-level vocabulary, and the id that ends each document in a packed sequence.
SPECIAL = {b"<|endoftext|>": 50256}
END_ID = 1


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the pieces of each document lie when all are packed into training sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pack_texts(docs, rank_file(tokenizers), END_ID, SPECIAL)
    return pieces.select("doc_id", "start", byte_bpe.token_total(F.col("ids")).alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
