"""The four jobs that start from stage folders: cut, scoring, feature maps and vocabulary.

Each takes the lines of a stage folder (one string column ``line``), parses them, and returns
typed rows; writers are separate so that a caller can both return and store a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.operators import weights as W
from termweights.sources.stage_text import parse_stage_lines

DOC = "doc_name"


def stored_counts(lines: DataFrame) -> DataFrame:
    """Valid count lines with repeated (document, term) lines added into one row."""
    valid, _ = parse_stage_lines(lines, "counts")
    return valid.groupBy(DOC, "term").agg(F.sum("n").alias("n"))


def document_lengths_job(lines: DataFrame) -> DataFrame:
    """``doc_name, term, n, doc_len`` for every (document, term) of a counts folder."""
    return W.document_lengths(stored_counts(lines), DOC)


def document_cut_job(lines: DataFrame, cut_percent: float = 0.04) -> DataFrame:
    """Second job: attach document lengths and drop terms rare within their document."""
    return W.frequency_cut(document_lengths_job(lines), cut_percent)


def counts_corpus_size(lines: DataFrame):
    """Default corpus size: distinct documents with at least one valid count line."""
    valid, _ = parse_stage_lines(lines, "counts")
    return W.corpus_size(valid, DOC)


def corpus_tfidf_job(lines: DataFrame, n_docs=None, cut_percent: float = 0.04) -> DataFrame:
    """Third job: ``doc_name, term, n, doc_len, df, tf, idf, tfidf`` from a counts folder."""
    W.check_n_docs(n_docs)
    kept = document_cut_job(lines, cut_percent)
    return W.tfidf(kept, counts_corpus_size(lines) if n_docs is None else n_docs, DOC)


def feature_maps_job(score_lines: DataFrame) -> DataFrame:
    """Fourth job: one TF-IDF map and one TF map per document of a scores folder.

    When a document has two lines for a term, both values come from the same line.
    """
    valid, _ = parse_stage_lines(score_lines, "scores")
    one = valid.groupBy(DOC, "term").agg(F.min(F.struct("tfidf", "tf")).alias("v"))
    return W.feature_maps(one.select(DOC, "term", "v.tfidf", "v.tf"), DOC)


def vocabulary_job(lines: DataFrame, cut_percent: float = 0.04) -> DataFrame:
    """Fifth job: every term kept in at least one document."""
    return W.vocabulary(document_cut_job(lines, cut_percent))
