"""Text operators: letter-run tokens, stop words, character and length filters, assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.config import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from termweights.functions.text import in_ascii_range, letter_runs, whitespace_terms


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per letter-run token of each document: ``id, [keep...], position, token``.

    Positions count a document's tokens from 0; null and empty texts give no row.
    """
    return docs.select(
        F.col(id_col), *keep, F.posexplode(letter_runs(F.col(text_col))).alias("position", "token")
    )


def stopword_table(stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct lower-cased, non-empty stop-list entries (white space kept) as column ``word``."""
    w = F.lower(F.col(word_col))
    return stopwords.select(w.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, token_col: str = "token") -> DataFrame:
    """Drop tokens equal, ignoring case, to a stop-list entry.

    ``stopwords`` is the output of :func:`stopword_table`. The list is a fixed resource, so it is
    broadcast after a size check and the anti join runs without a shuffle of the tokens.
    """
    stop = broadcast_if_small(stopwords)
    return tokens.join(stop, F.lower(tokens[token_col]) == stop["word"], "left_anti")


def filter_ascii(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Keep tokens whose every character has a code from 32 to 122; others are dropped whole."""
    return tokens.where(in_ascii_range(F.col(token_col)))


def filter_min_length(tokens: DataFrame, min_len: int = 4, token_col: str = "token") -> DataFrame:
    """Keep tokens of at least ``min_len`` characters."""
    return tokens.where(F.length(F.col(token_col)) >= min_len)


def surface_filters(tokens: DataFrame, stopwords: DataFrame | None, min_len: int = 4) -> DataFrame:
    """Stop list (when given), character range and minimum length, all on the surface token."""
    out = filter_min_length(filter_ascii(tokens), min_len)
    return remove_stopwords(out, stopwords) if stopwords is not None else out


def record_tokens(records: DataFrame, stopwords: DataFrame | None = None, min_len: int = 4, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: the tokens of each record that pass :func:`surface_filters`, in text order.

    ``stopwords`` is the output of :func:`stopword_table`. Records stay whole, so nothing is shuffled; the
    stop list becomes part of the filter, after a check of its size.
    """
    stop = [r.word for r in stopwords.limit(DEFAULT_BROADCAST_ROWS + 1).collect()] if stopwords is not None else []
    if len(stop) > DEFAULT_BROADCAST_ROWS:
        raise ValueError(f"the stop list has more than {DEFAULT_BROADCAST_ROWS} entries")
    kept = F.filter(letter_runs(F.coalesce(text_col, F.lit(""))), lambda t: in_ascii_range(t) & (F.length(t) >= min_len) & ~F.lower(t).isin(stop))
    return records.withColumn("tokens", kept)


def assemble_text(tokens: DataFrame, id_col: str = "doc_id", token_col: str = "token") -> DataFrame:
    """Join each document's tokens in position order into one string separated by single spaces.

    The per-document array is bounded by the document's own length.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col("position"), F.col(token_col).alias("t"))))
    return tokens.groupBy(id_col).agg(F.array_join(F.transform(ordered, lambda s: s["t"]), " ").alias("text"))


def split_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per white-space separated term (space, tab, LF, CR, FF), case and punctuation kept."""
    return docs.select(
        F.col(id_col), F.posexplode(whitespace_terms(F.col(text_col))).alias("position", "term")
    )
