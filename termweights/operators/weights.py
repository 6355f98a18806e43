"""Counting and scoring: term counts, document lengths, the frequency cut, DF, IDF, TF-IDF,
feature maps and the vocabulary.

Every aggregate here is an algebraic ``groupBy`` (partial aggregation before the shuffle), and
per-document or per-term totals are joined back instead of computed with windows: a window sends
all rows of one key to one task, while a join of a pre-aggregated side lets adaptive execution split
a hot key (one document or one common term) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.config import new_run_dir


def term_counts(terms: DataFrame, doc_col: str = "doc_id", term_col: str = "term") -> DataFrame:
    """``doc, term, n``: occurrences of each term in each document."""
    return terms.groupBy(doc_col, term_col).agg(F.count(F.lit(1)).alias("n"))


def length_table(counts: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``doc, doc_len``: the sum of ``n`` over each document."""
    return counts.groupBy(doc_col).agg(F.sum("n").alias("doc_len"))


def document_lengths(counts: DataFrame, doc_col: str = "doc_id", lengths: DataFrame | None = None) -> DataFrame:
    """Attach ``doc_len`` (sum of ``n`` over the document) to every count row.

    ``lengths`` is :func:`length_table` of the same counts. Read from files, it lets Spark split a
    document that holds a large share of all rows.
    """
    return counts.join(lengths if lengths is not None else length_table(counts, doc_col), doc_col)


def cut_threshold(cut_percent: float) -> Column:
    """Smallest kept ``n``: ``floor(cut_percent * doc_len / 100 + 0.5)``, half rounded up, in doubles."""
    return F.floor(F.lit(float(cut_percent)) * F.col("doc_len").cast("double") / F.lit(100.0) + F.lit(0.5))


def frequency_cut(counts_with_len: DataFrame, cut_percent: float = 0.04) -> DataFrame:
    """Keep rows with ``n >= floor(cut_percent * doc_len / 100 + 0.5)``; 0 keeps every row.

    ``doc_len`` keeps its value from before the cut.
    """
    if cut_percent < 0:
        raise ValueError("cut_percent must be at least 0")
    if cut_percent == 0:
        return counts_with_len
    return counts_with_len.where(F.col("n") >= cut_threshold(cut_percent))


def document_frequency(kept: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``term, df``: documents with a kept row and ``n > 0`` per term (rows are unique per pair)."""
    return kept.where(F.col("n") > 0).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_frequency(kept: DataFrame) -> DataFrame:
    """Add ``tf = n / doc_len`` in doubles; 0 for a document whose counts are all 0."""
    return kept.withColumn("tf", F.when(F.col("doc_len") == 0, 0.0).otherwise(
        F.col("n").cast("double") / F.nullif(F.col("doc_len"), F.lit(0)).cast("double")))


def check_n_docs(n_docs) -> None:
    if n_docs is not None and not isinstance(n_docs, Column):
        if isinstance(n_docs, bool) or int(n_docs) != n_docs or n_docs < 1:
            raise ValueError(f"n_docs must be an integer of at least 1, got {n_docs!r}")


def corpus_size(docs: DataFrame, doc_col: str) -> Column:
    """Number of distinct document ids, as a scalar-subquery column (evaluated once, lazily)."""
    return docs.select(F.count_distinct(F.col(doc_col))).scalar()


def idf_column(n_docs, df: Column) -> Column:
    """``log10(n_docs / max(df, 1))`` in doubles; base 10 and unsmoothed."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(float(n_docs))
    return F.log10(n.cast("double") / F.greatest(df, F.lit(1)).cast("double"))


def inverse_document_frequency(df_table: DataFrame, n_docs) -> DataFrame:
    """``term, df, idf`` from a document-frequency table and a caller-given corpus size."""
    check_n_docs(n_docs)
    return df_table.select("term", "df", idf_column(n_docs, F.col("df")).alias("idf"))


def tfidf(kept: DataFrame, n_docs, doc_col: str = "doc_id", frequencies: DataFrame | None = None) -> DataFrame:
    """Score kept counts: ``doc, term, n, doc_len, df, tf, idf, tfidf``, one row per kept pair.

    ``n_docs`` is an integer or a scalar column; zero and negative scores stay. A term kept only with
    ``n = 0`` has ``df = 0`` and is scored as if one document held it.

    ``frequencies`` (:func:`document_frequency`) may come from files, which lets Spark split a term with a
    large share of all rows, or from another corpus, whose terms then decide; a term it lacks has ``df = 0``.
    """
    check_n_docs(n_docs)
    dfs = frequencies if frequencies is not None else document_frequency(kept, doc_col)
    scored = term_frequency(kept.join(dfs, "term", "left").withColumn("df", F.coalesce("df", F.lit(0))))
    return (
        scored.select(doc_col, "term", "n", "doc_len", "df", "tf", idf_column(n_docs, F.col("df")).alias("idf"))
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def feature_maps(scores: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``doc, tfidf_map, tf_map``: both sparse maps from one aggregate, so their keys are equal.

    Scores must hold one row per (document, term). A map is bounded by its document's vocabulary.
    """
    entries = F.collect_list(F.struct("term", "tfidf", "tf"))
    return (
        scores.groupBy(doc_col)
        .agg(entries.alias("e"))
        .select(
            doc_col,
            F.map_from_entries(F.transform("e", lambda s: F.struct(s["term"], s["tfidf"]))).alias("tfidf_map"),
            F.map_from_entries(F.transform("e", lambda s: F.struct(s["term"], s["tf"]))).alias("tf_map"),
        )
    )


def feature_map(scores: DataFrame, value: str, doc_col: str = "doc_id") -> DataFrame:
    """``doc, <value>_map``: one of the maps of :func:`feature_maps`, without shuffling the values of the other."""
    entries = F.map_from_entries(F.collect_list(F.struct("term", value)))
    return scores.groupBy(doc_col).agg(entries.alias(f"{value}_map"))


def vocabulary(kept: DataFrame) -> DataFrame:
    """Distinct terms kept in at least one document."""
    return kept.select("term").distinct()


def score_corpus(counts: DataFrame, doc_col: str, cut_percent: float = 0.04, n_docs=None,
                 corpus: DataFrame | None = None) -> DataFrame:
    """Counts to scores: document lengths, the cut, DF and TF-IDF.

    ``n_docs`` defaults to the distinct ids of ``corpus`` (or of ``counts`` when no corpus is given).

    Counts, totals and kept rows are each used more than once, so they are stored in the shared folder first; otherwise
    every use would count the corpus again and shuffle all of it.
    """
    check_n_docs(n_docs)
    spark, out = counts.sparkSession, new_run_dir(counts.sparkSession, "scoring")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}", compression="zstd")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    counts = stored(counts, "counts")
    lengths = stored(length_table(counts, doc_col), "lengths")
    kept = stored(frequency_cut(document_lengths(counts, doc_col, lengths), cut_percent), "kept")
    if n_docs is None:
        n_docs = corpus_size(corpus if corpus is not None else counts, doc_col)
    return tfidf(kept, n_docs, doc_col, stored(document_frequency(kept, doc_col), "frequencies"))
