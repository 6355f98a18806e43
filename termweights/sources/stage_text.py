"""The stage-folder text layouts that connect the feature jobs.

Three layouts, one line per row (``\\t`` is a tab):

* counts:      ``term@document\\tn``
* kept counts: ``term@document\\tn/doc_len``
* scores:      ``term@document\\ttfidf;tf`` (TF-IDF first)

The document is everything after the first ``@``, so names may hold ``@``; terms may not. Parsing
is done with anchored Java regular expressions and ``try_cast``; malformed lines are returned
separately instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# term @ document TAB value; \z anchors at the true end (a trailing carriage return is invalid).
_KEY = r"([^\t@]+)@([^\t]+)\t"
COUNTS_LINE = r"^" + _KEY + r"([0-9]+)\z"
KEPT_LINE = r"^" + _KEY + r"([0-9]+)/([0-9]+)\z"
# A decimal number, optionally signed, with an optional exponent, surrounded by optional spaces.
_NUMBER = r" *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *"
SCORES_LINE = r"^" + _KEY + _NUMBER + ";" + _NUMBER + r"\z"

LAYOUTS = ("counts", "kept", "scores")


def parse_stage_lines(lines: DataFrame, layout: str, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse stage lines into typed rows; returns ``(valid, rejected)``.

    counts: ``doc_name, term, n``; kept: plus ``doc_len``; scores: ``doc_name, term, tfidf, tf``.
    Rejected rows keep the original ``line``. Repeated lines give repeated rows.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    line = F.col(line_col)
    pattern = {"counts": COUNTS_LINE, "kept": KEPT_LINE, "scores": SCORES_LINE}[layout]
    ok = F.coalesce(line.rlike(pattern), F.lit(False))
    # The anchored pattern has validated the shape (one tab, an @ before it), so plain string
    # functions cut the fields exactly without evaluating the pattern again.
    term = F.substring_index(line, "@", 1)
    value = F.substring_index(line, "\t", -1)
    doc = F.expr(f"substring(substring_index({line_col}, '\\t', 1), length(substring_index({line_col}, '@', 1)) + 2)")
    cols = [doc.alias("doc_name"), term.alias("term")]
    if layout == "scores":
        cols += [F.trim(F.substring_index(value, ";", 1)).try_cast("double").alias("tfidf"),
                 F.trim(F.substring_index(value, ";", -1)).try_cast("double").alias("tf")]
        typed_ok = F.col("tfidf").isNotNull() & F.col("tf").isNotNull() & ~F.isnan("tfidf") & ~F.isnan("tf") \
            & (F.abs("tfidf") != float("inf")) & (F.abs("tf") != float("inf"))
    elif layout == "kept":
        cols += [F.substring_index(value, "/", 1).try_cast("bigint").alias("n"),
                 F.substring_index(value, "/", -1).try_cast("bigint").alias("doc_len")]
        typed_ok = F.col("n").isNotNull() & F.col("doc_len").isNotNull()
    else:
        cols += [value.try_cast("bigint").alias("n")]
        typed_ok = F.col("n").isNotNull()
    parsed = lines.select(line.alias("line"), ok.alias("_ok"), *cols)
    parsed = parsed.withColumn("_ok", F.col("_ok") & F.coalesce(typed_ok, F.lit(False)))
    fields = [c for c in parsed.columns if c not in ("line", "_ok")]
    # Stating every field non-null here keeps later joins from adding different inferred filters to
    # different branches, so branches that reuse these rows stay identical and share one exchange.
    valid = parsed.where(F.col("_ok") & F.col("doc_name").isNotNull() & F.col("term").isNotNull()).select(*fields)
    rejected = parsed.where(~F.col("_ok")).select("line")
    return valid, rejected


def read_stage_text(spark: SparkSession, path: str, layout: str) -> tuple[DataFrame, DataFrame]:
    """Read a stage folder written in ``layout``; returns ``(valid, rejected)``."""
    return parse_stage_lines(spark.read.text(path).withColumnRenamed("value", "line"), layout)


def _unsafe(c: Column) -> Column:
    return c.rlike(r"[\t\n\r]")


def format_stage_lines(rows: DataFrame, layout: str, doc_col: str = "doc_name") -> tuple[DataFrame, DataFrame]:
    """Format typed rows as stage lines; returns ``(lines, refused)``.

    A row is refused when its term holds ``@``, a tab or a line break, or its document name holds
    a tab or a line break, since the line could not be read back unchanged.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    term, doc = F.col("term"), F.col(doc_col)
    bad = (term.isNull() | doc.isNull() | term.contains("@") | _unsafe(term) | _unsafe(doc)
           | (F.length(term) == 0) | (F.length(doc) == 0))
    if layout == "counts":
        value = F.col("n").cast("string")
    elif layout == "kept":
        value = F.concat(F.col("n").cast("string"), F.lit("/"), F.col("doc_len").cast("string"))
    else:
        value = F.concat(F.col("tfidf").cast("string"), F.lit(";"), F.col("tf").cast("string"))
    line = F.concat(term, F.lit("@"), doc, F.lit("\t"), value)
    flagged = rows.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    lines = flagged.where(~F.col("_bad")).select(line.alias("line"))
    refused = flagged.where(F.col("_bad")).drop("_bad")
    return lines, refused


def write_stage_text(rows: DataFrame, path: str, layout: str, mode: str = "errorifexists",
                     doc_col: str = "doc_name") -> DataFrame:
    """Write rows as stage lines to ``path``; returns the refused rows (not written)."""
    lines, refused = format_stage_lines(rows, layout, doc_col)
    lines.write.mode(mode).text(path)
    return refused
