"""Stop lists stored as text, one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweights.operators.text import stopword_table


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Distinct lower-cased, non-empty entries of a one-word-per-line file or folder as ``word``.

    Entries are not trimmed, so an entry with white space never equals a token.
    """
    if not spark.read.text(path).limit(1).count():
        raise ValueError(f"the stop list at {path} is empty")
    return stopword_table(spark.read.text(path).withColumnRenamed("value", "word"))
