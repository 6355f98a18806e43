"""Parquet tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Lexicon:
    """The four lexicon tables: senses, synsets, relations and irregular forms."""

    def __init__(self, senses: DataFrame, synsets: DataFrame, relations: DataFrame | None = None,
                 irregular: DataFrame | None = None):
        self.senses = senses
        self.synsets = synsets
        self.relations = relations
        self.irregular = irregular

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Lexicon":
        return cls(
            read_table(spark, folder, "lexicon_senses"),
            read_table(spark, folder, "lexicon_synsets"),
            read_table(spark, folder, "lexicon_relations"),
            read_table(spark, folder, "irregular_forms"),
        )
