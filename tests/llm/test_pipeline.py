"""The pipeline over a corpus folder."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_columns_and_take_effect(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        after = spark.read.parquet(f"{scratch}/{name}")
        assert after.columns == columns
        if name == "near_duplicates":
            assert after.count() <= docs.count() and after.select("doc_id").distinct().count() == after.count()
        docs = after
    repeats = docs.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert 1 <= repeats <= 2
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("n_tokens = 0").count() == docs.where("text = ''").count()


def test_pipeline_takes_odd_rows(spark, folder, scratch):
    from termweights.llm.shared import stored
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0)],
                                spark.read.parquet(f"{folder}/documents.parquet").schema)
    clashing = odd.withColumns({c: F.lit(1) for c in ("id", "copy", "mark", "score", "times", "document")})
    for rows in (odd, odd.limit(0), clashing):
        for _, stage in corpus_pipeline.STAGES:
            rows = stored(stage(spark, rows, folder), "odd-stage")
        assert rows.count() <= 6
