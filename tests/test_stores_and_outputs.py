"""Versioned stores and output writers: repeatable merges, refusals, round trips."""

import pytest
from termweights.plans import stores as ST


def test_upsert_replaces_delivered_documents_and_repeats_cleanly(spark, scratch):
    seed = spark.createDataFrame([("a@d1\t2",), ("b@d1\t1",), ("a@d2\t5",), ("a@d2\t5",), ("bad line",)], "line string")
    new = spark.createDataFrame([("d2", "c", 7), ("d3", "a", 1)], "doc_name string, term string, n long")
    first = sorted(map(tuple, ST.upsert_document_counts(spark, f"{scratch}/store", new, seed).collect()))
    assert first == [("d1", "a", 2), ("d1", "b", 1), ("d2", "c", 7), ("d3", "a", 1)]
    again = sorted(map(tuple, ST.upsert_document_counts(spark, f"{scratch}/store", new).collect()))
    assert again == first


def test_merge_vocabulary_marks_sources(spark, scratch):
    stored = spark.createDataFrame([("alpha",), ("beta",)], "term string")
    new = spark.createDataFrame([("beta",), ("gamma",)], "term string")
    got = dict(map(tuple, ST.merge_vocabulary(spark, f"{scratch}/vocab", new, stored).collect()))
    assert got == {"alpha": "stored", "beta": "both", "gamma": "new"}
    again = dict(map(tuple, ST.merge_vocabulary(spark, f"{scratch}/vocab", new).collect()))
    assert again == got
    more = spark.createDataFrame([("delta",), ("alpha",)], "term string")
    third = dict(map(tuple, ST.merge_vocabulary(spark, f"{scratch}/vocab", more).collect()))
    assert third == {"alpha": "both", "beta": "stored", "gamma": "stored", "delta": "new"}
