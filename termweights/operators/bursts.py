"""Bursts: months in which a term suddenly spreads over many documents.

Each term has two states, calm and burst, in which a document of the month holds it with its usual share or
with twice that. The cheapest sequence of states explains the monthly counts best, where every start
of a burst has a price, so that single busy months of rare terms don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small


def monthly_series(trends: DataFrame, totals: DataFrame) -> DataFrame:
    """Each term's documents month by month: ``term, series``, with (month, r, d) for every month.

    ``trends``: term, month, docs. ``totals``: month, docs (of all documents). Months run without gaps from
    the first to the last of ``totals``, which is one row a month and so small.
    """
    span = totals.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low is not null")
    calendar = span.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month")).join(totals, "month", "left")
    months = calendar.agg(F.array_sort(F.collect_list(F.struct("month", F.coalesce("docs", F.lit(0)).alias("d")))).alias("months"))
    seen = trends.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("month", "docs"))).alias("seen"))
    return seen.join(broadcast_if_small(months)).select("term", F.transform("months", lambda m: F.struct(
        m["month"].alias("month"), F.coalesce(F.col("seen")[m["month"]], F.lit(0)).alias("r"), m["d"].alias("d"))).alias("series"))


def _cheaper(a: Column, b: Column) -> Column:
    """Of two sequences the cheaper one, or that with fewer burst months."""
    key = [F.struct(F.round(x["cost"], 9), x["bursts"]) for x in (a, b)]
    return F.when(key[0] <= key[1], a).otherwise(b)


def term_bursts(trends: DataFrame, totals: DataFrame) -> DataFrame:
    """``term, first_month, last_month, docs, weight``: one row per term and unbroken run of burst months.

    For the input see :func:`monthly_series`. docs sums the term's documents over the run; weight is what the run
    saves against calm months. Terms that half of all documents or more hold cannot burst.
    """
    def total(field: str) -> Column:
        return F.aggregate("series", F.lit(0).cast("long"), lambda s, m: s + m[field])

    def cost(month: Column, share: Column) -> Column:
        return -month["r"] * F.log(share) - (month["d"] - month["r"]) * F.log(1 - share)

    rows = monthly_series(trends, totals).withColumn("p", total("r") / total("d")).where("p > 0 and 2 * p < 1")
    rows = rows.select("term", F.log(F.size("series")).alias("start"), F.transform("series", lambda m: F.struct(
        m["month"].alias("month"), m["r"].alias("r"), cost(m, F.col("p")).alias("calm"), cost(m, 2 * F.col("p")).alias("burst"))).alias("series"))

    def state(cost: Column, bursts: Column, run: Column, runs: Column) -> Column:
        return F.struct(cost.alias("cost"), bursts.alias("bursts"), run.alias("run"), runs.alias("runs"))

    no_run = F.lit(None).cast("date")
    none = state(F.lit(0.0), F.lit(0), no_run, F.array().cast("array<date>"))

    def step(past: Column, month: Column) -> Column:
        # runs holds for every month the month in which its burst began, or null.
        calm = _cheaper(past["calm"], past["burst"])
        fresh = state(calm["cost"] + F.col("start"), calm["bursts"], month["month"], calm["runs"])
        busy = _cheaper(fresh, past["burst"])
        return F.struct(
            state(calm["cost"] + month["calm"], calm["bursts"], no_run, F.concat(calm["runs"], F.array(no_run))).alias("calm"),
            state(busy["cost"] + month["burst"], busy["bursts"] + 1, busy["run"], F.concat(busy["runs"], F.array(busy["run"]))).alias("burst"))

    # Before the first month nothing can go on, so a burst there would cost more than any other.
    never = state(F.lit(float("inf")), F.lit(0), no_run, F.array().cast("array<date>"))
    runs = F.aggregate("series", F.struct(none.alias("calm"), never.alias("burst")), step, lambda end: _cheaper(end["calm"], end["burst"])["runs"])
    months = rows.select("term", F.explode(F.arrays_zip(F.col("series").alias("month"), runs.alias("run"))).alias("at")).where("at.run is not null")
    return months.groupBy("term", F.col("at.run").alias("first_month")).agg(
        F.max("at.month.month").alias("last_month"), F.sum("at.month.r").alias("docs"),
        F.sum(F.col("at.month.calm") - F.col("at.month.burst")).alias("weight"))
