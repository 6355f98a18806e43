"""Mix sources to target weights by nested thresholds on a hash of the document id.

Per source, document sizes are summed by the leading bits of the hash. The running sum shows in
which bucket the budget ends; only that bucket is summed again by its next bits, until it holds one
hash value. The threshold found this way selects documents by a plain filter, without sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.shared import small_side, stored

LEVEL_BITS = 10
LEVELS = 6


def source_targets(totals: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """Targets of sources from their sizes (source, source_size); adds target.

    Sources in code point order, null last, take the weights in turn and share ``share`` times the
    whole size. A target stops at ``most_repeats`` times its source's size; the excess is shared
    again by weight. The table has one row per source, so its windows stay small.
    """
    if not 0 < share <= most_repeats:
        raise ValueError("share must be positive and at most most_repeats")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    full = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier, later = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    most = F.col("source_size") * most_repeats
    # A source is full when its own limit comes before the water level that the rest would share.
    levels = (totals.withColumn("weight", weight.cast("double")).withColumn("ratio", most / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * share
                                    - F.coalesce(F.sum(most).over(earlier), F.lit(0))) / F.sum("weight").over(later))
              .withColumn("place", F.row_number().over(full)))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.least(most.cast("double"), F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def _leading(level: int) -> F.Column:
    """The leading bits of the hash that name a bucket of ``level``, as a non-negative number."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget ends on the hash scale.

    ``rows``: source, size, hash. ``budgets``: source, budget (less than the source's size). Result:
    source, bound (leading 60 bits) and share: rows below the bound fit the budget, and with that share
    of the rows at the bound they use it up.
    """
    open_buckets = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("prefix"))
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        open_side = small_side(open_buckets.select(F.col("source").alias("of"), "left", "prefix"))
        inside = rows.join(open_side, rows.source.eqNullSafe(F.col("of")) & (
            F.lit(True) if level == 1 else _leading(level - 1) == F.col("prefix")))
        sums = (inside.groupBy("source", "left", _leading(level).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
                .withColumn("upto", F.sum("size").over(by_bucket)))
        # The first bucket whose running sum passes the budget is opened next.
        open_buckets = stored(
            sums.where(F.col("upto") > F.col("left")).groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "size", "left", "low", "high")).alias("b"))
            .select("source", (F.col("b.left") - F.col("b.upto") + F.col("b.size")).alias("left"),
                    F.col("b.bucket").alias("prefix"), F.col("b.size").alias("size"),
                    (F.col("b.low") == F.col("b.high")).alias("single"), F.col("b.low").alias("low")), f"mix-level-{level}")
        done = open_buckets.where(~F.col("single")).isEmpty()
        if done:
            break
    last = F.shiftrightunsigned("low", 64 - LEVEL_BITS * LEVELS)
    return open_buckets.select("source", last.alias("bound"), (F.col("left") / F.col("size")).alias("share"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                most_repeats: int = 2) -> DataFrame:
    """How often a mix takes each document.

    ``docs``: id, source, size (words). Result: id, source, size, source_size, target, times and part.
    All documents of a source are taken equally often but for one further pass that ends at the
    threshold: those before it are taken once more, and of the one at the threshold the first ``part``
    words, so that a source meets its target to a word. Rows that share an id are taken together, each
    in part at the threshold. A null id has a hash like any other; null sizes count as 0. Reruns agree.
    """
    rows = docs.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("id", F.lit(11)).alias("hash"))
    rows = stored(rows, "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most_repeats), "mix-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size"))
    bounds = budget_thresholds(rows, plan.where("source_size > 0"))
    bounds = bounds.withColumnRenamed("source", "of")
    plan = plan.join(bounds, plan.source.eqNullSafe(bounds["of"]), "left").drop("of")
    plan = small_side(plan.withColumnRenamed("source", "of"))
    place = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS)
    more = F.coalesce(place < F.col("bound"), F.lit(False)).cast("long")
    part = F.when(place == F.col("bound"), F.round(F.col("size") * F.col("share"))).otherwise(0)
    return rows.join(plan, rows.source.eqNullSafe(plan["of"])).select(
        "id", "source", "size", "source_size", "target", (F.col("passes") + more).alias("times"), part.cast("long").alias("part"))
