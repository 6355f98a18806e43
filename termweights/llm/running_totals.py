"""Order and totals over rows that no single task holds together.

Rows in order are cut into slabs. Totals run inside every slab, and a second pass adds what all slabs
before it come to, so the longest piece of work is one slab, however large a group of rows is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.shared import stored

#: ``monotonically_increasing_id`` keeps the number of a row in its partition in so many lower bits.
PLACE_BITS = 33


def before_slab(slabs: DataFrame, values: list[str], total: Callable[[str], Column] = F.sum) -> DataFrame:
    """Totals of ``values`` over all earlier slabs; ``slabs`` has one row a slab."""
    earlier = Window.orderBy("slab").rowsBetween(Window.unboundedPreceding, -1)
    return slabs.select("slab", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])


def in_order(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Number rows from 0 in the order of ``keys``: adds ``place`` and ``slab``, the part that holds the row.

    Rows with equal keys follow each other in any order and may lie in several slabs.
    """
    order = [*keys, "_tie"]
    rows = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id()
    rows = stored(rows.drop("_tie").select("*", F.shiftright(number, PLACE_BITS).alias("slab"),
                                           number.bitwiseAND(F.lit(2**PLACE_BITS - 1)).alias("_at")), "rows-in-order")
    starts = before_slab(rows.groupBy("slab").agg(F.count(F.lit(1)).alias("rows")), ["rows"])
    return rows.join(F.broadcast(starts), "slab").withColumn("place", F.col("_at") + F.col("_rows")).drop("_at", "_rows")


def running_totals(rows: DataFrame, values: list[str], total: Callable[[str], Column] = F.sum) -> DataFrame:
    """Replace each of ``values`` by its total over all rows up to and including this one.

    ``rows`` has slab and place, as from ``in_order``. ``total`` is ``F.sum`` or ``F.bit_xor``.
    """
    along = Window.partitionBy("slab").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    slabs = rows.groupBy("slab").agg(*[total(v).alias(v) for v in values])
    within = rows.withColumns({v: total(v).over(along) for v in values})

    def plus(a: Column, b: Column) -> Column:
        return a + b if total is F.sum else a.bitwiseXOR(b)

    return within.join(F.broadcast(before_slab(slabs, values, total)), "slab").withColumns(
        {v: plus(F.col(v), F.col(f"_{v}")) for v in values}).drop(*[f"_{v}" for v in values])
