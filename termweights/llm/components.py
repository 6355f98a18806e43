"""Connected components of a graph given by its links.

Links are rewritten in rounds: every node passes its neighbours on to the smallest one it knows, first
its larger neighbours, then its smaller ones. Each round shortens all paths, and in the end every node
links to the smallest node of its component alone. A round works on links, never on whole components,
so a component may hold any share of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.shared import small_side, stored


def _to_least(links: DataFrame, over: DataFrame) -> DataFrame:
    """Replace the near end of ``links`` (near, far) by the least node that ``over`` links it with."""
    least = over.groupBy("near").agg(F.min("far").alias("least")).select(
        "near", F.least("near", "least").alias("least"))
    # If shuffled, both sides come from files, so Spark can split a node with very many links.
    least = small_side(stored(least, "least-neighbours"))
    return links.join(least, "near").select(F.col("far").alias("near"), F.col("least").alias("far"))


def connected(links: DataFrame) -> DataFrame:
    """Components of the graph with the links (a, b) between whole numbers.

    Result: node and root, the smallest node of its component, for every node but the roots
    themselves. Repeated links and links from a node to itself change nothing; null ends are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("near"), F.least("a", "b").alias("far"))
    links = stored(links.distinct(), "links")
    while True:
        back = links.select(F.col("far").alias("near"), F.col("near").alias("far"))
        larger = stored(_to_least(back, links.unionByName(back)).where("near <> far"), "links-large")
        own = larger.select("near", F.col("near").alias("far"))
        links = stored(_to_least(larger.unionByName(own), larger).where("near <> far").distinct(), "links-small")
        ends = links.select(F.col("near").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("far").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return links.select(F.col("near").alias("node"), F.col("far").alias("root"))
