"""Places of the members of a linked list that is spread over a cluster.

In each round coins decide which members step out of the list; no two neighbours do, so those before
them can reach over the gap. Once the list is short, one task walks it, and the members that stepped
out follow in reverse, each from its successor. The list shrinks by about a quarter a round, so all
rounds together handle about four times its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.shared import stored

#: A list of up to so many members is walked in one task.
SHORT_LIST = 1 << 15


def _walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Steps to the end of a short list, by pointer jumping."""
    parts = list(parts)
    if not parts:
        return
    links = pd.concat(parts).sort_values("node")
    nodes, steps = links.node.to_numpy(), np.append(links.steps.to_numpy(), 0)
    end = len(nodes)
    ahead = links.next.fillna(-1).to_numpy(np.int64)
    ahead = np.append(np.where(ahead < 0, end, np.searchsorted(nodes, ahead)), end)
    while (ahead < end).any():
        steps, ahead = steps + steps[ahead], ahead[ahead]
    yield pd.DataFrame({"node": nodes, "rank": steps[:end]})


def list_ranks(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """How many members follow each one.

    ``links`` has node and next, both whole numbers from 0 on; next is null for a last member. Several
    lists may lie side by side. Result: node and rank, 0 for a last member.
    """
    links = stored(links.select("node", "next", F.col("next").isNotNull().cast("long").alias("steps")), "list-links")
    out = []
    while links.count() > short:
        coin = [F.xxhash64(c, F.lit(len(out))).bitwiseAND(F.lit(1)) for c in ("node", "next")]
        tossed = links.withColumn("leaves", F.col("next").isNotNull() & (coin[0] == 1) & (coin[1] == 0))
        gone = stored(tossed.where("leaves").drop("leaves"), "list-gaps")
        over = gone.select(F.col("node").alias("next"), F.col("next").alias("beyond"), F.col("steps").alias("more"))
        links = stored(tossed.where("not leaves").join(over, "next", "left").select(
            "node", F.coalesce("beyond", "next").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "list-links")
        out.append(gone)
    ranks = links.coalesce(1).mapInPandas(_walk, "node long, rank long")
    for gone in reversed(out):
        ranks = stored(ranks, "list-ranks")
        after = gone.join(ranks.select(F.col("node").alias("next"), "rank"), "next")
        ranks = ranks.unionByName(after.select("node", (F.col("rank") + F.col("steps")).alias("rank")))
    return ranks
