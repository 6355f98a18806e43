"""The trie of common beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, which need to be processed
once only. The trie is walked along its Euler tour: every node has an arc that enters it and one that
leaves it. The tour is a linked list whose places are found by list ranking; what a subtree holds
is then the difference of two running totals, at the places where the tour leaves and enters its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.list_ranking import list_ranks
from termweights.llm.running_totals import in_order, running_totals
from termweights.llm.shared import small_side, stored

#: Running totals along the tour are summed in slabs of so many arcs.
SLAB_ARCS = 1 << 16
#: Members of a node are written out by ranges of so many ids.
ID_RANGE = 1 << 14


class Trie(NamedTuple):
    """Nodes, and for every conversation the node where it ends (conv_id, node)."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1: conv_id, at, role and text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A null turn comes first, and
    turns of the same number follow in the order of role and text. Null roles and texts become empty.
    Rows without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = in_order(rows, "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    starts = stored(rows.groupBy("conv_id").agg(F.min("place").alias("start")), "conversation-starts")
    return rows.join(small_side(starts), "conv_id").select(
        "conv_id", (F.col("place") - F.col("start") + 1).alias("at"), "role", "text", "slab", "place")


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn: its depth, hashes of all turns up to it (head) and before it (up), and its length.

    A turn's hashes depend on its place in the conversation, so joining them by exclusive or keeps their order.
    """
    own = ["one", "two"]
    turns = stored(turns.select(
        "conv_id", F.col("at").alias("depth"), "slab", "place", F.char_length("text").cast("long").alias("chars"),
        F.xxhash64("at", "role", "text").alias("one"), F.xxhash64("text", F.lit(1), "role", "at").alias("two")), "turn-hashes")
    running = stored(running_totals(turns.withColumns({f"{c}_head": F.col(c) for c in own}), [f"{c}_head" for c in own], F.bit_xor), "turn-heads")
    starts = running.where("depth = 1").select("conv_id", *[F.col(f"{c}_head").bitwiseXOR(F.col(c)).alias(f"{c}_start") for c in own])
    heads = running.join(small_side(stored(starts, "conversation-heads")), "conv_id")
    heads = heads.withColumns({c: F.col(f"{c}_head").bitwiseXOR(F.col(f"{c}_start")) for c in own} | {
        f"{c}_up": F.col(f"{c}_head").bitwiseXOR(F.col(f"{c}_start")).bitwiseXOR(F.col(c)) for c in own})
    return heads.select("conv_id", "depth", F.struct(*own).alias("head"), F.struct(
        F.col("one_up").alias("one"), F.col("two_up").alias("two")).alias("up"), "chars")


def _tour(nodes: DataFrame) -> DataFrame:
    """The place of the arcs that enter and leave each node: node, enter and leave."""
    first = F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1)
    # A tour goes on to the next sibling, or from the last one back to the parent.
    after = F.coalesce(2 * F.col("last_of") + 1, F.when(F.col("parent").isNotNull(), 2 * F.col("node") + 2))
    arcs = nodes.select(F.explode(F.array(
        F.struct((2 * F.col("node")).alias("node"), first.alias("next")),
        F.struct((2 * F.col("node") + 1).alias("node"), after.alias("next")))).alias("arc")).select("arc.*")
    last = 2 * nodes.count() - 1
    place = F.lit(last) - F.col("rank")
    return list_ranks(arcs).groupBy(F.shiftright("node", 1).alias("node")).agg(F.min(place).alias("enter"), F.max(place).alias("leave"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (see ``number_turns`` for its columns and odd rows).

    ``conversations`` (conv_id) may name more of them, which have no turns and end at the root. Nodes
    have: node (a number), parent, conv_id (the smallest member's), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (nodes without children in the subtree, itself included) and
    saved_chars: what sharing saves in the subtree, each node's (n_convs - 1) times the characters of
    its last text. No conversation at all gives no node.
    """
    heads = stored(_beginnings(number_turns(turns)), "conversation-beginnings")
    ids = heads.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    lengths = heads.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    root = F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("head"),
                                  F.lit(None).cast(heads.schema["up"].dataType).alias("up"), F.lit(0).cast("long").alias("chars"))
    everyone = stored(roots, "conversation-roots")
    nodes = heads.unionByName(everyone).groupBy("depth", "head").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"), F.min("up").alias("up"))
    nodes = stored(in_order(nodes, "depth", "up", "conv_id").withColumnRenamed("place", "node").drop("slab"), "trie-nodes")

    # Siblings have numbers in a row, so a family is known by its first and last child.
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up").alias("head")).agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"))
    families = stored(families.join(nodes.select("depth", "head", "node", "conv_id"), ["depth", "head"]), "trie-families")
    above = families.select((F.col("depth") + 1).alias("depth"), F.col("head").alias("up"), F.col("node").alias("parent"),
                            F.col("conv_id").alias("parent_conv_id"))
    below = families.select("node", "first_child", (F.col("last_child") - F.col("first_child") + 1).alias("n_children"))
    ends = families.select(F.col("last_child").alias("node"), F.col("node").alias("last_of"))
    linked = nodes.join(small_side(above), ["depth", "up"], "left").join(small_side(below), "node", "left").join(
        small_side(ends), "node", "left")
    linked = stored(linked.drop("up"), "trie-links")

    own = {"n_leaves": F.col("n_children").isNull().cast("long"), "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}
    nothing = [F.lit(0).cast("long").alias(c) for c in own]
    arcs = linked.withColumns(own).join(_tour(linked), "node").select("node", F.explode(F.array(
        F.struct(F.col("enter").alias("place"), *own), F.struct(F.col("leave").alias("place"), *nothing))).alias("arc"))
    arcs = stored(arcs.select("node", "arc.*").withColumn("slab", F.floor(F.col("place") / SLAB_ARCS)), "tour-arcs")
    # The total on entering a node counts the node itself, so its own part is added again.
    below_top = running_totals(arcs, list(own)).groupBy("node").agg(*[(F.max(c) - F.min(c)).alias(c) for c in own])
    done = stored(linked.join(below_top, "node").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        *[(F.col(c) + value).alias(c) for c, value in own.items()], "head"), "trie")

    last = heads.join(small_side(stored(lengths, "conversation-lengths")), ["conv_id", "depth"]).select("conv_id", "depth", "head")
    turnless = everyone.join(lengths, "conv_id", "left_anti").select("conv_id", "depth", "head")
    ends = last.unionByName(turnless).join(small_side(done.select("depth", "head", "node")), ["depth", "head"])
    return Trie(done.drop("head"), ends.select("conv_id", "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (hex) of the ids of the conversations that end at each node: node and ends_sha256.

    Ids are written as decimal numbers in ascending order, joined by commas. They are put into
    text by ranges of ids, so the task that reads a node with very many members only passes over text.
    """
    low = F.floor(F.col("conv_id") / ID_RANGE)
    texts = ends.groupBy("node", low.alias("low")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, digest = None, None
        for batch in batches:
            nodes, found = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == open_:
                    digest.update(b",")
                else:
                    if digest:
                        nodes.append(open_)
                        found.append(digest.hexdigest())
                    open_, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.string())], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([open_]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "low").select("node", "ids").mapInArrow(
        run, "node long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``build_trie``, each with a digest of the conversations that end there."""
    trie = build_trie(turns, conversations)
    digests = trie.nodes.join(end_digests(trie.ends), "node", "left")
    return digests.select(*[c for c in trie.nodes.columns if c not in ("node", "parent")],
                          F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
