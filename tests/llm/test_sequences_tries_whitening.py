"""Packing, the trie of conversation beginnings, list ranking and whitening against plain versions."""

import os
from collections import defaultdict

import numpy as np
import pytest
from plain import sha
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termweights.llm import packing, runs
from termweights.llm.conversation_trie import number_turns, trie_report
from termweights.llm.list_ranking import list_ranks
from termweights.llm.running_totals import in_order, running_totals
from termweights.llm.whitening import principal_components, whiten

#: Texts made up for the tests, with the string of a special token in several places.
TEXTS = [None, "", " ", "a", "a", "some words <|endoftext|><|endoftext|> more", "<|endoftext|>", "<|endof", "text|>",
         "漢字🙂 I'll\n\n go  ", "x" * 3000, " ".join(f"w{i * i % 997}" for i in range(3000))]


@pytest.mark.parametrize("length", [16, 2048])
def test_packed_pieces_hold_every_token_once(spark, length):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    pieces = packing.pack_texts(docs, runs.rank_file(), runs.END_ID, runs.SPECIAL, length).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(documents[p.doc_id])
        ids = np.frombuffer(p.ids, "<u4").tolist()
        documents[p.doc_id] += ids
        sequences[p.sequence_id].append((p.offset, len(ids)))
        assert p.doc_tokens == len(library.encode(TEXTS[p.doc_id] or "", add_special_tokens=False).ids) + 1
    assert dict(documents) == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    sizes = []
    for number in range(len(sequences)):
        parts = sorted(sequences[number])
        assert [at for at, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist()
        sizes.append(sum(n for _, n in parts))
    assert all(n == length or n & (n - 1) == 0 for n in sizes)


def test_nothing_packs_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_texts(docs, runs.rank_file(), runs.END_ID, runs.SPECIAL).count() == 0


@pytest.fixture()
def many_slabs(spark):
    """Keep small partitions apart, which Spark would join otherwise."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_running_totals_cross_slabs(spark, many_slabs):
    rows = spark.range(2000).select((F.col("id") % 3).alias("key"), (F.col("id") * 7 % 2000).alias("x")).repartition(5)
    numbered = in_order(rows, "key", "x")
    got = running_totals(numbered.withColumn("sum", F.col("x")), ["sum"]).orderBy("place").collect()
    want = sorted((i % 3, i * 7 % 2000) for i in range(2000))
    assert numbered.select("slab").distinct().count() > 1
    assert [(r.key, r.x) for r in got] == want and [r.place for r in got] == list(range(2000))
    assert [r["sum"] for r in got] == np.cumsum([x for _, x in want]).tolist()


@pytest.mark.parametrize("short", [10, 10_000])
def test_list_ranks(spark, short):
    order = np.random.default_rng(3).permutation(700).tolist()
    links = [(a, b) for a, b in zip(order, [*order[1:], None])] + [(1000, None)]
    got = list_ranks(spark.createDataFrame(links, "node long, next long"), short)
    want = {node: 699 - place for place, node in enumerate(order)} | {1000: 0}
    assert {r.node: r["rank"] for r in got.collect()} == want and got.count() == 701


def plain_trie(conversations):
    """Nodes of the trie of {conv_id: [(role, text)]}, as rows of ``trie_report`` without order."""
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        ends = ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], sha(ends)))
    return rows


def test_trie_of_conversations(spark, many_slabs):
    # Conversations made up for the test: many copies, shared beginnings, null turns, roles and texts, repeated rows.
    rows = [(i, t, r, x) for i in range(40) for t, r, x in ((0, "user", "hello"), (1, "assistant", "hi"), (2, "user", f"q{i % 4}"))]
    rows += [(50, None, None, None), (50, 3, "user", "hello"), (51, 3, "user", "hello"), (51, 3, "user", "hello"), (-7, 0, "user", "hello"),
             (52, 0, "user", "hell"), (52, 1, "o", ""), (None, 0, "user", "nobody's")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(3)
    want = defaultdict(list)
    for i, t, r, x in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[i].append((r or "", x or ""))
    want[60] = []
    got = trie_report(turns, spark.createDataFrame([(60,), (50,)], "conv_id long")).collect()
    assert set(map(tuple, got)) == plain_trie(want) and len(got) == len(set(got))
    numbered = number_turns(turns).where("conv_id = 51").select("at").collect()
    assert sorted(r["at"] for r in numbered) == [1, 2]


def test_trie_of_nothing(spark):
    assert trie_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_whitening(spark):
    random = np.random.default_rng(5)
    points = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * 900).astype(int) + 100_000
    points = np.vstack([points, np.repeat(points[:1], 200, 0)])
    points[:, 5] = points[:, 0] + points[:, 1]  # one direction has no variance
    vectors = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "id long, vector array<long>, n int").repartition(4)
    got = sorted(whiten(vectors).collect(), key=lambda r: r.id)
    n, away = len(points), points - points.mean(0)
    values, directions = np.linalg.eigh(away.T @ away / n)
    values, directions = values[:0:-1], directions[:, :0:-1]
    want = away @ directions / np.sqrt(values)
    found = np.array([r.whitened for r in got])
    assert found.shape == (n, 5)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    assert np.allclose(got[0].explained, values / values.sum(), rtol=1e-9) and got[0].identity_error < 1e-9
    assert [int(r.deviation) for r in got] == ((n * points - points.sum(0)) ** 2).sum(1).tolist() and {r.n for r in got} == {n}


def test_whitening_of_odd_tables(spark):
    schema = "id long, vector array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    alike = whiten(spark.createDataFrame([(1, [3, 4]), (None, [3, 4])], schema)).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in alike] == [([], 0, 0.0)] * 2
    far = whiten(spark.createDataFrame([(1, [2**51, 0]), (2, [-2**51, 1]), (3, [0, 0])], schema)).collect()
    assert {r.id: int(r.deviation) for r in far} == {1: 9 * 2**102 + 1, 2: 9 * 2**102 + 4, 3: 1}
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [3, 4]), (2, [3])], schema))


def test_components_of_nearly_equal_strength():
    random = np.random.default_rng(8)
    turn = np.linalg.qr(random.normal(size=(30, 30)))[0]
    strengths = np.concatenate([np.full(10, 5.0), np.geomspace(1, 1e-12, 20)])
    values, directions = principal_components(turn * strengths @ turn.T)
    assert np.allclose(values[:20], strengths[:20], rtol=1e-6)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
