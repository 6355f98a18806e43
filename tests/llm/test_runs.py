"""The runs over a folder of corpus tables: every column against a plain version, and empty tables."""

import base64
import itertools
import os
import struct
import tempfile
import zlib

import numpy as np
import pytest
from plain import WORD, best_products, copied_lines, exact_groups, repeated_words, secret_spans, sha

from termweights.llm import runs

PROSE = " ".join(f"word{i}" for i in range(1100))
#: Texts made up for the tests; the secrets in them are invented.
TEXTS = [
    None, "", "one two three", "one  two\nthree", PROSE, PROSE + " more", " ".join(PROSE.split()[:40]),
    "password = made-up-for-this-test\n" + "0123456789abcdef" * 3, "A line that two texts share, more or less.\nown",
    "A line that two texts share, more or less!\nother", "ünï code 漢字🙂  end ", *(f"text number {i} of the rest " * i for i in range(1, 20)),
]
SOURCES = ["b", None, "a", "ä", "B"]
DOCS = [(i * 3, text, SOURCES[i * i % 5]) for i, text in enumerate(TEXTS)]
TABLES = {
    "documents": (DOCS, "doc_id long, text string, source string"),
    "labels": ([(i, i % 2, 0) for i, *_ in DOCS], "doc_id long, quality int, toxic int"),
    "embeddings": ([(i, [i % 7 / 8, -i % 5 / 4, 0.3]) for i in range(120)] + [(150, None), (200, [1.0, None, 2.0])],
                   "vec_id long, embedding array<double>"),
}


def _folder(spark, keep):
    folder = tempfile.mkdtemp(prefix="termweights-runs-")
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows if keep else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return _folder(spark, True)


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _texts():
    return [(i, text) for i, text, _ in DOCS]


def _library():
    import tiktoken
    from termweights.llm.pretokens import PATTERN
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in runs.rank_file().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_exact_duplicates(spark, folder):
    assert _by_id(runs.exact_duplicates(spark, folder)) == exact_groups(_texts())


def test_passages_and_lines(spark, folder):
    for run, plain in ((runs.repeated_passages, repeated_words), (runs.line_dedup_digests, copied_lines)):
        want = {i: (n, gone, sha(kept or "")) for i, (n, gone, kept) in plain(_texts()).items()}
        assert _by_id(run(spark, folder)) == want and any(gone for _, gone, _ in want.values())


def test_secrets(spark, folder):
    got = _by_id(runs.secret_spans(spark, folder))
    for i, text in _texts():
        counts, spans = secret_spans(text)
        assert got[i][:4] == (*counts, sha(spans)) and set(filter(None, spans.split(","))) <= set(got[i][4].split(","))


def test_mix(spark, folder):
    sizes = {i: len(WORD.findall(text or "")) for i, text, _ in DOCS}
    source = {i: s for i, _, s in DOCS}
    order = sorted(set(source.values()), key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, itertools.cycle((3, 1, 2))))
    held = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in order}
    target, left, free = {}, 1.5 * sum(held.values()), set(order)
    while True:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * held[s]}
        if not full:
            break
        target |= {s: 2 * held[s] for s in full}
        left, free = left - sum(2 * held[s] for s in full), free - full
    target |= share
    got = _by_id(runs.source_mix(spark, folder))
    assert {i: r[:2] for i, r in got.items()} == {i: (sizes[i], held[source[i]]) for i in sizes}
    assert all(r[2] == pytest.approx(target[source[i]]) and 0 <= r[3] <= 2 * r[0] for i, r in got.items())
    for s in order:
        assert abs(sum(r[3] for i, r in got.items() if source[i] == s) - target[s]) <= 1
    assert got == _by_id(runs.source_mix(spark, folder))


def test_nearest_vectors(spark, folder):
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v in TABLES["embeddings"][0][:120]}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in runs.nearest_by_inner_product(spark, folder).collect()}
    assert got == best_products(vectors, (0, 50, 100), 5)


def test_tokens(spark, folder):
    from tokenizers import Tokenizer
    counter, library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), _library()
    counts = {i: len(counter.encode(t or "", add_special_tokens=False).ids) for i, t in _texts()}
    assert _by_id(runs.token_counts(spark, folder)) == {
        i: (len((t or "").encode()), counts[i], counts[i] > 1024) for i, t in _texts()}
    ids = {i: library.encode_ordinary(t or "") for i, t in _texts()}
    assert _by_id(runs.encoded_round_trip(spark, folder)) == {
        i: (len(ids[i]), sha(struct.pack(f"<{len(ids[i])}I", *ids[i])), sha(t or "")) for i, t in _texts()}
    pieces = {}
    for r in runs.packed_documents(spark, folder).collect():
        part = [*ids[r.doc_id], 1][r.start:r.start + r.length]
        assert (r.length, r.ids_crc32, r.doc_tokens) == (len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)), len(ids[r.doc_id]) + 1)
        pieces.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(n for p in pieces.values() for _, n in p) == sum(len(x) + 1 for x in ids.values())
    for placed in pieces.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(placed))]
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048


def test_quality_scores(spark, folder):
    got = _by_id(runs.quality_scores(spark, folder))
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i, _ in _texts()}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in got.values())
    learned = {r.id for r in runs.quality_labels(spark, folder).collect()}
    assert learned == {i for i, r in got.items() if not r[0]}


def test_empty_tables(spark):
    folder = _folder(spark, False)
    for run in (runs.exact_duplicates, runs.near_duplicate_classes, runs.source_mix, runs.secret_spans, runs.repeated_passages,
                runs.line_dedup_digests, runs.nearest_by_inner_product, runs.token_counts, runs.quality_scores,
                runs.encoded_round_trip, runs.packed_documents):
        assert run(spark, folder).collect() == [], run.__name__
