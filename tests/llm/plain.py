"""Plain, slow versions of the operators, to compare results with."""

import hashlib
import re
from collections import defaultdict

import numpy as np

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def exact_groups(docs):
    """{doc_id: (keep_id, group_size, kept, digest)} of (doc_id, text) rows with ids of their own."""
    groups = defaultdict(list)
    for i, text in docs:
        groups[sha(SPACE.sub("", text or ""))].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], digest) for digest, g in groups.items() for _, i in g}


def repeated_words(docs, size=20):
    """{doc_id: (words, removed words, kept text)} where windows that also start earlier are removed."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


SECRETS = (
    ("assign", re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)


def secret_spans(text):
    """Counts by kind and the spans of secrets as text."""
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, group, least) in enumerate(SECRETS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return tuple(sum(f[1] == k for f in found) for k in range(3)), ",".join(f[2] for f in sorted(found))


def best_products(vectors, queries, k):
    """{(query, rank): (id, score)} of whole-number vectors by id."""
    out = {}
    for q in queries:
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


def shingles(text, size=5):
    """Counts of runs of ``size`` words; a shorter text is one run."""
    words, counts = WORD.findall(text or ""), defaultdict(int)
    for at in range(max(1, len(words) - size + 1)) if words else ():
        counts[tuple(words[at:at + size])] += 1
    return counts


def jaccard(a, b) -> float:
    return len(a.keys() & b.keys()) / max(1, len(a.keys() | b.keys()))


def components(nodes, links):
    """{node: smallest node that it is linked with}."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def copied_lines(docs, least=0.8):
    """{doc_id: (lines, removed lines, kept text)}: of lines linked by similar sets of five characters the first stays."""
    lines = [(i, at, line) for i, text in sorted(docs) for at, line in enumerate((text or "").split("\n")) if SPACE.sub("", line)]
    sets = [{line[k:k + 5] for k in range(max(1, len(line) - 4))} for _, _, line in lines]
    links = [(a, b) for a in range(len(lines)) for b in range(a) if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]
    root = components(range(len(lines)), links)
    gone = {lines[n][:2] for n, first in root.items() if n != first}
    return {i: (sum(o == i for o, *_ in lines), sum(o == i for o, _ in gone),
                None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (i, at) not in gone)) for i, text in docs}
