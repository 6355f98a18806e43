"""Helpers to compare Spark results with DuckDB results of reference SQL."""

import math
import os

import duckdb

TABLES = ["documents", "pdf_files", "tagged_texts", "count_lines", "score_lines", "stop_words", "word_tags",
          "lexicon_senses", "lexicon_synsets", "lexicon_relations", "irregular_forms", "labels"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "f" and len(a) == 2 and isinstance(a[1], float):
            return isinstance(b[1], float) and math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    def key(r):
        return tuple(str(x[1]) if isinstance(x, tuple) and len(x) == 2 and x[0] == "f" else str(x) for x in r)

    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for a, b in zip(s, d):
        assert _close(a, b), f"rows differ: spark {a} vs duckdb {b}"
