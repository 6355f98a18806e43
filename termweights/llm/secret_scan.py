"""Secret scans over a ledger of content-addressed texts.

Every version of every file is known by the digest of its text. The ledger records which rule
versions have scanned which text; a run scans only pairs that it has not seen, each distinct text
once however often it is stored, and joins the findings back to all paths. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.shared import stored


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are taken from the left without overlap; those whose ``group`` is shorter than
    ``least`` characters are then dropped. Raise ``version`` when the pattern changes.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)

SPAN = "array<struct<start:int,`end`:int>>"


#: Matches of one text are placed in blocks of so many.
BLOCK = 256


def _once(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: F.Column, rule: Rule) -> F.Column:
    """Start and end characters of a rule's matches.

    The text between the matches is split off with the same pattern, so running lengths of gaps and
    matches give the positions. They run in blocks, since each step copies the spans found before it.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length) if rule.group else hits
    steps = _once(hits, lambda hits: F.arrays_zip(
        F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), (checked if rule.group else hits).alias("part")))

    def add(done: F.Column, step: F.Column) -> F.Column:
        first = done["at"] + step["gap"]
        last = first + step["hit"]
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct(last.alias("at"), F.when(step["part"] >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    def placed(block: F.Column, at: F.Column) -> F.Column:
        start = F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(block, start, add, lambda done: done["spans"])

    def starts(blocks: F.Column) -> F.Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, step: n + step["gap"] + step["hit"]))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    blocks = _once(steps, lambda steps: F.transform(
        F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), lambda i: F.slice(steps, i, BLOCK)))
    found = _once(blocks, lambda blocks: F.flatten(F.zip_with(
        blocks, F.slice(starts(blocks), 1, F.size(blocks)), placed)))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPAN))


def scan_versions(versions: DataFrame, rules: Sequence[Rule] = RULES,
                  ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan all versions of files; returns (findings by path, new ledger).

    ``versions`` has path and text, one row per version; null texts count as empty. ``ledger`` is
    the second result of an earlier run: blob, kind, version, spans. Findings: path, blob, and
    ``found``, a map from kind to its spans. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = stored(versions.select("path", F.unhex(F.sha2(text, 256)).alias("blob")), "blob-paths")
    known = [(r.kind, r.version) for r in rules]
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("version")) for k, v in known])
    wanted = (addressed.groupBy("blob").agg(F.min(F.coalesce(F.col("path").cast("string"), F.lit(""))).alias("from"))
              .select("blob", "from", F.explode(pairs).alias("rule")).select("blob", "from", "rule.*"))
    if ledger is not None:
        wanted = wanted.join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
    unseen = wanted.groupBy("blob", "from").agg(F.collect_set("kind").alias("kinds"))
    # One path stands for each text; its row brings the text to the scan.
    texts = versions.select(text.alias("text"), F.coalesce(F.col("path").cast("string"), F.lit("")).alias("from"),
                            F.unhex(F.sha2(text, 256)).alias("blob"))
    none = F.lit(None).cast(SPAN)
    scanned = texts.join(unseen, ["blob", "from"]).select("blob", F.explode(F.array(*[
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                 F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r)).otherwise(none).alias("spans"))
        for r in rules])).alias("r")).select("blob", "r.*").where("spans is not null")
    # A version given twice is scanned twice and entered once.
    scanned = scanned.dropDuplicates(["blob", "kind", "version"])
    new = stored(scanned if ledger is None else scanned.unionByName(ledger), "blob-ledger")
    current = new.join(F.broadcast(new.sparkSession.createDataFrame(known, "kind string, version int")),
                       ["kind", "version"]).where(F.size("spans") > 0)
    found = current.groupBy("blob").agg(F.map_from_entries(F.collect_list(F.struct("kind", "spans"))).alias("found"))
    return addressed.join(stored(found, "blob-findings"), "blob", "left"), new


def span_text(found: F.Column, kinds: Sequence[str]) -> F.Column:
    """Spans of the kinds as ``kind:start:end``, ordered by start, then kind as listed."""
    def said(rank: int, kind: str) -> F.Column:
        return F.transform(F.coalesce(found[kind], F.array().cast(SPAN)), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"),
            F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")).alias("said")))

    each = [said(i, k) for i, k in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*each)), lambda s: s["said"]), ",")
