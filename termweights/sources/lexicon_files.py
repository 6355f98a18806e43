"""Parse lexicon index, data and exception files into the four lexicon tables.

Files are read with ``spark.read.text`` and split with column expressions, one line per row:

* ``index.<pos>``: ``lemma pos synset_cnt p_cnt [symbols] sense_cnt tagsense_cnt offset...``
* ``data.<pos>``:  ``offset lex_filenum ss_type w_cnt(hex) word lex_id(hex)... p_cnt(decimal)
  [symbol offset pos source/target(hex)]... | gloss``
* ``<pos>.exc``:   ``form base [base...]``
* ``lexnames``:    ``number category pos`` (optional; the standard category list otherwise)

Header lines start with two spaces and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.config import path_exists
from termweights.functions.lexicon_format import LEXICOGRAPHER_FILES, POINTER_SYMBOLS, POS_FILES
from termweights.functions.text import ADJECTIVE_MARKER
from termweights.sources.tables import Lexicon


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(~F.col("value").startswith("  ") & (F.length("value") > 0))


def _hex(c):
    return F.conv(c, 16, 10).cast("int")


def _upto(n):
    """0, 1, ..., n-1 (empty for n <= 0; a plain sequence would count down)."""
    return F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i < n)


def read_lexnames(spark: SparkSession, folder: str) -> list[str]:
    """Category names by number from the folder's ``lexnames`` file (``NN name pos`` per line), or
    the standard list when the folder has none. The file is small and fixed."""
    path = f"{folder.rstrip('/')}/lexnames"
    if not path_exists(spark, path):
        return list(LEXICOGRAPHER_FILES)
    rows = spark.read.text(path).select(F.split(F.trim("value"), r"\s+").alias("f")).where(F.size("f") >= 2).collect()
    names: dict[int, str] = {int(r.f[0]): r.f[1] for r in rows}
    return [names.get(i, "") for i in range(max(names) + 1)] if names else list(LEXICOGRAPHER_FILES)


def parse_data(lines: DataFrame, categories: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(synsets, relations)`` from data-file lines; ``categories`` names category numbers."""
    body = F.trim(F.split_part("value", F.lit(" | "), F.lit(1)))
    gloss = F.expr("substring(value, instr(value, ' | ') + 3)")
    f = F.split(body, " ")
    w_cnt = _hex(F.element_at(f, 4))
    words = F.transform(_upto(w_cnt), lambda i: F.element_at(f, i * 2 + 5))
    p_at = w_cnt * 2 + 5
    p_cnt = F.element_at(f, p_at).cast("int")
    ptrs = F.transform(_upto(p_cnt), lambda i: F.struct(
        F.element_at(f, p_at + 1 + i * 4).alias("sym"), F.element_at(f, p_at + 2 + i * 4).alias("off"),
        F.element_at(f, p_at + 3 + i * 4).alias("p"), F.element_at(f, p_at + 4 + i * 4).alias("st")))
    pos = F.element_at(f, 3)
    sid = F.concat(pos, F.element_at(f, 1))
    cats = F.array(*[F.lit(c) for c in (categories or LEXICOGRAPHER_FILES)])
    parsed = lines.select(sid.alias("synset_id"), pos.alias("pos"),
                          F.try_element_at(cats, F.element_at(f, 2).cast("int") + 1).alias("category"),
                          F.transform(words, lambda w: F.regexp_replace(w, ADJECTIVE_MARKER, "")).alias("words"),
                          gloss.alias("gloss"), ptrs.alias("ptrs"))
    synsets = parsed.select("synset_id", "pos", "category", "words", "gloss")
    sym = F.create_map(*[x for k, v in POINTER_SYMBOLS.items() for x in (F.lit(k), F.lit(v))])
    rel = parsed.select("synset_id", F.explode("ptrs").alias("x")).select(
        F.col("synset_id").alias("src"), F.element_at(sym, F.col("x.sym")).alias("rel"),
        F.concat(F.col("x.p"), F.col("x.off")).alias("dst"),
        _hex(F.substring("x.st", 1, 2)).alias("src_word"), _hex(F.substring("x.st", 3, 2)).alias("dst_word"))
    return synsets, rel


def parse_index(lines: DataFrame, synset_pos: DataFrame) -> DataFrame:
    """Senses from index-file lines; ``synset_pos`` (offset, pos letter) gives satellite ids their ``s``."""
    f = F.split(F.trim("value"), " ")
    cnt = F.element_at(f, 3).cast("int")
    offs = F.slice(f, F.size(f) - cnt + 1, cnt)
    rows = lines.select(F.element_at(f, 1).alias("lemma"), F.element_at(f, 2).alias("pos"),
                        F.posexplode(offs).alias("i", "off"))
    j = rows.join(synset_pos, (rows["off"] == synset_pos["_off"]) & (rows["pos"] == synset_pos["_ipos"]), "left")
    return j.select("lemma", "pos", (F.col("i") + 1).cast("int").alias("sense_no"),
                    F.concat(F.coalesce(F.col("_spos"), F.col("pos")), F.col("off")).alias("synset_id"))


def parse_exceptions(lines: DataFrame, pos_col) -> DataFrame:
    f = F.split(F.trim("value"), " ")
    return lines.select(F.element_at(f, 1).alias("form"), pos_col.alias("pos"),
                        F.posexplode(F.slice(f, 2, F.size(f))).alias("i", "base")).select(
        "form", "pos", "base", (F.col("i") + 1).cast("int").alias("rank"))


def read_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Read ``index.*``, ``data.*`` and ``*.exc`` files of ``folder`` into a :class:`Lexicon`."""
    base = folder.rstrip("/")
    categories = read_lexnames(spark, base)
    syn_parts, rel_parts, sense_parts, exc_parts = [], [], [], []
    for p, name in POS_FILES.items():
        syn, rel = parse_data(_lines(spark, f"{base}/data.{name}"), categories)
        syn_parts.append(syn)
        rel_parts.append(rel)
    synsets = syn_parts[0].unionByName(syn_parts[1]).unionByName(syn_parts[2]).unionByName(syn_parts[3])
    relations = rel_parts[0].unionByName(rel_parts[1]).unionByName(rel_parts[2]).unionByName(rel_parts[3])
    spos = synsets.select(F.substring("synset_id", 2, 100).alias("_off"),
                          F.when(F.col("pos") == "s", "a").otherwise(F.col("pos")).alias("_ipos"),
                          F.col("pos").alias("_spos"))
    # Pointers name satellite adjectives by the letter of their file; the target knows its own letter.
    target = F.when(F.substring("dst", 1, 1) == "s", "a").otherwise(F.substring("dst", 1, 1))
    relations = (relations.withColumn("_at", F.substring("dst", 2, 100)).withColumn("_file", target)
                 .join(spos, (F.col("_at") == F.col("_off")) & (F.col("_file") == F.col("_ipos")), "left")
                 .select("src", "rel", F.when(F.col("_spos").isNull(), F.col("dst")).otherwise(
                     F.concat("_spos", "_at")).alias("dst"), "src_word", "dst_word"))
    for p, name in POS_FILES.items():
        sense_parts.append(parse_index(_lines(spark, f"{base}/index.{name}"), spos))
        if p != "r":
            exc_parts.append(parse_exceptions(_lines(spark, f"{base}/{name}.exc"), F.lit(p)))
    senses = sense_parts[0].unionByName(sense_parts[1]).unionByName(sense_parts[2]).unionByName(sense_parts[3])
    irregular = exc_parts[0].unionByName(exc_parts[1]).unionByName(exc_parts[2])
    return Lexicon(senses, synsets, relations, irregular)
