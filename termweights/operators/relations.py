"""Lexicon enrichment of corpus terms: matching, senses, relations, closures, compounds.

Corpus terms (any number) are matched against the lexicon with size-checked broadcast joins, so a
large vocabulary is never shuffled for a lookup. Graph walks (ancestors, parts, wholes) run over the
lexicon graph, whose size is fixed, by min-plus path doubling: each round joins the table of least
hop counts with itself, so cycles end the walk, every reached node is kept once at its least depth,
and twenty hops take five rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small
from termweights.functions.tags import POLYSEMY_BANDS, POLYSEMY_TOP_BAND
from termweights.functions.text import strip_marker

HYPERNYM_RELS = ["hypernym", "instance_hypernym"]
PART_KINDS = ["part", "member", "substance"]
DOMAIN_RELS = ["domain_topic", "domain_member_topic"]


def lemma_poses(senses: DataFrame) -> DataFrame:
    """``lemma, poses``: sorted distinct parts of speech of every lemma."""
    return senses.groupBy("lemma").agg(F.array_sort(F.collect_set("pos")).alias("poses"))


def spellings(term: Column) -> list[Column]:
    """The five lower-case spellings tried in order."""
    w = F.lower(term)
    return [w, F.translate(w, "_", "-"), F.translate(w, "-", "_"), F.regexp_replace(w, "[-_]", ""),
            F.replace(w, F.lit("."), F.lit(""))]


def match_lexicon(terms: DataFrame, senses: DataFrame, term_col: str = "term") -> DataFrame:
    """Add ``lemma`` (first spelling that is a lexicon lemma, else null), ``known`` and ``poses``."""
    idx = broadcast_if_small(lemma_poses(senses))
    out = terms
    for i, sp in enumerate(spellings(F.col(term_col))):
        side = idx.select(F.col("lemma").alias(f"_l{i}"), F.col("poses").alias(f"_p{i}"))
        out = out.join(side, sp == side[f"_l{i}"], "left")
    lemma = F.coalesce(*[F.col(f"_l{i}") for i in range(5)])
    poses = F.coalesce(*[F.col(f"_p{i}") for i in range(5)], F.array().cast("array<string>"))
    drop = [f"_l{i}" for i in range(5)] + [f"_p{i}" for i in range(5)]
    return out.select(*terms.columns, lemma.alias("lemma"), lemma.isNotNull().alias("known"), poses.alias("poses")).drop(*[c for c in drop if c in terms.columns])


def attach_senses(matched: DataFrame, senses: DataFrame, synsets: DataFrame) -> DataFrame:
    """Every sense of each known term: ``term, lemma, pos, sense_no, synset_id, category, words, gloss,
    synset_pos, word_no`` (``word_no``: the lemma's 1-based position among the members, 0 if absent)."""
    s = broadcast_if_small(senses.select("lemma", "pos", "sense_no", "synset_id"))
    syn = broadcast_if_small(synsets.select("synset_id", F.col("pos").alias("synset_pos"), "category", "words", "gloss"))
    known = matched.where("known").select("term", "lemma")
    out = known.join(s, "lemma").join(syn, "synset_id", "left")
    word_no = F.coalesce(F.array_position(F.transform("words", strip_marker), F.col("lemma")).cast("int"), F.lit(0))
    return out.select("term", "lemma", "pos", "sense_no", "synset_id", "category", "words", "gloss", "synset_pos",
                      word_no.alias("word_no"))


def _existing(synsets: DataFrame) -> DataFrame:
    return broadcast_if_small(synsets.select(F.col("synset_id").alias("_exists")).distinct())


def _edges(relations: DataFrame, synsets: DataFrame, rels: list[str]) -> DataFrame:
    """Distinct pointers of the given relations whose target exists."""
    e = relations.where(F.col("rel").isin(rels)).select("src", "rel", "dst", "src_word", "dst_word").distinct()
    ex = _existing(synsets)
    return e.join(ex, e["dst"] == ex["_exists"], "left_semi")


def one_hop(senses: DataFrame, relations: DataFrame, synsets: DataFrame, rels: list[str] | None = None,
            any_word_rels: list[str] = DOMAIN_RELS) -> DataFrame:
    """Pointers that apply to each sense: ``term, lemma, synset_id, rel, target, dst_word``.

    A pointer applies when it covers the whole synset (word 0) or starts at the lemma's own word;
    relations in ``any_word_rels`` ignore the word number.
    """
    all_rels = rels
    e = relations if all_rels is None else relations.where(F.col("rel").isin(all_rels))
    e = e.select("src", "rel", "dst", "src_word", "dst_word").distinct()
    ex = _existing(synsets)
    e = broadcast_if_small(e.join(ex, e["dst"] == ex["_exists"], "left_semi"))
    j = senses.select("term", "lemma", "synset_id", "word_no").join(e, F.col("synset_id") == e["src"])
    applies = (F.col("src_word") == 0) | (F.col("src_word") == F.col("word_no")) | F.col("rel").isin(any_word_rels)
    return j.where(applies).select("term", "lemma", "synset_id", "rel", F.col("dst").alias("target"), "dst_word")


def expand_relation(senses: DataFrame, relations: DataFrame, synsets: DataFrame, rels: list[str] = HYPERNYM_RELS) -> DataFrame:
    """``term, synset_id, rel, target``: distinct synsets one hop away along ``rels``."""
    return one_hop(senses, relations, synsets, rels, []).select("term", "synset_id", "rel", "target").distinct()


def related_terms_one_hop(senses: DataFrame, relations: DataFrame, synsets: DataFrame) -> DataFrame:
    """``term, synset_id, rel, target, target_word`` for every relation type."""
    hop = one_hop(senses, relations, synsets, None)
    tw = broadcast_if_small(synsets.select(F.col("synset_id").alias("_t"), F.transform("words", strip_marker).alias("_tw")))
    j = hop.join(tw, hop["target"] == tw["_t"], "left")
    target_word = F.when(F.col("dst_word") == 0, F.lit(None).cast("string")).otherwise(F.try_element_at("_tw", F.col("dst_word")))
    return j.select("term", "synset_id", "rel", "target", target_word.alias("target_word")).distinct()


def hop_distances(edges: DataFrame, max_depth: int | None = 20, match: tuple[str, ...] = ()) -> DataFrame:
    """``match..., src, dst, depth``: least number of hops (1..max_depth) between every pair of
    lexicon nodes joined by a path, by min-plus path doubling.

    Round r composes the table with itself, so after r rounds every path of up to 2**r hops is
    covered with its least length: 20 hops take five rounds instead of twenty. ``max_depth=None``
    doubles until the table stops changing. The graph is the fixed lexicon, so the table is bounded
    by the lexicon's size times its depth; each round is checkpointed to the shared folder.
    """
    m = list(match)
    d = edges.select(*m, "src", "dst").distinct().withColumn("depth", F.lit(1)).checkpoint()
    span = 1
    while max_depth is None or span < max_depth:
        a, b = d.alias("a"), d.alias("b")
        cond = [F.col("a.dst") == F.col("b.src")] + [F.col(f"a.{c}") == F.col(f"b.{c}") for c in m]
        comp = a.join(b, cond).select(*[F.col(f"a.{c}").alias(c) for c in m], F.col("a.src").alias("src"),
                                      F.col("b.dst").alias("dst"), (F.col("a.depth") + F.col("b.depth")).alias("depth"))
        if max_depth is not None:
            comp = comp.where(F.col("depth") <= max_depth)
        new = d.unionByName(comp).groupBy(*m, "src", "dst").agg(F.min("depth").alias("depth")).checkpoint()
        span *= 2
        changed = max_depth is not None or new.join(d, [*m, "src", "dst", "depth"], "left_anti").limit(1).count() > 0
        d = new
        if not changed:
            break
    return d


def walk(starts: DataFrame, edges: DataFrame, max_depth: int | None = 20, keys: tuple[str, ...] = ("start",),
         match: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., node, depth`` for every node reachable in 1..max_depth hops from a start node.

    ``starts`` has ``keys`` and ``node``; ``edges`` has ``src``, ``dst`` and the ``match`` columns,
    which must equal the same columns of ``starts`` (for example the kind of part). Each node appears
    once per key at its least depth; a start node on a cycle can reach itself. ``max_depth=None``
    follows paths of any length.
    """
    key_cols = list(keys)
    dist = hop_distances(edges, max_depth, match).select(
        *[F.col(c).alias(f"_m_{c}") for c in match], F.col("src").alias("_src"), F.col("dst").alias("node"),
        F.col("depth").alias("_depth"))
    s = starts.select(*key_cols, *[c for c in match if c not in key_cols], F.col("node").alias("_from")).distinct()
    cond = [F.col("_from") == F.col("_src")] + [F.col(c) == F.col(f"_m_{c}") for c in match]
    j = s.join(dist, cond).select(*key_cols, "node", "_depth")
    return j.groupBy(*key_cols, "node").agg(F.min("_depth").cast("int").alias("depth"))


def relation_closure(senses: DataFrame, relations: DataFrame, synsets: DataFrame, max_depth: int = 20) -> DataFrame:
    """``term, ancestor, depth``: hypernym ancestors (instance links included) at their least depth.

    The first hop may also start at the term's own word; later hops follow whole-synset pointers.
    The walk runs once per distinct first-hop synset and is joined back to the terms.
    """
    first = expand_relation(senses, relations, synsets, HYPERNYM_RELS).select("term", F.col("target").alias("node"))
    edges = _edges(relations, synsets, HYPERNYM_RELS).where(F.col("src_word") == 0)
    starts = first.select(F.col("node").alias("start"), "node").distinct()
    deeper = walk(starts, edges, max_depth - 1)
    via = first.join(deeper.withColumnRenamed("node", "ancestor"), first["node"] == deeper["start"]).select(
        "term", "ancestor", (F.col("depth") + 1).alias("depth"))
    allrows = first.select("term", F.col("node").alias("ancestor"), F.lit(1).alias("depth")).unionByName(via)
    return allrows.groupBy("term", "ancestor").agg(F.min("depth").cast("int").alias("depth"))


def coordinate_terms(senses: DataFrame, relations: DataFrame, synsets: DataFrame) -> DataFrame:
    """``term, synset_id, parent, coordinate``: every child of each direct hypernym of a sense."""
    parents = expand_relation(senses, relations, synsets, ["hypernym"]).select("term", "synset_id", F.col("target").alias("parent"))
    kids = _edges(relations, synsets, ["hypernym"]).where(F.col("src_word") == 0)
    ex = _existing(synsets)
    kids = broadcast_if_small(kids.join(ex, kids["src"] == ex["_exists"], "left_semi").select(
        F.col("dst").alias("_p"), F.col("src").alias("coordinate")).distinct())
    return parents.join(kids, parents["parent"] == kids["_p"]).select("term", "synset_id", "parent", "coordinate").distinct()


def _noun_starts(senses: DataFrame) -> DataFrame:
    return senses.where(F.col("synset_pos") == "n").select("term", F.col("synset_id").alias("node")).distinct()


def inherited_parts(senses: DataFrame, relations: DataFrame, synsets: DataFrame, max_depth: int = 20) -> DataFrame:
    """``term, kind, part``: transitive parts of each noun sense and of its hypernym ancestors
    (instance links excluded), each kind of part followed on its own."""
    nouns = _noun_starts(senses)
    hyper = _edges(relations, synsets, ["hypernym"])
    syn_starts = nouns.select(F.col("node").alias("start"), "node").distinct()
    anc = walk(syn_starts, hyper, None).select("start", "node")
    own = syn_starts.select("start", "node")
    bases = own.unionByName(anc).distinct()
    kinds = F.explode(F.array(*[F.lit(k) for k in PART_KINDS])).alias("kind")
    mer = _edges(relations, synsets, [f"{k}_meronym" for k in PART_KINDS]).select(
        "src", "dst", F.regexp_replace("rel", "_meronym$", "").alias("kind"))
    base_nodes = bases.select("node").distinct().select(F.col("node").alias("start"), "node", kinds)
    parts = walk(base_nodes, mer, max_depth, keys=("start", "kind"), match=("kind",))
    nb = nouns.select("term", F.col("node").alias("_n"))
    bs = bases.select(F.col("start").alias("_bs"), F.col("node").alias("_base"))
    term_bases = nb.join(bs, F.col("_n") == F.col("_bs")).select("term", "_base")
    ps = parts.select(F.col("start").alias("_ps"), "kind", F.col("node").alias("part"))
    return term_bases.join(ps, F.col("_base") == F.col("_ps")).select("term", "kind", "part").distinct()


def transitive_wholes(senses: DataFrame, relations: DataFrame, synsets: DataFrame, max_depth: int = 20) -> DataFrame:
    """``term, kind, whole, depth``: wholes of each noun sense per kind, transitively, least depth."""
    nouns = _noun_starts(senses)
    hol = _edges(relations, synsets, [f"{k}_holonym" for k in PART_KINDS]).select(
        "src", "dst", F.regexp_replace("rel", "_holonym$", "").alias("kind"))
    kinds = F.explode(F.array(*[F.lit(k) for k in PART_KINDS])).alias("kind")
    starts = nouns.select(F.col("node").alias("start"), "node").distinct().select("start", "node", kinds)
    w = walk(starts, hol, max_depth, keys=("start", "kind"), match=("kind",))
    return nouns.join(w, nouns["node"] == w["start"]).groupBy("term", "kind", w["node"].alias("whole")).agg(
        F.min("depth").cast("int").alias("depth"))


def antonym_lookup(senses: DataFrame, relations: DataFrame, synsets: DataFrame) -> DataFrame:
    """``term, synset_id, antonym, via``: direct antonyms of head adjectives, and antonyms of the
    cluster heads (reached by ``similar``) for satellite adjectives."""
    adj = senses.where(F.col("pos") == "a")
    ant = broadcast_if_small(_edges(relations, synsets, ["antonym"]))
    sim = broadcast_if_small(_edges(relations, synsets, ["similar"]))
    heads = adj.where(F.col("synset_pos") == "a")
    direct = heads.join(ant, heads["synset_id"] == ant["src"]).where(
        (F.col("src_word") == 0) | (F.col("src_word") == F.col("word_no"))).select(
        "term", "synset_id", F.col("dst").alias("antonym"), F.lit("direct").alias("via"))
    sats = adj.where(F.col("synset_pos") == "s")
    via_head = (sats.join(sim.select(F.col("src").alias("_s"), F.col("dst").alias("_h")), sats["synset_id"] == F.col("_s"))
                .join(ant.select(F.col("src").alias("_a"), F.col("dst").alias("antonym")), F.col("_h") == F.col("_a"))
                .select("term", "synset_id", "antonym", F.lit("head").alias("via")))
    return direct.unionByName(via_head).distinct()


def polysemy_bands(matched: DataFrame, senses: DataFrame) -> DataFrame:
    """``term, pos, senses, band`` for pos n, v, a, r (0 senses for unknown terms)."""
    counts = broadcast_if_small(senses.groupBy("lemma", "pos").agg(F.count(F.lit(1)).alias("senses")))
    rows = matched.select("term", "lemma", F.explode(F.array(*[F.lit(p) for p in "nvar"])).alias("pos"))
    j = rows.join(counts.withColumnRenamed("lemma", "_l").withColumnRenamed("pos", "_p"),
                  (F.col("lemma") == F.col("_l")) & (F.col("pos") == F.col("_p")), "left")
    n = F.coalesce(F.col("senses"), F.lit(0)).cast("long")
    band = None
    for upper, label in POLYSEMY_BANDS:
        band = F.when(n <= upper, label) if band is None else band.when(n <= upper, label)
    return j.select("term", "pos", n.alias("senses"), band.otherwise(POLYSEMY_TOP_BAND).alias("band"))


def lemma_pieces(senses: DataFrame) -> DataFrame:
    """``lemma, piece``: every prefix, every suffix and every span between two separators (``-``/``_``)."""
    lemmas = senses.select("lemma").distinct()
    n = F.length("lemma")
    prefixes = F.transform(F.sequence(F.lit(1), n), lambda k: F.substring(F.col("lemma"), F.lit(1), k))
    suffixes = F.transform(F.sequence(F.lit(1), n), lambda k: F.substring(F.col("lemma"), k, n))
    seps = F.filter(F.sequence(F.lit(1), n), lambda i: F.substring(F.col("lemma"), i, F.lit(1)).isin("-", "_"))
    inner = F.flatten(F.transform(seps, lambda i: F.transform(
        F.filter(seps, lambda j: j > i + 1), lambda j: F.substring(F.col("lemma"), i + 1, j - i - 1))))
    pieces = F.array_distinct(F.concat(prefixes, suffixes, inner))
    return lemmas.where(n > 0).select("lemma", F.explode(pieces).alias("piece"))


def find_compounds(terms: DataFrame, senses: DataFrame) -> DataFrame:
    """``term, lemma``: lemmas that start or end with the lower-cased term, or hold it between
    separators. The lexicon side is exploded into its pieces once, then equi-joined to the terms."""
    t = terms.select(F.lower("term").alias("term")).distinct()
    pieces = lemma_pieces(senses)
    return t.join(pieces, t["term"] == pieces["piece"]).select("term", "lemma").distinct()


def synonym_components(senses: DataFrame) -> DataFrame:
    """``lemma, component, size``: connected sets of lemmas linked by a shared synset.

    Each synset links its lemmas to its smallest lemma (a star, never all pairs); labels then
    spread as the minimum over neighbours, with pointer jumping, until no label changes.
    """
    ls = senses.select("lemma", "synset_id").distinct()
    star = ls.groupBy("synset_id").agg(F.min("lemma").alias("hub"))
    edges = ls.join(star, "synset_id").where(F.col("lemma") != F.col("hub")).select(
        F.col("lemma").alias("a"), F.col("hub").alias("b")).distinct()
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = ls.select("lemma").distinct().withColumn("label", F.col("lemma")).checkpoint()
    while True:
        nb = both.join(labels, both["b"] == labels["lemma"]).groupBy(both["a"].alias("lemma")).agg(F.min("label").alias("nl"))
        step = labels.join(nb, "lemma", "left").select("lemma", F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = step.alias("x").join(step.alias("y"), F.col("x.label") == F.col("y.lemma"), "left").select(
            F.col("x.lemma").alias("lemma"), F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label"))
        hop = hop.checkpoint()
        changed = hop.join(labels.withColumnRenamed("label", "old"), "lemma").where(F.col("label") != F.col("old")).limit(1).count()
        labels = hop
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("lemma", F.col("label").alias("component"), "size")


def concept_terms(senses: DataFrame, closure: DataFrame) -> DataFrame:
    """``term, concept``: the synsets of a term's senses and all their ancestors, distinct."""
    own = senses.select("term", F.col("synset_id").alias("concept"))
    return own.unionByName(closure.select("term", F.col("ancestor").alias("concept"))).distinct()


def first_sense_category(senses: DataFrame, synsets: DataFrame) -> DataFrame:
    """``lemma, category``: category of sense 1 of the lemma, taking pos n, then v, a, r."""
    prio = F.when(F.col("pos") == "n", 0).when(F.col("pos") == "v", 1).when(F.col("pos") == "a", 2).when(F.col("pos") == "r", 3)
    first = senses.where((F.col("sense_no") == 1) & prio.isNotNull()).select("lemma", prio.alias("prio"), "synset_id")
    j = first.join(synsets.select("synset_id", "category"), "synset_id")
    return j.groupBy("lemma").agg(F.min_by("category", "prio").alias("category"))
