"""The feature job: documents in; counts, kept counts, scores, feature maps and vocabulary out.

Plan shape (one lazy plan per stage, each stage written before the next reads it):

1. records  - PDF records parsed once (Arrow UDF), kept as Parquet: the only Python step.
2. counts   - letter runs, stop list, character and length filters, tag lookup, block list,
              lemma and synonym lookups (all broadcast, no shuffle), then one partial+final
              aggregate on (document, term). Also written as ``term@doc<TAB>n`` lines.
3. kept     - document lengths by aggregate-and-join, the frequency cut. ``term@doc<TAB>n/N``.
4. scores   - document frequency by aggregate-and-join, TF and TF-IDF. ``term@doc<TAB>tfidf;tf``.
5. maps     - both maps of each document from the stored scores, written as two Parquet outputs.
6. vocabulary - distinct kept terms, one per line.

Every stage is written into its own attempt folder and is complete when Spark's ``_SUCCESS`` marker
is there. A resumed run reuses complete stages and starts at the first incomplete one; partial
attempts are ignored, never deleted.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.config import broadcast_if_small, is_complete, list_dir, spread
from termweights.operators import weights as W
from termweights.operators.lexicon import expand_synonyms, first_sense_synonyms, lemmatize
from termweights.operators.tagging import Tagger, coarse_pos, filter_pos, tag_records, tag_tokens
from termweights.operators.text import record_tokens, stopword_table, surface_filters, tokenize
from termweights.sources.pdf import extract_pdf_records, split_records
from termweights.sources.stage_text import format_stage_lines
from termweights.sources.tables import Lexicon

DOC = "doc_name"
#: Records of a document that one task may count alone.
WHOLE = 1000
#: Bytes of text whose terms one task counts, about so many.
TEXT_BYTES = 8 << 20
STAGES = ("records", "tagged", "rejects", "counts", "lengths", "kept", "frequencies", "scores", "tfidf", "tf", "vocabulary")


def pdf_terms(accepted: DataFrame, stopwords: DataFrame, word_tags: DataFrame, lexicon: Lexicon,
              synonyms: bool = True, min_len: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Term occurrences of accepted PDF texts: ``doc_name, [keep...], term``.

    Surface filters act on the token before tagging; lemmas are not filtered again; synonyms
    count as full occurrences and are not expanded again.
    """
    if stopwords is None:
        raise ValueError("a stop list is required")
    if lexicon is None or lexicon.senses is None:
        raise ValueError("a lexicon is required")
    toks = tokenize(accepted, DOC, "text", keep)
    toks = surface_filters(toks, stopword_table(stopwords), min_len)
    return token_terms(tag_tokens(toks, word_tags), lexicon, synonyms, min_len, keep)


def token_terms(tagged: DataFrame, lexicon: Lexicon, synonyms: bool = True, min_len: int = 4,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Term occurrences of tagged tokens (``doc_name, [keep...], position, token, tag``)."""
    tagged = coarse_pos(filter_pos(tagged))
    lem = lemmatize(tagged, lexicon.senses, lexicon.irregular).select(DOC, *keep, "position", "pos", "term")
    if synonyms:
        syn = first_sense_synonyms(lexicon.senses, lexicon.synsets, min_len=min_len)
        lem = expand_synonyms(lem, syn)
    return lem.select(DOC, *keep, "term")


def tagged_terms(items: DataFrame, lexicon: Lexicon, synonyms: bool = True, id_col: str = "doc_id") -> DataFrame:
    """Term occurrences of parsed pre-tagged items: block list, coarse tags, lemmas, synonyms.

    Returns ``id, position, syn_rank, term``.
    """
    tagged = coarse_pos(filter_pos(items))
    lem = lemmatize(tagged, lexicon.senses, lexicon.irregular).select(id_col, "position", "pos", "term")
    if synonyms:
        return expand_synonyms(lem, first_sense_synonyms(lexicon.senses, lexicon.synsets)).select(
            id_col, "position", "syn_rank", "term")
    return lem.select(id_col, "position", F.lit(0).alias("syn_rank"), "term")


def pdf_word_counts(pdf_files: DataFrame, stopwords: DataFrame, word_tags: DataFrame, lexicon: Lexicon,
                    synonyms: bool = True, extractor=None) -> DataFrame:
    """First job without stage output: ``doc_name, term, n`` over all accepted records."""
    accepted, _ = split_records(extract_pdf_records(pdf_files, extractor, (DOC,)))
    return W.term_counts(pdf_terms(accepted, stopwords, word_tags, lexicon, synonyms), DOC)


def counts_together(records: DataFrame, terms: Callable[[DataFrame], DataFrame], id_col: str = DOC) -> DataFrame:
    """``id, term, n``, with all rows of a document in one partition, in order.

    The records of a document are brought together before ``terms`` takes them apart, since they are much smaller
    than their terms; later stages then hold and shuffle each name once. Only documents of more than ``WHOLE`` records
    are spread over all tasks. The number of partitions follows the size of the texts, so that a task's memory does not grow with the corpus.
    """
    texts = [c for c, kind in records.dtypes if c != id_col and kind in ("string", "array<string>")]
    size = records.agg(F.sum(F.octet_length(F.concat_ws(" ", *texts)))).first()[0] or 0
    parts = max(records.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_BYTES))
    many = broadcast_if_small(records.groupBy(id_col).agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > WHOLE).select(id_col))
    counts = W.term_counts(terms(records.join(many, id_col, "left_anti").repartition(parts, F.col(id_col))), id_col)
    if not many.isEmpty():
        counts = counts.unionByName(W.term_counts(terms(records.join(many, id_col, "left_semi")), id_col))
    return counts.sortWithinPartitions(id_col, "term")


class FeatureRun:
    """A feature job over PDF records, writing every stage below ``out_dir``.

    Stages pass typed Parquet rows on, so every document name survives. The text layouts of counts,
    kept counts and scores are written beside them, compressed with gzip (``counts_text`` ...), and rows that a line cannot
    hold go to ``counts_refused`` ... .

    ``mode``: ``errorifexists`` refuses a folder that already holds a complete stage, ``overwrite``
    computes every stage again, ``resume`` goes on with the newest run, whatever older runs have
    completed. A resumed run with other parameters than the newest one starts anew.
    """

    def __init__(self, spark: SparkSession, out_dir: str, mode: str = "errorifexists"):
        if mode not in ("errorifexists", "overwrite", "resume"):
            raise ValueError("mode must be errorifexists, overwrite or resume")
        self.spark, self.out, self.mode = spark, out_dir.rstrip("/"), mode
        names = [n for s in STAGES for n in list_dir(spark, f"{self.out}/{s}")]
        if mode == "errorifexists" and any(self._complete(s, "") for s in STAGES):
            raise FileExistsError(f"{self.out} already holds output; use mode='overwrite' or 'resume'")
        # Attempts are named run-parameters-time; all stages of one run share the first two parts.
        newest = max((n.rsplit("-", 1)[0] for n in names), default="")
        self.run_name = newest if mode == "resume" else ""

    def _complete(self, stage: str, run_name: str) -> str | None:
        base = f"{self.out}/{stage}"
        for name in sorted(list_dir(self.spark, base), reverse=True):
            if name.startswith(run_name) and is_complete(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def complete_path(self, stage: str) -> str | None:
        """Folder of the newest complete attempt of ``stage`` in this run."""
        return self._complete(stage, self.run_name) if self.run_name else None

    def new_path(self, stage: str) -> str:
        return f"{self.out}/{stage}/{self.run_name}-{time.time_ns():020d}"

    def _start(self, parameters: tuple) -> None:
        digest = hashlib.sha256(repr(parameters).encode()).hexdigest()[:8]
        if not self.run_name.endswith(f"-{digest}"):
            self.run_name = f"{time.time_ns():020d}-{digest}"

    def _stage(self, stage: str, rows: Callable[[], DataFrame], layout: bool = False) -> DataFrame:
        """The stored rows of a stage, written first unless this run already has them."""
        if not self.complete_path(stage):
            rows().write.parquet(self.new_path(stage), compression="zstd")
        stored = self.spark.read.parquet(self.complete_path(stage))
        if layout and not self.complete_path(f"{stage}_text"):
            lines, refused = format_stage_lines(stored, stage)
            refused.write.parquet(self.new_path(f"{stage}_refused"))
            lines.write.text(self.new_path(f"{stage}_text"), compression="gzip")
        return stored

    def run(self, pdf_files: DataFrame, stopwords: DataFrame, word_tags: DataFrame, lexicon: Lexicon,
            n_docs=None, cut_percent: float = 0.04, synonyms: bool = True, extractor=None,
            stop_after: str | None = None, tagger: Tagger | None = None) -> DataFrame:
        """Run (or finish) the job and return the scores:
        ``doc_name, term, n, doc_len, df, tf, idf, tfidf``.

        ``tagger`` replaces the lookup in ``word_tags``; it sees the filtered tokens of one record at a
        time, and a record that it cannot tag is rejected.
        """
        W.check_n_docs(n_docs)
        if stopwords is None or lexicon is None:
            raise ValueError("a stop list and a lexicon are required")
        self._start((None if n_docs is None else str(n_docs), float(cut_percent), synonyms,
                     *(getattr(f, "__qualname__", None) for f in (extractor, tagger) if f)))

        records = self._stage("records", lambda: extract_pdf_records(pdf_files, extractor, (DOC, "length", "modified_at")))
        accepted, rejected = split_records(records)
        if tagger:
            tokens = record_tokens(accepted, stopword_table(stopwords)).drop("text")
            accepted, untagged = split_records(self._stage("tagged", lambda: tag_records(tokens, tagger)))
            rejected = rejected.unionByName(untagged, allowMissingColumns=True)
        self._stage("rejects", lambda: rejected.select(
            *[c for c in (DOC, "length", "modified_at", "reason") if c in rejected.columns]))
        if stop_after == "records":
            return None

        def terms(accepted: DataFrame) -> DataFrame:
            if not tagger:
                return pdf_terms(accepted, stopwords, word_tags, lexicon, synonyms)
            pairs = F.posexplode(F.arrays_zip(F.col("tokens").alias("token"), F.col("tags").alias("tag"))).alias("position", "item")
            return token_terms(accepted.select(DOC, pairs).select(DOC, "position", "item.*"), lexicon, synonyms)

        counts = self._stage("counts", lambda: counts_together(accepted, terms), layout=True)
        if stop_after == "counts":
            return None

        # Totals are stored before they are joined, so that Spark can split a very large document or term.
        lengths = self._stage("lengths", lambda: W.length_table(counts, DOC))
        kept = self._stage("kept", lambda: W.frequency_cut(W.document_lengths(counts, DOC, lengths), cut_percent), layout=True)
        if stop_after == "kept":
            return None

        size = W.corpus_size(records, DOC) if n_docs is None else n_docs
        frequencies = self._stage("frequencies", lambda: W.document_frequency(kept, DOC))
        scores = self._stage("scores", lambda: W.tfidf(kept, size, DOC, frequencies), layout=True)
        if stop_after == "scores":
            return None

        for name in ("tfidf", "tf"):
            self._stage(name, lambda: W.feature_map(scores, name, DOC).withColumnRenamed(f"{name}_map", "features"))
        if stop_after == "maps":
            return None

        if not self.complete_path("vocabulary"):
            W.vocabulary(kept).write.text(self.new_path("vocabulary"))
        return scores

    def output(self, stage: str) -> DataFrame:
        """Read the complete output of a stage (``records``, ``rejects``, ``counts``, ``tfidf`` ...)."""
        path = self.complete_path(stage)
        if path is None:
            raise FileNotFoundError(f"stage {stage} is not complete in {self.out}")
        if stage == "vocabulary":
            return self.spark.read.text(path).withColumnRenamed("value", "term")
        return self.spark.read.text(path) if stage.endswith("_text") else self.spark.read.parquet(path)


def featurize_pdf_corpus(spark: SparkSession, pdf_files: DataFrame, stopwords: DataFrame, word_tags: DataFrame,
                         lexicon: Lexicon, out_dir: str, n_docs=None, cut_percent: float = 0.04,
                         synonyms: bool = True, mode: str = "errorifexists", extractor=None) -> tuple[DataFrame, FeatureRun]:
    """Run the whole PDF feature job into ``out_dir``; returns ``(scores, run)``."""
    run = FeatureRun(spark, out_dir, mode)
    scores = run.run(pdf_files, stopwords, word_tags, lexicon, n_docs, cut_percent, synonyms, extractor)
    return scores, run


def text_table_terms(docs: DataFrame, min_len: int = 4, id_col: str = "doc_id", text_col: str = "text",
                     stopwords: DataFrame | None = None) -> DataFrame:
    """Term occurrences of a plain text table: lower-cased letter-run tokens that pass the surface filters."""
    return _text_terms(spread(docs.select(id_col, text_col)), min_len, id_col, text_col, stopwords)


def _text_terms(docs: DataFrame, min_len: int, id_col: str, text_col: str, stopwords: DataFrame | None) -> DataFrame:
    toks = surface_filters(tokenize(docs, id_col, text_col), stopword_table(stopwords) if stopwords is not None else None, min_len)
    return toks.select(id_col, F.lower("token").alias("term"))


def featurize_text_table(docs: DataFrame, min_len: int = 4, id_col: str = "doc_id", text_col: str = "text",
                         stopwords: DataFrame | None = None, cut_percent: float = 0.0) -> DataFrame:
    """Score a plain text table without tagging or lexicon: ``id, term, n, doc_len, df, tf, idf, tfidf``.

    Terms are lower-cased letter-run tokens in the 32..122 range of at least ``min_len`` characters;
    ``n_docs`` is the number of rows of ``docs``, empty and null texts included.
    """
    counts = counts_together(docs.select(id_col, text_col), lambda some: _text_terms(some, min_len, id_col, text_col, stopwords), id_col)
    return W.score_corpus(counts, id_col, cut_percent, None, docs)


def featurize_tagged(items: DataFrame, lexicon: Lexicon, corpus: DataFrame, id_col: str = "doc_id",
                     cut_percent: float = 0.04, synonyms: bool = True) -> DataFrame:
    """Score pre-tagged text; ``n_docs`` is the number of distinct ids of ``corpus``."""
    terms = tagged_terms(items, lexicon, synonyms, id_col)
    return W.score_corpus(W.term_counts(terms, id_col), id_col, cut_percent, None, corpus)


__all__ = ["FeatureRun", "featurize_pdf_corpus", "featurize_text_table", "featurize_tagged", "pdf_terms",
           "pdf_word_counts", "tagged_terms", "text_table_terms", "token_terms"]
