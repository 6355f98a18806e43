"""Ready-made runs over a corpus folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns a
DataFrame; runs that write outputs put them in a fresh folder below the session's shared folder
(``spark.checkpoint.dir``). Parameters keep the job's defaults and can be changed through the
underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.config import new_run_dir
from termweights.functions.text import letter_runs, month_of, utc_date
from termweights.operators import text as TX
from termweights.operators import weights as W
from termweights.operators.associations import associated_terms as terms_tied_to
from termweights.operators.bursts import term_bursts as bursts_of
from termweights.operators.concepts import score_concepts, senses_in_context, similar_terms
from termweights.operators.latent import latent_vectors
from termweights.operators.lexicon import first_sense_synonyms as _first_sense, lemmatize as _lemmatize
from termweights.operators.tagging import coarse_pos as _coarse, filter_pos as _filter_pos
from termweights.operators.tagging import Tagger, rejected_tagged as _rejected_tagged, verbs_after_nouns
from termweights.operators.tagging import parse_tagged as _parse_tagged, tag_accuracy, tag_model, tag_pos as _tag_pos
from termweights.operators.phrases import phrase_counts
from termweights.operators.search import search, write_search_index
from termweights.plans import pipeline as P
from termweights.plans import stage_jobs as SJ
from termweights.sources.pdf import extract_pdf_records, extract_pdf_text, quarantine_rejected, read_pdf_folder, split_records
from termweights.sources.stage_text import parse_stage_lines, write_stage_text as write_stage_lines
from termweights.sources.tables import Lexicon, read_table
from termweights.plans import reports as RP
from termweights.operators import relations as RL
from termweights.operators import classify as CL
from termweights.operators import similarity as SM
from termweights.operators import sketches as SK
from termweights.operators import vectors as VE
from termweights.plans import stores as ST
from termweights.sources import outputs as OUT
from termweights.streaming import streams as SS

DOC = "doc_name"


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _lines(spark, folder, name="count_lines"):
    return _t(spark, folder, name).select("line")


# ---- plain text table -------------------------------------------------------------------------

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Letter-run tokens of ``documents``."""
    return TX.tokenize(_t(spark, folder, "documents"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of ``documents`` not on the stop list (case ignored)."""
    return TX.remove_stopwords(TX.tokenize(_t(spark, folder, "documents")), TX.stopword_table(_t(spark, folder, "stop_words")))


def filter_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of ``documents`` whose characters all lie in codes 32..122."""
    return TX.filter_ascii(TX.tokenize(_t(spark, folder, "documents")))


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Range-filtered tokens of ``documents`` of at least four characters."""
    return TX.filter_min_length(TX.filter_ascii(TX.tokenize(_t(spark, folder, "documents"))))


def assemble_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's filtered tokens joined in order by single spaces."""
    toks = TX.filter_min_length(TX.filter_ascii(TX.tokenize(_t(spark, folder, "documents"))))
    return TX.assemble_text(toks)


def split_terms(spark: SparkSession, folder: str) -> DataFrame:
    """White-space separated terms of ``documents``."""
    return TX.split_terms(_t(spark, folder, "documents"))


def read_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The stop list as distinct lower-cased entries."""
    return TX.stopword_table(_t(spark, folder, "stop_words"))


def featurize_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """TF and TF-IDF of lower-cased filtered tokens of ``documents``, no cut."""
    return P.featurize_text_table(_t(spark, folder, "documents")).select("doc_id", "term", "tf", "tfidf")


# ---- stage folders (count_lines, score_lines) ---------------------------------------------------

def read_stage_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of a counts stage folder as typed rows."""
    return parse_stage_lines(_lines(spark, folder), "counts")[0]


def read_stage_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of a scores stage folder as typed rows."""
    return parse_stage_lines(_lines(spark, folder, "score_lines"), "scores")[0]


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counts with their document's total."""
    return SJ.document_lengths_job(_lines(spark, folder))


def _save_job(lines: DataFrame, layout: str, label: str, rows: DataFrame | None = None, rows_layout: str = "") -> tuple[DataFrame | None, str]:
    """Save a job's rows, their text layout, and the input lines that were rejected, in a new folder.

    Returns the saved rows and the folder, which holds ``rows``, ``text``, ``refused`` and ``rejected``.
    """
    out = new_run_dir(lines.sparkSession, label)
    parse_stage_lines(lines, layout)[1].write.text(f"{out}/rejected")
    if rows is None:
        return None, out
    rows.write.parquet(f"{out}/rows")
    saved = lines.sparkSession.read.parquet(f"{out}/rows")
    write_stage_lines(saved, f"{out}/text", rows_layout).write.parquet(f"{out}/refused")
    return saved, out


def document_cut_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept counts after the 0.04 percent cut, saved as rows and lines beside the rejected lines."""
    lines = _lines(spark, folder)
    return _save_job(lines, "counts", "document-cut", SJ.document_cut_job(lines), "kept")[0]


def frequency_cut_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Kept counts after a one percent cut."""
    return SJ.document_cut_job(_lines(spark, folder), 1.0)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per term after the cut."""
    return W.document_frequency(SJ.document_cut_job(_lines(spark, folder)), DOC)


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """IDF per term for a caller-given corpus size of 100."""
    return W.inverse_document_frequency(W.document_frequency(SJ.document_cut_job(_lines(spark, folder)), DOC), 100)


def corpus_tfidf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the kept counts of ``count_lines``, saved as rows and lines."""
    lines = _lines(spark, folder)
    rows = SJ.corpus_tfidf_job(lines).select(DOC, "term", "df", "tf", "tfidf")
    return _save_job(lines, "counts", "corpus-tfidf", rows, "scores")[0]


def document_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse TF-IDF and TF vectors of the documents of ``count_lines`` over a numbered vocabulary, which is saved."""
    out = new_run_dir(spark, "document-term-matrix")
    scores = SJ.corpus_tfidf_job(_lines(spark, folder)).select(DOC, "term", "tfidf", "tf")
    scores.write.parquet(f"{out}/scores")
    scores = spark.read.schema(scores.schema).parquet(f"{out}/scores")
    return VE.document_vectors(scores, VE.write_numbered_vocabulary(scores, out), DOC)


def tfidf_with_given_corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with a stated corpus size of 100."""
    return SJ.corpus_tfidf_job(_lines(spark, folder), n_docs=100).select(DOC, "term", "tf", "tfidf")


def feature_maps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both feature maps per document of ``score_lines``, saved as two outputs."""
    lines = _lines(spark, folder, "score_lines")
    _, out = _save_job(lines, "scores", "feature-maps")
    maps = SJ.feature_maps_job(lines)
    for name in ("tfidf", "tf"):
        maps.select(DOC, F.col(f"{name}_map").alias("features")).write.parquet(f"{out}/{name}")
    tfidf, tf = (spark.read.parquet(f"{out}/{name}").withColumnRenamed("features", f"{name}_map") for name in ("tfidf", "tf"))
    return tfidf.join(tf, DOC)


def vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kept terms of ``count_lines``, saved one per line."""
    out = new_run_dir(spark, "vocabulary")
    SJ.vocabulary_job(_lines(spark, folder)).write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "term")


# ---- pre-tagged text ----------------------------------------------------------------------------

def _items(spark, folder):
    return _parse_tagged(_t(spark, folder, "tagged_texts"))


def parse_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``tagged_texts``; documents with a malformed item give none and are listed beside them."""
    rejected_tagged_documents(spark, folder).write.parquet(new_run_dir(spark, "rejected-tagged"))
    return _items(spark, folder)


def rejected_tagged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged documents with a malformed item, as they are, and the items at fault."""
    return _rejected_tagged(_t(spark, folder, "tagged_texts"))


def filter_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose tag is not blocked."""
    return _filter_pos(_items(spark, folder))


def coarse_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Kept items with their lexicon part of speech."""
    return _coarse(_filter_pos(_items(spark, folder)))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Lemma of each distinct (token, pos) of the kept items."""
    lex = Lexicon.from_folder(spark, folder)
    pairs = _coarse(_filter_pos(_items(spark, folder))).select("token", "pos").distinct()
    return _lemmatize(pairs, lex.senses, lex.irregular).select("token", "pos", "term")


def first_sense_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Synonym list of every (lemma, pos) of the lexicon."""
    lex = Lexicon.from_folder(spark, folder)
    return _first_sense(lex.senses, lex.synsets)


def expand_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of the tagged corpus followed by their synonyms."""
    lex = Lexicon.from_folder(spark, folder)
    return P.tagged_terms(_items(spark, folder), lex).select("doc_id", "position", "syn_rank", "term")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of lemmas and synonyms per document of the tagged corpus."""
    lex = Lexicon.from_folder(spark, folder)
    return W.term_counts(P.tagged_terms(_items(spark, folder), lex), "doc_id")


def featurize_tagged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the tagged corpus; the corpus size is the number of its rows."""
    lex = Lexicon.from_folder(spark, folder)
    corpus = _t(spark, folder, "tagged_texts")
    return P.featurize_tagged(_parse_tagged(corpus), lex, corpus).select(
        "doc_id", "term", "n", "doc_len", "df", "tf", "tfidf")


def tf_maps(spark: SparkSession, folder: str) -> DataFrame:
    """TF and TF-IDF maps per document of the tagged corpus."""
    scores = featurize_tagged_texts(spark, folder)
    return W.feature_maps(scores, "doc_id").select("doc_id", "tf_map", "tfidf_map")


def tag_model_from_tagged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent tag of each lower-cased word of the tagged corpus."""
    return tag_model(_items(spark, folder))


def tag_lookup_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the tag lexicon's choice with the given tags, per given tag."""
    return tag_accuracy(_items(spark, folder), _t(spark, folder, "word_tags"))


# ---- PDF corpus ---------------------------------------------------------------------------------

def _pdf_inputs(spark, folder):
    return (_t(spark, folder, "pdf_files"), _t(spark, folder, "stop_words"), _t(spark, folder, "word_tags"),
            Lexicon.from_folder(spark, folder))


def pdf_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every readable PDF record."""
    return extract_pdf_text(_t(spark, folder, "pdf_files"))


def quarantine_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable PDF records with a reason, saved as an output of their own."""
    out = new_run_dir(spark, "quarantine")
    quarantine_rejected(_t(spark, folder, "pdf_files")).write.parquet(out)
    return spark.read.parquet(out)


def _surface_tokens(spark, folder, keep=()):
    accepted, _ = split_records(extract_pdf_records(_t(spark, folder, "pdf_files"), None, (DOC, *keep)))
    toks = TX.tokenize(accepted, DOC, "text", keep)
    return TX.surface_filters(toks, TX.stopword_table(_t(spark, folder, "stop_words")))


def pdf_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered surface tokens per PDF document with their counts."""
    return _surface_tokens(spark, folder).groupBy(DOC, "token").agg(F.count(F.lit(1)).alias("count"))


def tag_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Tag of every distinct surface token of the PDF corpus."""
    return _tag_pos(_surface_tokens(spark, folder), _t(spark, folder, "word_tags"))


def pdf_word_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """First job: term counts of the PDF corpus, written as a counts stage folder."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    run = P.FeatureRun(spark, new_run_dir(spark, "word-frequency"))
    run.run(pdf, stop, tags, lex, stop_after="counts")
    return run.output("counts").select(DOC, "term", "n")


def _featurize(spark, folder, **kw):
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    scores, _ = P.featurize_pdf_corpus(spark, pdf, stop, tags, lex, new_run_dir(spark, "featurize"), **kw)
    return scores


def featurize_pdf_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole PDF feature job with default parameters; returns the scores."""
    return _featurize(spark, folder)


def featurize_pdf_corpus_no_cut(spark: SparkSession, folder: str) -> DataFrame:
    """The whole PDF feature job with the frequency cut off."""
    return _featurize(spark, folder, cut_percent=0.0)


def featurize_pdf_corpus_without_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """The whole PDF feature job counting lemmas only."""
    return _featurize(spark, folder, synonyms=False)


def pdf_word_frequency_tagged_by_context(spark: SparkSession, folder: str, tagger: Tagger | None = None) -> DataFrame:
    """Term counts of the PDF corpus with a tagger that sees words in context.

    Without a ``tagger``, words that can be verbs are taken for verbs behind a noun. Records that it cannot tag
    join the rejects.
    """
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    run = P.FeatureRun(spark, new_run_dir(spark, "word-frequency-by-context"))
    run.run(pdf, stop, tags, lex, stop_after="counts", tagger=tagger or verbs_after_nouns(tags))
    return run.output("counts").select(DOC, "term", "n")


def featurize_folder(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """The whole feature job over the loose PDF files below ``files``; word lists and lexicon come from ``folder``."""
    _, stop, tags, lex = _pdf_inputs(spark, folder)
    return P.featurize_pdf_corpus(spark, read_pdf_folder(spark, files), stop, tags, lex, new_run_dir(spark, "featurize-folder"))[0]


def phrase_features(texts: DataFrame, lexicon: Lexicon, corpus: DataFrame) -> DataFrame:
    """Scores of the lexicon's multi-word terms in ``texts`` (doc_name, lower-case words in order).

    The corpus size is the number of document names of ``corpus``.
    """
    counts = phrase_counts(texts, lexicon.senses, lexicon.irregular, DOC)
    return W.score_corpus(counts, DOC, 0.0, None, corpus).select(DOC, "term", "n", "doc_len", "df", "tf", "tfidf")


def score_new_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the PDF corpus by the document frequencies and the size of the corpus behind ``count_lines``.

    The frequencies are stored as a model that later batches can use; malformed lines and rejected records
    are saved beside the results.
    """
    lines, out = _lines(spark, folder), new_run_dir(spark, "score-new")
    parse_stage_lines(lines, "counts")[1].write.text(f"{out}/rejected-lines")
    model = ST.write_corpus_model(SJ.document_cut_job(lines), SJ.counts_corpus_size(lines), f"{out}/model")
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    run = P.FeatureRun(spark, f"{out}/new")
    run.run(pdf, stop, tags, lex, stop_after="counts")
    return model.score(run.output("counts")).select(DOC, "term", "n", "doc_len", "df", "tf", "tfidf")


def vocabulary_of_pdf_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Terms kept in at least one PDF document."""
    return _featurize(spark, folder).select("term").distinct()


# ---- reports ------------------------------------------------------------------------------------



def top_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best terms by TF-IDF of each document of ``count_lines``."""
    return RP.top_terms(SJ.corpus_tfidf_job(_lines(spark, folder)))


def corpus_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """DF, total count and TF / TF-IDF ranges of every kept term."""
    return RP.term_statistics(SJ.corpus_tfidf_job(_lines(spark, folder)))


def term_query_ranking(spark: SparkSession, folder: str, query_terms: list[str] | None = None) -> DataFrame:
    """Top 20 documents for a list of query terms by summed TF-IDF.

    Without a list, the query is the three terms found in the most documents (ties by term).
    """
    scores = SJ.corpus_tfidf_job(_lines(spark, folder))
    if query_terms is None:
        q = scores.select("term", "df").distinct().orderBy(F.col("df").desc(), F.col("term")).limit(3).select("term")
    else:
        q = spark.createDataFrame([(t,) for t in query_terms], "term string")
    return RP.rank_by_query(scores, q)


def rejected_records_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Records, rejects and rejected bytes per collection folder of the PDF corpus."""
    return RP.rejected_by_collection(extract_pdf_records(_t(spark, folder, "pdf_files"), None, (DOC, "length")))


def document_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Records, accepted records, bytes, time range, terms and length per PDF document name."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    run = P.FeatureRun(spark, new_run_dir(spark, "overview"))
    run.run(pdf, stop, tags, lex, stop_after="counts")
    return RP.document_overview(run.output("records"), run.output("counts"))


def stop_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens removed by each stop-list entry over the accepted PDF texts."""
    accepted, _ = split_records(extract_pdf_records(_t(spark, folder, "pdf_files"), None, (DOC,)))
    return RP.stop_word_hits(TX.tokenize(accepted, DOC), TX.stopword_table(_t(spark, folder, "stop_words")))


def term_trends_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and occurrences per term and month of file modification."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    accepted, _ = split_records(extract_pdf_records(pdf, None, (DOC, "modified_at")))
    occ = P.pdf_terms(accepted, stop, tags, lex, keep=("modified_at",))
    return RP.term_trends_by_month(occ)


def term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which terms of the PDF corpus suddenly spread over many documents."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    run = P.FeatureRun(spark, new_run_dir(spark, "bursts"))
    run.run(pdf, stop, tags, lex, stop_after="records")
    accepted, _ = split_records(run.output("records"))
    totals = accepted.groupBy(month_of("modified_at").alias("month")).agg(F.count_distinct(DOC).alias("docs"))
    trends = RP.term_trends_by_month(P.pdf_terms(accepted, stop, tags, lex, keep=("modified_at",)))
    return bursts_of(trends.select("term", "month", "docs"), totals)


def search_query_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of ``count_lines`` for each lexicon definition, taken as a query."""
    out = new_run_dir(spark, "search")
    index = write_search_index(SJ.corpus_tfidf_job(_lines(spark, folder)), f"{out}/index")
    queries = _t(spark, folder, "lexicon_synsets").select(
        F.col("synset_id").alias("query_id"), F.explode(letter_runs(F.lower("gloss"))).alias("term"))
    return search(index, queries, f"{out}/work").best.withColumnRenamed("doc", DOC)


def new_batch_term_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How term use in the PDF corpus differs from the corpus behind ``count_lines``."""
    lines, out = _lines(spark, folder), new_run_dir(spark, "term-drift")
    parse_stage_lines(lines, "counts")[1].write.text(f"{out}/rejected-lines")
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    run = P.FeatureRun(spark, f"{out}/new")
    run.run(pdf, stop, tags, lex, stop_after="counts")
    return RP.term_drift(parse_stage_lines(lines, "counts")[0], run.output("counts"))


def document_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The three passages of each PDF document that carry most of its characteristic terms."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    out = new_run_dir(spark, "summaries")
    scores, run = P.featurize_pdf_corpus(spark, pdf, stop, tags, lex, out)
    RP.numbered_passages(RP.passages(split_records(run.output("records"))[0])).write.parquet(f"{out}/passages")
    passages = spark.read.parquet(f"{out}/passages")
    terms = P.pdf_terms(passages.withColumnRenamed("passage", "text"), stop, tags, lex, keep=("number",))
    best = RP.best_passages(terms.withColumnRenamed("number", "passage"), scores).withColumnRenamed("passage", "number")
    return best.join(passages, [DOC, "number"]).select(DOC, "rank", "passage", "score")


# ---- lexicon enrichment of the vocabulary -------------------------------------------------------



def _matched(spark, folder):
    lex = Lexicon.from_folder(spark, folder)
    return lex, RL.match_lexicon(SJ.vocabulary_job(_lines(spark, folder)), lex.senses)


def _senses(spark, folder):
    lex, m = _matched(spark, folder)
    return lex, RL.attach_senses(m, lex.senses, lex.synsets)


def match_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary terms matched to lexicon lemmas through five spellings."""
    return _matched(spark, folder)[1].select("term", "lemma", "known", "poses")


def attach_senses(spark: SparkSession, folder: str) -> DataFrame:
    """Every sense of each known vocabulary term."""
    return _senses(spark, folder)[1].select("term", "pos", "sense_no", "synset_id", "category", "words", "gloss")


def expand_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Hypernyms (instance links included) one hop from each sense."""
    lex, s = _senses(spark, folder)
    return RL.expand_relation(s, lex.relations, lex.synsets)


def related_terms_one_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Synsets one pointer away from each sense, every relation type."""
    lex, s = _senses(spark, folder)
    return RL.related_terms_one_hop(s, lex.relations, lex.synsets)


def relation_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All hypernym ancestors of each known term at their least depth."""
    lex, s = _senses(spark, folder)
    return RL.relation_closure(s, lex.relations, lex.synsets)


def coordinate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Children of each direct hypernym of each sense."""
    lex, s = _senses(spark, folder)
    return RL.coordinate_terms(s, lex.relations, lex.synsets)


def inherited_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive parts of noun senses, also inherited from hypernyms."""
    lex, s = _senses(spark, folder)
    return RL.inherited_parts(s, lex.relations, lex.synsets)


def transitive_wholes(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive wholes of noun senses per kind with their least depth."""
    lex, s = _senses(spark, folder)
    return RL.transitive_wholes(s, lex.relations, lex.synsets)


def antonym_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Antonyms of adjective senses, through cluster heads for satellites."""
    lex, s = _senses(spark, folder)
    return RL.antonym_lookup(s, lex.relations, lex.synsets)


def polysemy_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Sense counts and familiarity bands per vocabulary term and pos."""
    lex, m = _matched(spark, folder)
    return RL.polysemy_bands(m, lex.senses)


def find_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon lemmas that start or end with a vocabulary term or hold it between separators."""
    lex = Lexicon.from_folder(spark, folder)
    return RL.find_compounds(SJ.vocabulary_job(_lines(spark, folder)), lex.senses)


def synonym_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected sets of lemmas sharing synsets."""
    return RL.synonym_components(_t(spark, folder, "lexicon_senses"))


def unknown_terms_by_df(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary terms unknown to the lexicon with their document frequency."""
    lex, m = _matched(spark, folder)
    dfs = W.document_frequency(SJ.document_cut_job(_lines(spark, folder)), DOC)
    return m.where(~F.col("known")).select("term").join(dfs, "term")


def _concepts(spark, folder):
    lex, s = _senses(spark, folder)
    return RL.concept_terms(s, RL.relation_closure(s, lex.relations, lex.synsets))


def concept_rollup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept counts rolled up to every concept (sense synsets and their ancestors) of the terms."""
    return RP.concept_rollup(SJ.document_cut_job(_lines(spark, folder)), _concepts(spark, folder))


def similar_terms_by_concept(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms closest in meaning to each known term of ``count_lines``, by the concepts that they share."""
    use = SJ.document_cut_job(_lines(spark, folder)).groupBy("term").agg(F.sum("n").alias("f"))
    return similar_terms(_concepts(spark, folder), use)


def concept_features_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of the concepts that the terms of each document of ``count_lines`` stand for there.

    Kept counts and malformed lines are saved beside the results.
    """
    lines, lex = _lines(spark, folder), Lexicon.from_folder(spark, folder)
    kept = _save_job(lines, "counts", "concept-features", SJ.document_cut_job(lines), "kept")[0].where("n > 0")
    senses = RL.attach_senses(RL.match_lexicon(W.vocabulary(kept), lex.senses), lex.senses, lex.synsets)
    return score_concepts(senses_in_context(kept, senses, lex.synsets), SJ.counts_corpus_size(lines))


def category_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF per document and lexicon category of the terms' first sense."""
    lex = Lexicon.from_folder(spark, folder)
    cats = RL.first_sense_category(lex.senses, lex.synsets)
    return RP.category_profiles(SJ.corpus_tfidf_job(_lines(spark, folder)), cats)


# ---- estimates, similarity, clusters, classifier ------------------------------------------------



def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency per vocabulary term with fixed state per term."""
    return SK.approx_document_frequency(SJ.document_cut_job(_lines(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct kept terms."""
    return SK.approx_vocabulary_size(SJ.document_cut_job(_lines(spark, folder)))


def approx_top_terms_by_df(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred terms found in the most documents."""
    return SK.approx_top_terms_by_df(SJ.document_cut_job(_lines(spark, folder)))


def approx_document_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of document length."""
    lens = SJ.document_lengths_job(_lines(spark, folder)).select(DOC, "doc_len").distinct()
    return SK.approx_length_quantiles(lens)


def document_similarity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Document pairs with TF-IDF cosine of at least one half."""
    return SM.cosine_pairs(SJ.corpus_tfidf_job(_lines(spark, folder)), 0.5)


def similar_documents_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other documents of every document."""
    return SM.nearest_neighbours(SJ.corpus_tfidf_job(_lines(spark, folder)), 5)


def associated_terms(spark: SparkSession, folder: str) -> DataFrame:
    """For each term of ``count_lines`` the ten that share its documents more often than chance explains."""
    kept = SJ.document_cut_job(_lines(spark, folder))
    return terms_tied_to(kept.where("n > 0"), new_run_dir(spark, "associated-terms"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Document pairs of ``documents`` whose term sets nearly coincide."""
    return SM.minhash_near_duplicates(P.text_table_terms(_t(spark, folder, "documents")))


def kmeans_document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty clusters of unit TF-IDF vectors, run to a fixed point."""
    return SM.kmeans(SJ.corpus_tfidf_job(_lines(spark, folder)), 20)


def latent_semantic_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``count_lines`` in the twenty strongest latent dimensions of their TF-IDF vectors."""
    return latent_vectors(SJ.corpus_tfidf_job(_lines(spark, folder)), 20)


def quality_classifier_on_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Quality label predicted from TF-IDF features of ``documents``, for every document."""
    docs = _t(spark, folder, "documents")
    out, _ = CL.train_and_score(CL.hashed_features(docs), _t(spark, folder, "labels"))
    return out


# ---- outputs, stores and restarts ---------------------------------------------------------------



def write_stage_text(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``count_lines`` written in the scores layout; returns the written lines."""
    path = new_run_dir(spark, "stage-text")
    from termweights.sources.stage_text import write_stage_text as _write
    _write(SJ.corpus_tfidf_job(_lines(spark, folder)), path, "scores")
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_feature_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Both maps of ``count_lines`` scores written as two outputs and read back."""
    path = new_run_dir(spark, "maps")
    OUT.write_feature_maps(W.feature_maps(SJ.corpus_tfidf_job(_lines(spark, folder)), DOC), path)
    return OUT.read_feature_maps(spark, path)


def write_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of ``count_lines`` written one term per line and read back."""
    path = new_run_dir(spark, "vocabulary")
    OUT.write_vocabulary(SJ.vocabulary_job(_lines(spark, folder)), path)
    return OUT.read_vocabulary(spark, path)


def write_feature_maps_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Both maps of the PDF scores written as sequence files and read back."""
    path = new_run_dir(spark, "maps-seq")
    OUT.write_maps_sequence(W.feature_maps(_featurize(spark, folder), DOC), path)
    return OUT.read_maps_sequence(spark, path).select(DOC, "tfidf_map", "tf_map")


def upsert_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``count_lines`` as the stored counts, updated with the counts of the PDF corpus."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    new = P.pdf_word_counts(pdf, stop, tags, lex)
    return ST.upsert_document_counts(spark, new_run_dir(spark, "counts-store"), new, _lines(spark, folder))


def merge_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of ``count_lines`` merged with the vocabulary of the PDF corpus."""
    stored = SJ.vocabulary_job(_lines(spark, folder))
    new = _featurize(spark, folder).select("term").distinct()
    return ST.merge_vocabulary(spark, new_run_dir(spark, "vocab-store"), new, stored)


def resume_featurize_after_stop(spark: SparkSession, folder: str, stop_after: str = "kept") -> DataFrame:
    """Run the PDF feature job, stop it after a stage, and finish it with a resumed run."""
    pdf, stop, tags, lex = _pdf_inputs(spark, folder)
    out = new_run_dir(spark, "resume")
    P.FeatureRun(spark, out).run(pdf, stop, tags, lex, stop_after=stop_after)
    return P.FeatureRun(spark, out, mode="resume").run(pdf, stop, tags, lex)


# ---- streams over the PDF records ---------------------------------------------------------------



def _stream(spark, folder):
    schema = _t(spark, folder, "pdf_files").schema
    # The pattern matches the table whether it is one file or a folder of parts; a plain path to one
    # file is not accepted as a stream source.
    return SS.read_pdf_stream(spark, f"{folder.rstrip('/')}/pdf_files.parque[t]", schema)


def stream_records_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion per hour of modification time, kept current as records arrive."""
    out = new_run_dir(spark, "stream-hours")
    log = SS.Changelog(spark, f"{out}/rows", ["hour_start"])
    SS.run_to_end(SS.records_by_hour(_stream(spark, folder)), log, f"{out}/checkpoint")
    return log.latest().select("hour_start", "records", "accepted", "rejected", "bytes")


def stream_dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records passed on once; returns one row per distinct record with its copies."""
    out = new_run_dir(spark, "stream-dedupe")
    SS.append_to_end(SS.distinct_records(_stream(spark, folder)), f"{out}/distinct", f"{out}/checkpoint-distinct")
    log = SS.Changelog(spark, f"{out}/rows", [DOC, "digest"])
    SS.run_to_end(SS.duplicate_stats(_stream(spark, folder)), log, f"{out}/checkpoint-stats")
    return log.latest().select(DOC, "length", "first_modified_at", "copies")


def _streamed(spark: SparkSession, folder: str, job: type[SS.RecordStream], label: str) -> SS.RecordStream:
    _, stop, tags, lex = _pdf_inputs(spark, folder)
    started = job(spark, new_run_dir(spark, label), stop, tags, lex)
    started.run(_stream(spark, folder))
    return started


def stream_pdf_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-document term counts of arriving PDF records; rejects go to a quarantine folder."""
    return _streamed(spark, folder, SS.TermCounts, "stream-counts").current().select(DOC, "term", "n")


def stream_term_trends_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and occurrences per term and month, kept current as PDF records arrive."""
    return _streamed(spark, folder, SS.TermTrends, "stream-trends").current().select("term", "month", "docs", "occurrences")


def stream_new_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Terms first seen on each day (by the earliest modification time of a record yielding them)."""
    _, stop, tags, lex = _pdf_inputs(spark, folder)
    out = new_run_dir(spark, "stream-new-terms")
    terms, _ = SS.term_counts_stream(_stream(spark, folder), stop, tags, lex, keep=("modified_at",))
    log = SS.Changelog(spark, f"{out}/rows", ["term"])
    SS.run_to_end(terms.groupBy("term").agg(F.min("modified_at").alias("first_seen")), log, f"{out}/checkpoint")
    firsts = log.latest()
    return firsts.groupBy(utc_date(F.col("first_seen")).alias("day")).agg(F.count(F.lit(1)).alias("new_terms"))


def stream_incremental_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of the whole corpus as PDF records arrive, with the corpus size counted so far."""
    return _streamed(spark, folder, SS.TermCounts, "stream-tfidf").scores()


def malformed_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the counts folder that the parser rejects, as they are, for repair or reprocessing."""
    return parse_stage_lines(_lines(spark, folder), "counts")[1]


def malformed_score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the scores folder that the parser rejects, as they are."""
    return parse_stage_lines(_lines(spark, folder, "score_lines"), "scores")[1]
