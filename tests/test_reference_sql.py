"""Each run agrees with the reference SQL stating its result (DuckDB over the same tables)."""

import pytest

from termweights.plans import reference_sql as R
from termweights.plans import runs

from compare import assert_same_rows, duck

CASES = {
    "tokenize": (runs.tokenize, R.TOKENS_SQL),
    "remove_stopwords": (runs.remove_stopwords, R.STOPWORD_REMOVAL_SQL),
    "filter_ascii": (runs.filter_ascii, R.ASCII_TOKENS_SQL),
    "filter_min_length": (runs.filter_min_length, R.LONG_TOKENS_SQL),
    "assemble_text": (runs.assemble_text, R.ASSEMBLED_TEXT_SQL),
    "split_terms": (runs.split_terms, R.WHITESPACE_TERMS_SQL),
    "read_stopwords": (runs.read_stopwords, R.STOP_LIST_SQL),
    "featurize_text_table": (runs.featurize_text_table, R.TEXT_TABLE_SCORES_SQL),
    "read_stage_text_counts": (runs.read_stage_text_counts, R.READ_STAGE_COUNTS_SQL),
    "read_stage_text_scores": (runs.read_stage_text_scores, R.READ_STAGE_SCORES_SQL),
    "document_lengths": (runs.document_lengths, R.DOCUMENT_LENGTHS_SQL),
    "document_cut_job": (runs.document_cut_job, R.DOCUMENT_CUT_SQL),
    "frequency_cut_strict": (runs.frequency_cut_strict, R.STRICT_CUT_SQL),
    "document_frequency": (runs.document_frequency, R.DOCUMENT_FREQUENCY_SQL),
    "inverse_document_frequency": (runs.inverse_document_frequency, R.IDF_GIVEN_SIZE_SQL),
    "corpus_tfidf_job": (runs.corpus_tfidf_job, R.CORPUS_TFIDF_SQL),
    "tfidf_with_given_corpus_size": (runs.tfidf_with_given_corpus_size, R.TFIDF_GIVEN_SIZE_SQL),
    "vocabulary_job": (runs.vocabulary_job, R.VOCABULARY_SQL),
    "parse_tagged": (runs.parse_tagged, R.TAGGED_ITEMS_SQL),
    "filter_pos": (runs.filter_pos, R.KEPT_ITEMS_SQL),
    "coarse_pos": (runs.coarse_pos, R.COARSE_ITEMS_SQL),
    "tag_model_from_tagged_texts": (runs.tag_model_from_tagged_texts, R.TAG_MODEL_SQL),
    "tag_lookup_accuracy": (runs.tag_lookup_accuracy, R.TAG_ACCURACY_SQL),
    "first_sense_synonyms": (runs.first_sense_synonyms, R.FIRST_SENSE_SYNONYMS_SQL),
    "top_terms_per_document": (runs.top_terms_per_document, R.TOP_TERMS_SQL),
    "lemmatize": (runs.lemmatize, R.LEMMAS_SQL),
    "malformed_count_lines": (runs.malformed_count_lines, R.MALFORMED_COUNT_LINES_SQL),
    "malformed_score_lines": (runs.malformed_score_lines, R.MALFORMED_SCORE_LINES_SQL),
    "expand_synonyms": (runs.expand_synonyms, R.EXPANDED_OCCURRENCES_SQL),
    "term_counts": (runs.term_counts, R.TAGGED_TERM_COUNTS_SQL),
    "featurize_tagged_texts": (runs.featurize_tagged_texts, R.TAGGED_SCORES_SQL),
    "match_lexicon": (runs.match_lexicon, R.MATCHED_TERMS_SQL),
    "attach_senses": (runs.attach_senses, R.TERM_SENSES_SQL),
    "expand_relation": (runs.expand_relation, R.HYPERNYM_HOP_SQL),
    "related_terms_one_hop": (runs.related_terms_one_hop, R.ONE_HOP_SQL),
    "coordinate_terms": (runs.coordinate_terms, R.COORDINATE_TERMS_SQL),
    "antonym_lookup": (runs.antonym_lookup, R.ANTONYMS_SQL),
    "polysemy_bands": (runs.polysemy_bands, R.POLYSEMY_SQL),
    "find_compounds": (runs.find_compounds, R.COMPOUNDS_SQL),
    "unknown_terms_by_df": (runs.unknown_terms_by_df, R.UNKNOWN_TERMS_SQL),
    "category_profiles": (runs.category_profiles, R.CATEGORY_PROFILES_SQL),
    "relation_closure": (runs.relation_closure, R.CLOSURE_SQL),
    "transitive_wholes": (runs.transitive_wholes, R.WHOLES_SQL),
    "concept_rollup_counts": (runs.concept_rollup_counts, R.CONCEPT_ROLLUP_SQL),
    "inherited_parts": (runs.inherited_parts, R.INHERITED_PARTS_SQL),
    "document_similarity_pairs": (runs.document_similarity_pairs, R.COSINE_PAIRS_SQL),
    "similar_documents_top5": (runs.similar_documents_top5, R.NEIGHBOURS_SQL),
    "approx_document_frequency": (runs.approx_document_frequency, R.DOCUMENT_FREQUENCY_ESTIMATE_SQL),
    "approx_top_terms_by_df": (runs.approx_top_terms_by_df, R.TOP_TERMS_BY_DF_SQL),
    "associated_terms": (runs.associated_terms, R.ASSOCIATED_TERMS_SQL),
    "corpus_term_statistics": (runs.corpus_term_statistics, R.TERM_STATISTICS_SQL),
}


# Every case runs on the small tables with nulls, repeats and repeated keys; the main scoring
# chain also runs on the larger corpus.
LARGER = ["tokenize", "featurize_text_table", "corpus_tfidf_job", "document_cut_job", "read_stage_text_scores",
          "parse_tagged", "tag_lookup_accuracy", "first_sense_synonyms", "featurize_tagged_texts", "lemmatize",
          "relation_closure", "similar_documents_top5", "related_terms_one_hop", "associated_terms"]
PAIRS = [(n, "odd") for n in sorted(CASES)] + [(n, "sf0.01") for n in LARGER]


@pytest.mark.parametrize("name,scale", PAIRS)
def test_matches_reference_sql(spark, name, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    fn, sql = CASES[name]
    got = fn(spark, folder)
    cols, expected = duck(folder, sql)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected)
