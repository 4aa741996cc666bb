"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from tests.brute_force import load_reference_tables
from tests.compare import assert_rows_equal
from topicloom.plans import (
    mixtures,
    neighbors,
    quality,
    reading,
    streams,
    terms,
    text,
    topics,
    zorder,
)

STATEMENTS = {
    reading.article_preview: reading.ARTICLE_PREVIEW_SQL,
    reading.number_corpus_lines: reading.NUMBERED_CORPUS_SQL,
    reading.read_stopwords: reading.STOPWORDS_SQL,
    reading.read_vocabulary: reading.STORED_VOCABULARY_SQL,
    reading.read_keyed_corpus: reading.KEYED_LINES_SQL,
    reading.read_mixture_lines: reading.MIXTURE_LINES_SQL,
    text.extract_article_text: text.ARTICLE_TEXT_SQL,
    text.segment_articles: text.ARTICLE_WORDS_SQL,
    text.clean_documents: text.CLEANED_DOCUMENTS_SQL,
    text.prepare_training_corpus: text.TRAINING_CORPUS_SQL,
    text.prepare_keyed_corpus: text.KEYED_CORPUS_SQL,
    text.prepare_web_pages: text.WEB_PAGE_CORPUS_SQL,
    terms.tokenize_corpus: terms.TOKENIZED_CORPUS_SQL,
    terms.term_counts_by_bytes: terms.TERM_COUNTS_BY_BYTES_SQL,
    terms.publish_term_counts: terms.PUBLISHED_TERM_COUNTS_SQL,
    terms.top_vocabulary: terms.TOP_VOCABULARY_SQL,
    terms.full_vocabulary: terms.FULL_VOCABULARY_SQL,
    terms.corpus_summary: terms.CORPUS_SUMMARY_SQL,
    terms.build_corpus_vectors: terms.CORPUS_VECTORS_SQL,
    terms.vectorize_fixed_vocabulary: terms.HISTORY_VECTORS_SQL,
    terms.html_to_term_vectors: terms.ARTICLE_TERM_COUNTS_SQL,
    terms.vocabulary_coverage_by_app: terms.VOCABULARY_COVERAGE_SQL,
    terms.vocabulary_drift: terms.VOCABULARY_DRIFT_SQL,
    topics.describe_topics: topics.TOP_TERMS_SQL,
    topics.write_topic_report: topics.TOPIC_REPORT_SQL,
    topics.nearest_topics: topics.NEAREST_TOPICS_SQL,
    mixtures.compact_archive: mixtures.ARCHIVE_SQL,
    mixtures.publish_article_topics: mixtures.ARCHIVE_SQL,
    mixtures.upsert_archive: mixtures.MERGED_ARCHIVE_SQL,
    mixtures.dominant_topics: mixtures.DOMINANT_TOPICS_SQL,
    mixtures.topic_profile: mixtures.TOPIC_PROFILE_SQL,
    mixtures.topic_keyword_lookup: mixtures.TOPIC_KEYWORDS_SQL,
    mixtures.topic_share_by_app: mixtures.TOPIC_SHARE_BY_APP_SQL,
    mixtures.top_articles_per_topic: mixtures.TOP_ARTICLES_PER_TOPIC_SQL,
    neighbors.nearest_to_point: neighbors.NEAREST_TO_PROBE_SQL,
    neighbors.rank_archive_by_distance: neighbors.ARCHIVE_RANKED_BY_DISTANCE_SQL,
    neighbors.knn_join_exact: neighbors.EXACT_NEIGHBORS_SQL,
    neighbors.knn_within_app: neighbors.NEIGHBORS_WITHIN_APP_SQL,
    neighbors.knn_whole_archive: neighbors.RELATED_ARCHIVE_SQL,
    neighbors.knn_embeddings: neighbors.EMBEDDING_NEIGHBORS_SQL,
    neighbors.replace_recommendations: neighbors.RECOMMENDATIONS_SQL,
    neighbors.refresh_neighbors: neighbors.CHANGED_NEIGHBORS_SQL,
    neighbors.most_recommended: neighbors.RECOMMENDATION_EXPOSURE_SQL,
    neighbors.maintain_search_index: neighbors.NEIGHBORS_BY_INDEX_VERSION_SQL,
    zorder.zorder_index: zorder.KEY_INDEX_SQL,
    zorder.zorder_candidates: zorder.KEY_NEIGHBORS_SQL,
    zorder.choose_key_orders: zorder.KEY_ORDER_COUNTS_SQL,
    zorder.zorder_recall: zorder.KEY_ORDER_RECALL_SQL,
    streams.stream_prepare_requests: text.PREPARED_REQUESTS_SQL,
    streams.stream_term_counts: streams.REQUEST_TERM_COUNTS_SQL,
    quality.count_malformed_lines: quality.MALFORMED_LINES_SQL,
    quality.lexicon_gaps: quality.LEXICON_GAPS_SQL,
    quality.topic_coherence: quality.TOPIC_COHERENCE_SQL,
}

QUERIES_WITH_LARGE_TABLE_PLAN = [
    reading.number_corpus_lines,
    text.segment_articles,
    terms.tokenize_corpus,
    terms.full_vocabulary,
    terms.vectorize_fixed_vocabulary,
    terms.vocabulary_coverage_by_app,
    neighbors.knn_join_exact,
    neighbors.knn_within_app,
    neighbors.knn_embeddings,
    neighbors.refresh_neighbors,
    neighbors.maintain_search_index,
    zorder.zorder_index,
    zorder.zorder_candidates,
    zorder.choose_key_orders,
]


def assert_matches_sql(spark, query, folder):
    tables = load_reference_tables(folder)
    result_df = query(spark, folder)
    expected = tables.rows(STATEMENTS[query])
    assert expected
    assert result_df.columns == tables.columns(STATEMENTS[query])
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("query", STATEMENTS)
def test_default_plan_matches_sql(spark, folder, query):
    assert_matches_sql(spark, query, folder)


@pytest.mark.usefixtures("nothing_fits", "many_partitions")
@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_TABLE_PLAN)
def test_large_table_plan_matches_sql(spark, sample, query):
    assert_matches_sql(spark, query, sample.folder)
