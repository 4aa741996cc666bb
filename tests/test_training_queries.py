"""Check that trained models recover the ground-truth topics of the sample corpus."""

import math
import re
from collections import Counter, defaultdict
from itertools import islice, product
from statistics import mean

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import topic_separation_score
from tests.compare import assert_rows_equal
from tests.sample import TOPIC_WORDS, TERMS, NUM_TOPICS
from topicloom.plans import recommendations, streams, training


@pytest.fixture(scope="module")
def tables(sample):
    return brute_force.load_reference_tables(sample.folder)


@pytest.fixture(scope="module")
def documents(tables):
    return {line_key: tables.terms(text) for line_key, text in tables.corpus.items()}


@pytest.fixture(scope="module")
def term_counts(documents):
    return sum(documents.values(), Counter())


def collect_topics(df):
    topics = defaultdict(dict)
    for row in df.collect():
        assert row.term not in topics[row.topic_id]
        topics[row.topic_id][row.term] = row.weight
    assert sorted(topics) == list(range(NUM_TOPICS))
    return [topics[topic_id] for topic_id in range(NUM_TOPICS)]


def collect_mixtures(df, weight_col="weight"):
    """Return each line's known-token count and topic weights, asserting they sum to 1 (all zero if no token is known)."""
    token_counts = {}
    mixtures = defaultdict(lambda: [None] * NUM_TOPICS)
    for row in df.collect():
        token_counts[row.file_name, row.line_pos] = row.known_tokens
        mixtures[row.file_name, row.line_pos][row.topic_id] = row[weight_col]
    for line_key, theta in mixtures.items():
        assert (
            (min(theta) > 0 and sum(theta) == pytest.approx(1))
            if token_counts[line_key]
            else not any(theta)
        )
    assert len({np.argmax(theta) for theta in mixtures.values()}) > 2
    return token_counts, mixtures


def count_history_tokens(tables, vocabulary):
    return {
        line_key: sum(
            count for term, count in tables.terms(text).items() if term in vocabulary
        )
        for line_key, (_, text) in tables.history.items()
    }


@pytest.mark.parametrize(
    ("query", "least"),
    [(training.train_topics_em, 1.4), (training.train_topics_online, 1)],
)
def test_training_recovers_ground_truth_topics(
    spark, sample, documents, term_counts, query, least
):
    topics = collect_topics(query(spark, sample.folder))
    for topic in topics:
        assert topic.keys() == term_counts.keys()
        assert min(topic.values()) >= 0 and sum(topic.values()) == pytest.approx(
            1, abs=1e-9
        )
    assert topic_separation_score(list(documents.values()), topics) > least


def test_spaced_text_training_recovers_ground_truth_topics(spark, sample):
    cleaned = [
        brute_force.remove_punctuation(row["text"] or "")
        for row in sample.tables["documents"]
    ]
    tokenized = [re.split(r"[\x00-\x20]", text) for text in cleaned]
    documents = [
        Counter(word for word in words if len(word.encode()) > 4) for words in tokenized
    ]
    topics = collect_topics(training.train_on_spaced_text(spark, sample.folder))
    assert topics[0].keys() == sum(documents, Counter()).keys()
    assert topic_separation_score(documents, topics) > 1.4


def test_mixtures_cluster_training_documents_by_topic(spark, sample, documents):
    token_counts, mixtures = collect_mixtures(
        training.infer_training_doc_topics(spark, sample.folder)
    )
    assert token_counts == {
        line_key: terms.total() for line_key, terms in documents.items()
    }
    groups = defaultdict(Counter)
    for line_key, theta in mixtures.items():
        groups[np.argmax(theta)] += documents[line_key]
    topics = [
        {term: count / group.total() for term, count in group.items()}
        for group in groups.values()
    ]
    assert topic_separation_score(list(documents.values()), topics) > 1.4


def test_training_log_likelihood_beats_unigram_baseline(
    spark, sample, documents, term_counts
):
    (metrics,) = training.compute_training_log_likelihood(
        spark, sample.folder
    ).collect()
    assert (metrics.document_count, metrics.token_count) == (
        len(documents),
        term_counts.total(),
    )
    unigram_log_likelihood = sum(
        count * math.log(count / metrics.token_count) for count in term_counts.values()
    )
    assert 0.5 < metrics.log_likelihood / unigram_log_likelihood < 0.8
    assert metrics.avg_log_likelihood == pytest.approx(
        metrics.log_likelihood / len(documents)
    )


def test_smallest_topic_count_has_lowest_held_out_likelihood(
    spark, sample, tables, term_counts
):
    metrics = {
        row.topic_count: row
        for row in training.compare_topic_counts(spark, sample.folder).collect()
    }
    assert sorted(metrics) == [10, 20, 50, 100]
    assert {row.token_count for row in metrics.values()} == {
        sum(count_history_tokens(tables, term_counts).values())
    }
    ranked = sorted(metrics.values(), key=lambda row: row.log_likelihood_per_token)
    assert [row.is_best for row in ranked] == [False, False, False, True]
    assert ranked[0].topic_count == 10
    assert ranked[0].log_likelihood_per_token > -math.log(len(term_counts))


def test_model_save_load_roundtrip_preserves_scores(spark, sample, tables, term_counts):
    result_df = training.score_model_roundtrip(spark, sample.folder)
    token_counts, mixtures_before = collect_mixtures(result_df, "weight_before")
    assert token_counts == count_history_tokens(tables, term_counts)
    assert collect_mixtures(result_df, "weight_after")[1] == mixtures_before


@pytest.fixture(scope="module")
def counts(documents):
    return np.array(
        [[document[term] for term in TERMS] for document in documents.values()]
    )


@pytest.fixture(scope="module")
def iterations(counts, tables):
    return list(islice(brute_force.em_iterations(counts, tables.weights.T), 20))


class TestContinuedTraining:
    """Check that training resumed from the stored model matches the dense EM reference implementation."""

    def test_topics(self, spark, sample, iterations):
        masses, _, _ = iterations[-1]
        weights = (masses / masses.sum(axis=0)).tolist()
        expected = [
            (topic_id, i, term, weight)
            for i, term in enumerate(TERMS)
            for topic_id, weight in enumerate(weights[i])
        ]
        assert_rows_equal(training.resume_training(spark, sample.folder), expected)

    def test_progress(self, spark, sample, counts, iterations):
        corpus_stats = *counts.shape, int(counts.sum())
        expected = [
            (i, *corpus_stats, likelihood / len(counts))
            for i, (*_, likelihood) in enumerate(iterations, start=1)
        ]
        assert_rows_equal(
            training.report_training_progress(spark, sample.folder), expected
        )

    def test_mixtures(self, spark, sample, documents, counts, iterations):
        expected = [
            (*line_key, topic_id, token_count, mass / max(token_count, 1))
            for line_key, token_count, masses in zip(
                documents, counts.sum(axis=1).tolist(), iterations[-1][1].tolist()
            )
            for topic_id, mass in enumerate(masses)
        ]
        assert_rows_equal(
            training.get_em_document_mixtures(spark, sample.folder), expected
        )


@pytest.mark.parametrize(
    ("query", "count"),
    [(training.train_and_report, 10), (training.train_and_publish, 20)],
)
def test_top_topic_terms_are_corpus_terms_ranked_by_weight(
    spark, sample, term_counts, query, count
):
    result_df = query(spark, sample.folder).orderBy("term_rank")
    topics = collect_topics(result_df)
    assert len({tuple(topic.items()) for topic in topics}) == NUM_TOPICS
    for topic in topics:
        weights = list(topic.values())
        assert len(topic) == count and topic.keys() <= term_counts.keys()
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
    if "keywords" in result_df.columns:
        keywords = [
            (topic_id, ",".join(list(topic)[:5]))
            for topic_id, topic in enumerate(topics)
        ]
        assert_rows_equal(result_df.select("topic_id", "keywords").distinct(), keywords)


def test_second_corpus_is_scored_with_training_vocabulary(
    spark, sample, tables, term_counts
):
    token_counts, mixtures = collect_mixtures(
        training.train_and_score(spark, sample.folder)
    )
    assert token_counts == count_history_tokens(
        tables, {term for term in term_counts if len(term.encode()) > 4}
    )
    mixture_by_text = {
        text: mixtures[line_key] for line_key, (_, text) in tables.history.items()
    }
    assert all(
        mixtures[line_key] == mixture_by_text[text]
        for line_key, (_, text) in tables.history.items()
    )


def test_rebuilt_recommender_finds_articles_with_shared_terms(spark, sample, tables):
    def get_known_terms(texts):
        return {
            key: terms
            for key, text in texts.items()
            if (terms := tables.known(text).keys())
        }

    def mean_jaccard(pairs):
        return mean(
            len(requests[r] & articles[a]) / len(requests[r] | articles[a])
            for r, a in pairs
        )

    requests = get_known_terms(tables.request_texts)
    articles = get_known_terms(tables.article_texts)
    rows = recommendations.rebuild_recommender(spark, sample.folder).collect()
    ranks = [(row.request_id, row.neighbor_rank) for row in rows]
    assert sorted(ranks) == sorted(product(requests, range(1, 6)))
    random_baseline = mean_jaccard(product(requests, articles))
    assert (
        mean_jaccard((row.request_id, row.neighbor_id) for row in rows)
        > 3 * random_baseline
    )


def test_streaming_training_preserves_topic_ids_and_improves_fit_on_requests(
    spark, sample, tables
):
    topics = collect_topics(streams.stream_train_online(spark, sample.folder))
    assert all(
        sum(topic[word] for word in expected_words) > 0.7
        for topic, expected_words in zip(topics, TOPIC_WORDS)
    )
    stored_topics = [
        dict(zip(TERMS, weights / weights.sum())) for weights in tables.weights
    ]
    requests = [tables.terms(text) for text in tables.request_texts.values()]
    assert topic_separation_score(requests, topics) > topic_separation_score(
        requests, stored_topics
    )
