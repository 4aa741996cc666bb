"""Check model quality thresholds on the generated tables, which are large enough to trigger vocabulary truncation."""

import math
import re
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import numpy as np
import pytest

from tests.brute_force import (
    topic_separation_score,
    load_reference_tables,
    remove_punctuation,
)
from tests.test_training_queries import collect_mixtures, collect_topics
from topicloom.plans import recommendations, text, training


def get_top_terms(documents, size=10_000):
    counts = Counter(term for document in documents for term in document.elements())
    return dict(sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:size])


@pytest.fixture(scope="module")
def tables(generated):
    return load_reference_tables(generated)


@pytest.fixture(scope="module")
def documents(tables):
    return {line_key: tables.terms(words) for line_key, words in tables.corpus.items()}


@pytest.mark.parametrize(
    ("query", "gain"),
    [(training.train_topics_em, 0.7), (training.train_topics_online, 0.15)],
)
def test_topics_meet_separation_threshold(spark, generated, documents, query, gain):
    topics = collect_topics(query(spark, generated))
    assert topics[0].keys() == get_top_terms(documents.values()).keys()
    assert topic_separation_score(list(documents.values()), topics) >= gain


def test_full_vocabulary_model_fits_rare_terms(spark, generated, documents):
    rows = sorted(training.train_on_full_vocabulary(spark, generated).collect())
    counts = get_top_terms(documents.values(), size=None)
    assert [row[:3] for row in rows] == [
        (term_id, *entry) for term_id, entry in enumerate(counts.items())
    ]
    masses = np.array([row.topic_masses for row in rows])
    totals = np.array(list(counts.values()))
    assert masses.min() >= 0 and masses.sum(axis=1) == pytest.approx(totals, rel=1e-9)
    scores = dict(
        zip(
            counts,
            np.log(
                masses / masses.sum(axis=0) / (totals / totals.sum())[:, None] / 2 + 0.5
            ),
        )
    )
    token_scores = []
    for document in documents.values():
        dominant_topic = np.argmax(
            sum(count * scores[term] for term, count in document.items())
        )
        token_scores += [
            (counts[term], scores[term][dominant_topic]) for term in document.elements()
        ]
    assert np.mean([score for _, score in token_scores]) >= 0.7
    assert np.mean([score for count, score in token_scores if count == 1]) >= 0.7


def test_spaced_text_topics_meet_separation_threshold(spark, generated, tables):
    cleaned = (
        remove_punctuation(line)
        for (line,) in tables.rows("SELECT text FROM documents")
    )
    tokenized = (re.split(r"[\x00-\x20]", line) for line in cleaned)
    documents = [
        Counter(word for word in words if len(word.encode()) > 4) for words in tokenized
    ]
    topics = collect_topics(training.train_on_spaced_text(spark, generated))
    assert (
        topics[0].keys()
        == get_top_terms(documents).keys()
        < get_top_terms(documents, 10_001).keys()
    )
    assert topic_separation_score(documents, topics) >= 0.5


def test_documents_grouped_by_dominant_topic_meet_separation_threshold(
    spark, generated, documents
):
    groups = defaultdict(Counter)
    vocabulary = get_top_terms(documents.values())
    for line_key, theta in collect_mixtures(
        training.infer_training_doc_topics(spark, generated)
    )[1].items():
        groups[np.argmax(theta)].update(
            term for term in documents[line_key].elements() if term in vocabulary
        )
    totals = [(group, group.total()) for group in groups.values()]
    topics = [
        {term: count / total for term, count in group.items()}
        for group, total in totals
    ]
    assert topic_separation_score(list(documents.values()), topics) >= 0.7


def test_log_likelihood_beats_unigram_baseline_by_plausible_margin(
    spark, generated, documents
):
    (metrics,), counts = training.compute_training_log_likelihood(
        spark, generated
    ).collect(), get_top_terms(documents.values())
    assert metrics.token_count == sum(counts.values())
    unigram_log_likelihood = sum(
        count * math.log(count / metrics.token_count) for count in counts.values()
    )
    assert 0.6 <= metrics.log_likelihood / unigram_log_likelihood <= 0.95


@pytest.mark.parametrize(
    ("query", "size", "factor"),
    [(training.train_and_report, 10_000, 5), (training.train_and_publish, 100_000, 1)],
)
def test_top_topic_terms_have_above_average_frequency(
    spark, generated, documents, query, size, factor
):
    counts = get_top_terms(documents.values(), size)
    assert mean(
        counts[row.term] for row in query(spark, generated).collect()
    ) > factor * mean(counts.values())


def test_rebuilt_recommender_term_overlap_beats_random_baseline(
    spark, generated, tables
):
    vocabulary = get_top_terms(
        tables.terms(line) for (line,) in tables.rows(text.TRAINING_CORPUS_SQL)
    ).keys()
    requests, articles = (
        {
            key: terms
            for key, line in texts.items()
            if (terms := vocabulary & tables.terms(line).keys())
        }
        for texts in (tables.request_texts, tables.article_texts)
    )

    def mean_jaccard(pairs):
        return mean(
            len(requests[r] & articles[a]) / len(requests[r] | articles[a])
            for r, a in pairs
        )

    rows = recommendations.rebuild_recommender(spark, generated).collect()
    assert mean_jaccard(
        (row.request_id, row.neighbor_id) for row in rows
    ) >= 1.2 * mean_jaccard(product(requests, articles))
