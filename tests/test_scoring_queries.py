"""Check queries that apply the stored model against row-by-row reference inference and search."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal
from topicloom.plans import quality, reading, recommendations, scoring, streams, topics


def article_weights(tables, skipped=()):
    return [
        (article_id, topic, app_id, weight)
        for article_id, app_id, _ in tables.rows(reading.ARTICLES_WITH_CONTENT_SQL)
        if article_id not in skipped
        for topic, weight in enumerate(tables.mixture(tables.article_texts[article_id]))
    ]


def get_distinct_requests(tables):
    return tables.rows(
        "SELECT DISTINCT request_id, articleid, appid FROM article_requests"
    )


def test_index_history(spark, folder, tables):
    expected = [
        (*line_key, topic, article_id, weight)
        for line_key, (article_id, text) in tables.history.items()
        for topic, weight in enumerate(tables.mixture(text))
    ]
    assert_rows_equal(scoring.index_history(spark, folder), expected)


def test_stored_model_fit(spark, folder, tables):
    probabilities = tables.weights / tables.weights.sum(axis=1, keepdims=True)

    def compute_fit_metrics(text):
        counts = tables.known(text)
        theta = tables.mixture(text)
        log_likelihood = sum(
            count * math.log(probabilities[:, term] @ theta)
            for term, count in counts.items()
        )
        return sum(counts.values()), (
            log_likelihood / sum(counts.values()) if counts else None
        )

    expected = [
        (*line_key, article_id, *compute_fit_metrics(text))
        for line_key, (article_id, text) in tables.history.items()
    ]
    assert_rows_equal(scoring.evaluate_stored_model_fit(spark, folder), expected)


def test_score_articles_to_table(spark, folder, tables):
    assert_rows_equal(
        scoring.score_articles_to_table(spark, folder), article_weights(tables)
    )


def test_index_missing_articles(spark, folder, tables):
    indexed_ids = {
        article_id
        for (article_id,) in tables.rows(
            f"SELECT articleid FROM ({reading.MIXTURE_LINES_SQL})"
        )
    }
    assert_rows_equal(
        scoring.index_missing_articles(spark, folder),
        article_weights(tables, skipped=indexed_ids),
    )


def test_related_articles(spark, folder, tables):
    expected = [
        (
            request_id,
            article_id,
            (related := tables.related(request_id)) and f"{{{article_id}:{related}}}",
        )
        for request_id, article_id, _ in get_distinct_requests(tables)
    ]
    assert_rows_equal(recommendations.find_related_articles(spark, folder), expected)


def test_batch_and_stream_recommendations(spark, folder, tables):
    expected = [
        (*request, tables.response(request[0]))
        for request in get_distinct_requests(tables)
    ]
    assert_rows_equal(recommendations.recommend_with_keywords(spark, folder), expected)
    expected_without_app = [
        (request_id, article_id, response)
        for request_id, article_id, _, response in expected
    ]
    assert_rows_equal(
        streams.stream_recommendations(spark, folder), expected_without_app
    )


def test_stream_index_updates(spark, folder, tables):
    versions = tables.rows(
        "SELECT articleid, request_id FROM article_requests WHERE content IS NOT NULL "
        "ORDER BY sent_at NULLS FIRST, request_id"
    )
    expected = [
        (article_id, topic, request_id, weight)
        for article_id, request_id in dict(versions).items()
        for topic, weight in enumerate(tables.mixture(tables.request_texts[request_id]))
    ]
    assert_rows_equal(streams.stream_index_updates(spark, folder), expected)


def test_stream_topic_trends_use_utc_dates_regardless_of_session_time_zone(
    spark, folder, tables, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    mixtures_by_day = defaultdict(list)
    request_dates_sql = "SELECT DISTINCT request_id, make_timestamp(epoch_us(sent_at))::DATE FROM article_requests"
    for request_id, day in tables.rows(request_dates_sql):
        if day and any(
            theta := tables.mixture(tables.request_texts.get(request_id, ""))
        ):
            mixtures_by_day[day].append(theta)
    expected = [
        (
            day,
            topic,
            len(thetas),
            int((np.argmax(thetas, axis=1) == topic).sum()),
            float(mean),
        )
        for day, thetas in mixtures_by_day.items()
        for topic, mean in enumerate(np.mean(thetas, axis=0))
    ]
    assert_rows_equal(streams.stream_topic_trends(spark, folder), expected)


def test_published_topic_tables_match_top_terms(spark, folder, tables):
    published = topics.publish_topic_tables(spark, folder).collect()
    assert sorted(row.id for row in published) == list(range(20))
    top_terms = tables.rows(topics.TOP_TERMS_SQL)
    for row in published:
        ranked = sorted(entry for entry in top_terms if entry[0] == row.id)
        *_, terms, weights = zip(*ranked)
        terms_match = re.fullmatch(
            ",".join(rf"\({re.escape(term)},([^,()]+)\)" for term in terms), row.terms
        )
        assert tuple(map(float, terms_match.groups())) == pytest.approx(
            weights, rel=1e-9
        )
        assert (row.keywords, row.memo) == (",".join(terms[:5]), None)


def test_responses_reflect_archive_updates_from_earlier_requests(spark, folder, tables):
    assert_rows_equal(
        streams.stream_recommend_and_index(spark, folder), tables.responses_in_turn()[0]
    )


def test_audit_compares_stored_and_recomputed_mixtures(spark, folder, tables):
    source_ids = {
        article_id for (article_id,) in tables.rows("SELECT articleid FROM articles")
    }
    expected = []
    for article_id in source_ids | tables.archive.keys():
        stored, recomputed = tables.archive.get(article_id, []), tables.mixture(
            tables.article_texts.get(article_id, "")
        )
        old_topic, new_topic = (
            int(np.argmax(theta)) if any(theta) else None
            for theta in (stored, recomputed)
        )
        status_checks = dict(
            orphaned=article_id not in source_ids,
            unscorable=new_topic is None,
            missing=old_topic is None,
            changed=old_topic != new_topic,
        )
        distance = (
            None
            if None in (old_topic, new_topic)
            else brute_force.distance(stored, recomputed)
        )
        expected.append(
            (
                article_id,
                next(filter(status_checks.get, status_checks), "same"),
                old_topic,
                new_topic,
                distance,
            )
        )
    assert_rows_equal(quality.audit_index(spark, folder), expected)


def test_split_half_evaluation_matches_brute_force(spark, folder, tables):
    token_counts = {}
    first_halves = {}
    second_halves = {}
    expected = []
    for article_id, line in dict(
        entry for _, entry in sorted(tables.history.items())
    ).items():
        if len(known_tokens := list(filter(tables.known, line.split(" ")))) >= 2:
            token_counts[article_id], mid = len(known_tokens), len(known_tokens) // 2
            first_halves[article_id], second_halves[article_id] = (
                tables.mixture(" ".join(part))
                for part in (known_tokens[:mid], known_tokens[mid:])
            )
    for article_id, query in first_halves.items():
        neighbor_ids = brute_force.find_nearest_ids(query, second_halves)
        rank = (
            neighbor_ids.index(article_id) + 1 if article_id in neighbor_ids else None
        )
        expected.append(
            (
                article_id,
                token_counts[article_id],
                neighbor_ids[0],
                rank,
                brute_force.distance(query, second_halves[article_id]),
            )
        )
    assert_rows_equal(quality.evaluate_recommender(spark, folder), expected)
