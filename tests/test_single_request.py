"""Check that a single query uses one scan and returns the same results as an indexed search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_column, physical_plan
from topicloom.jobs.recommending import recommend_for_article
from topicloom.operators import recommendation
from topicloom.operators.exact_search import SingleScan
from topicloom.operators.neighbors import as_points


def make_points_df(spark, rows):
    return as_points(
        spark.createDataFrame(rows, "key long, app long, theta array<double>"),
        "key",
        "theta",
        F.col("app"),
    )


@pytest.mark.parametrize("app", [0, 1, 2, None])
def test_scan_finds_nearest_neighbors_within_group_and_breaks_ties_by_lowest_id(
    spark, app
):
    vectors = np.random.default_rng(3).integers(-2, 3, (200, 3)) / 2
    rows = [
        ((1 << 40) - i, int(i < 3), theta) for i, theta in enumerate(vectors.tolist())
    ]
    query_vector = [0.25, 0.0, -1.0]
    result_df = SingleScan(make_points_df(spark, rows), 5).search(
        make_points_df(spark, [(1 << 41, app, query_vector)])
    )

    expected = sorted(
        (np.square(np.subtract(theta, query_vector)).sum(), key)
        for key, point_app, theta in rows
        if point_app == app
    )[:5]
    (neighbors,) = collect_column(result_df, "neighbors")
    assert [neighbor.neighbor_id for neighbor in neighbors] == [
        key for _, key in expected
    ]
    assert [neighbor.distance**2 for neighbor in neighbors] == pytest.approx(
        [squared_distance for squared_distance, _ in expected]
    )
    assert app is None or "TakeOrderedAndProject" in physical_plan(result_df)


@pytest.mark.parametrize("count", [0, 2])
def test_scan_requires_exactly_one_query(spark, count):
    points_df = make_points_df(spark, [(key, 0, [0.5]) for key in range(count)])
    with pytest.raises(ValueError, match="exactly one"):
        SingleScan(points_df, 5).search(points_df)


def test_single_article_response_matches_batch_without_building_index(
    inputs, monkeypatch
):
    requests_df = inputs.read("article_requests")
    keywords_df = inputs.read("topic_keywords")
    responses_df = inputs.recommender().responses(
        requests_df.withColumn("html", F.col("content")), keywords_df
    )
    expected = responses_df.filter("response IS NOT NULL").orderBy("request_id").take(2)

    monkeypatch.delattr(recommendation, "exact_index")
    recommender = inputs.recommender()
    assert len(expected) == 2
    for row in expected:
        assert (
            recommend_for_article(
                recommender, keywords_df, row.articleid, row.appid, row.html
            )
            == row.response
        )
    assert recommend_for_article(recommender, keywords_df, 1, None, "<p></p>") is None
