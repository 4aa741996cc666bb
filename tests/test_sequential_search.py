"""Check that each query in a sequential search sees the points upserted by earlier queries."""

import numpy as np
import pytest

from tests.compare import collect_column
from topicloom.operators import sequential_search


@pytest.mark.parametrize(("count", "window_level"), [(2300, None), (64, 2)])
def test_results_match_sequential_replay_with_bounded_group_count(
    spark, monkeypatch, count, window_level
):
    if window_level:
        monkeypatch.setattr(sequential_search, "_WINDOW_LEVEL", window_level)
    rng = np.random.default_rng(0)
    group_counts = []
    build_index = sequential_search.exact_index
    initial_points = list(enumerate(rng.integers(0, 6, (count // 4, 3)).tolist()))
    queries = [
        (position, int(rng.integers(count)), rng.integers(0, 6, 3).tolist())
        for position in range(count)
    ]

    def exact_index_spy(points, k):
        group_counts.append(points.select("group").distinct().count())
        return build_index(points, k)

    monkeypatch.setattr(sequential_search, "exact_index", exact_index_spy)
    result_df = sequential_search.search_in_turn(
        spark.createDataFrame(initial_points, "id long, vector array<int>").coalesce(2),
        spark.createDataFrame(queries, "at long, id long, vector array<int>").coalesce(
            2
        ),
        5,
        "at",
    )
    current_points = dict(initial_points)
    expected = []
    for _, point_id, vector in queries:
        ids = np.array(list(current_points))
        squared_distances = np.square(
            np.array(list(current_points.values())) - vector
        ).sum(axis=1)
        expected.append(ids[np.lexsort((ids, squared_distances))[:5]].tolist())
        current_points[point_id] = vector
    assert (
        collect_column(
            result_df.orderBy("at").select("neighbors.neighbor_id"), "neighbor_id"
        )
        == expected
    )
    assert group_counts[0] <= count / 2
