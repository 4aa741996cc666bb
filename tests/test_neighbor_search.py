import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal
from topicloom.functions.vectors import quantize
from topicloom.kernels.regions import BoxRegions, PivotRegions
from topicloom.kernels.spatial import NO_HITS, ExactSearch
from topicloom.limits import BROADCAST_BYTES, CELL_ROWS
from topicloom.operators import block_search
from topicloom.operators.cells import search_by_cell, with_top_hits
from topicloom.operators.exact_search import (
    BroadcastIndex,
    PartitionedIndex,
    ScanningIndex,
    exact_index,
)
from topicloom.operators.neighbors import as_points, knn_self_join, with_distance_from
from topicloom.operators.zorder import (
    ZOrderIndex,
    key_to_bit_string,
    find_key_neighbors,
    z_order_key,
)


def make_points_df(spark, vectors: dict):
    return as_points(
        spark.createDataFrame(vectors.items(), "key long, theta array<double>"),
        "key",
        "theta",
    )


def select_neighbor_ids(result_df):
    return result_df.select("id", "neighbors.neighbor_id")


def test_quantize_truncates_toward_zero(spark):
    assert spark.range(1).select(quantize(F.lit([0.29, 1.7e-4, -0.000019]))).first()[
        0
    ] == [28999, 17, -1]


@settings(deadline=None, database=None, max_examples=40)
@given(
    seed=st.integers(0, 1000),
    count=st.sampled_from([1, 4, 600, 3000]),
    dimensions=st.sampled_from([1, 2, 20]),
    spread=st.sampled_from([1, 3, 100_000]),
    offset=st.sampled_from([0, -99_000_000]),
)
def test_tree_search_matches_brute_force(seed, count, dimensions, spread, offset):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        offset + rng.integers(spread, size=(num_rows, dimensions))
        for num_rows in (count, 30)
    )
    ids = rng.permutation(count)
    results = ExactSearch(ids, vectors.astype(np.int32), 5)(
        queries.astype(np.int32), np.full(30, np.inf)
    )
    for query, hits in zip(queries, results.to_pylist()):
        expected = sorted(
            zip(np.square(vectors - query).sum(axis=1).tolist(), ids.tolist())
        )[:5]
        assert [
            (hit["high"] * 2**32 + hit["low"], hit["neighbor_id"]) for hit in hits
        ] == expected


def test_index_is_broadcast_only_within_size_threshold(spark, configure):
    points_df = make_points_df(spark, {key: [key / 10, 0.5] for key in range(10)})
    assert isinstance(exact_index(points_df, 5), BroadcastIndex)
    configure(BROADCAST_BYTES.key, 50)
    assert isinstance(exact_index(points_df, 5), ScanningIndex)


class TestExactSearch:
    @pytest.fixture(params=[exact_index, ScanningIndex, PartitionedIndex])
    def build_index(self, request, configure):
        configure(CELL_ROWS.key, 40 if request.param is PartitionedIndex else 1000)
        return request.param

    def test_self_join_handles_many_duplicate_vectors(self, spark, build_index):
        rng = np.random.default_rng(5)
        vectors = {
            key: rng.dirichlet([0.3] * 4).tolist() if key % 3 else [0.25] * 4
            for key in range(450)
        }
        expected = [
            (
                key,
                [
                    neighbor
                    for neighbor in brute_force.find_nearest_ids(vector, vectors, 6)
                    if neighbor != key
                ][:5],
            )
            for key, vector in vectors.items()
        ]
        assert_rows_equal(
            select_neighbor_ids(
                knn_self_join(make_points_df(spark, vectors), 5, build_index)
            ),
            expected,
        )

    def test_distances_beyond_64_bits_are_ranked_exactly(self, spark, build_index):
        large_coords = [1000.0] * 400
        vectors = {
            1: [*large_coords, 0.000035],
            2: [*large_coords, 0.000015],
            3: [*large_coords, 0.000025],
            4: [*large_coords, -0.000015],
        }
        query_df = make_points_df(spark, {0: [*(-x for x in large_coords), 0.0]})
        assert_rows_equal(
            select_neighbor_ids(
                build_index(make_points_df(spark, vectors), 3).search(query_df)
            ),
            [(0, [2, 4, 3])],
        )


@pytest.mark.parametrize(
    "build_index", [exact_index, ScanningIndex, PartitionedIndex, ZOrderIndex]
)
class TestEveryIndex:
    @pytest.mark.parametrize("count", [0, 3, 10])
    def test_search_is_exact_for_small_archive(self, spark, build_index, count):
        vectors = {key: [key % 4 / 4, key % 3 / 3] for key in range(count)}
        queries = {1: [0.5, 0.5], 2: [0.0, 1.0]}
        result_df = build_index(make_points_df(spark, vectors), 5).search(
            make_points_df(spark, queries)
        )
        expected = [
            (key, brute_force.find_nearest_ids(query, vectors))
            for key, query in queries.items()
        ]
        assert_rows_equal(select_neighbor_ids(result_df), expected)

    def test_queries_match_only_points_in_same_group(self, spark, build_index):
        rows = [(key, [key / 20], [1, 2, None][key % 3]) for key in range(9)] + [
            (9, [0.5], 3)
        ]
        points_df = as_points(
            spark.createDataFrame(rows, ["key", "theta", "app"]),
            "key",
            "theta",
            F.col("app"),
        )
        result_df = build_index(points_df.filter("key < 6"), 5).search(
            points_df.filter("key >= 6")
        )
        assert_rows_equal(
            select_neighbor_ids(result_df), [(6, [3, 0]), (7, [4, 1]), (8, []), (9, [])]
        )

    def test_empty_query_set_returns_no_rows(self, spark, build_index):
        assert (
            not build_index(make_points_df(spark, {1: [0.5]}), 5)
            .search(make_points_df(spark, {}))
            .collect()
        )

    def test_search_raises_on_dimension_mismatch(self, spark, build_index):
        with pytest.raises(Exception, match="differ in length"):
            build_index(make_points_df(spark, {1: [0.5, 0.5]}), 5).search(
                make_points_df(spark, {1: [0.5]})
            ).collect()


def test_second_search_reuses_trees_without_rereading_points(spark):
    index = ScanningIndex(
        make_points_df(spark, {key: [key / 10] for key in range(10)}), 1
    )
    assert_rows_equal(
        select_neighbor_ids(index.search(make_points_df(spark, {1: [0.31]}))),
        [(1, [3])],
    )
    index._points = index._points.filter(
        F.raise_error("the points were read again").isNull()
    )
    assert_rows_equal(
        select_neighbor_ids(index.search(make_points_df(spark, {2: [0.69]}))),
        [(2, [7])],
    )


@pytest.mark.parametrize(
    ("clusters", "most_visits"), [(1, 4), (4, 2)], ids=["one cloud", "clusters"]
)
def test_dense_vectors_are_shuffled_as_few_packed_matrices(
    spark, configure, monkeypatch, clusters, most_visits
):
    rng = np.random.default_rng(0)
    centroids = 2 * rng.normal(size=(clusters, 64))
    vectors = dict(
        enumerate(
            (rng.normal(size=(600, 64)) + centroids[np.arange(600) % clusters]).tolist()
        )
    )
    queries = {key: vectors[key] for key in range(100)}
    batch_sizes = []
    original_pack = block_search._parcels

    def record_batch_sizes(*args):
        batch_sizes.extend(
            num_rows for (num_rows,) in original_pack(*args).select("rows").collect()
        )
        return original_pack(*args)

    monkeypatch.setattr(block_search, "_parcels", record_batch_sizes)
    configure(CELL_ROWS.key, 20)
    configure(BROADCAST_BYTES.key, 160 * 64 * 4)
    result_df = PartitionedIndex(make_points_df(spark, vectors), 5).search(
        make_points_df(spark, queries).coalesce(1)
    )
    assert_rows_equal(
        select_neighbor_ids(result_df),
        [
            (key, brute_force.find_nearest_ids(query, vectors))
            for key, query in queries.items()
        ],
    )
    assert len(batch_sizes) <= 8 and sum(batch_sizes) <= most_visits * len(queries)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 1000),
    st.sampled_from([1, 3, 30]),
    st.sampled_from([2, 100_000]),
    st.sampled_from([0, 99_000_000]),
)
def test_pruning_keeps_regions_with_vectors_within_search_radius(
    seed, dimensions, spread, offset
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        offset + rng.integers(spread, size=(num_rows, dimensions))
        for num_rows in (300, 30)
    )
    sq_distances = np.square(queries[:, None] - vectors).sum(axis=2)
    distance_bounds = np.sort(sq_distances, axis=1)[:, 3]
    pivot_regions = PivotRegions(vectors, 20)
    cell_ids = np.unique(cells := pivot_regions.home_of(vectors))
    corners = (
        np.array([agg_fn(vectors[cells == cell], axis=0) for cell in cell_ids])
        for agg_fn in (np.min, np.max)
    )
    for regions in (pivot_regions, BoxRegions(*corners, cell_ids)):
        visited = cells == (query_cells := regions.home_of(queries))[:, None]
        for cell, query_indices in regions.reached(
            queries, distance_bounds.astype(float), query_cells
        ):
            visited[query_indices] |= cells == cell
        assert visited[sq_distances <= distance_bounds[:, None]].all()


def test_with_distance_from_raises_on_dimension_mismatch(spark):
    with pytest.raises(Exception, match="differ in length"):
        with_distance_from(make_points_df(spark, {1: [0.5, 0.5]}), [0.5]).collect()


def test_skewed_cell_is_split_on_both_query_and_index_sides(spark):
    skewed_df = make_points_df(spark, {key: [key / 1000] for key in range(200)})
    skewed_df = skewed_df.withColumns({"cells": F.lit([0]), "reach": F.lit(np.inf)})

    def report_slice_sizes(queries, points):
        hit = {
            "high": len(queries),
            "low": len(points),
            "neighbor_id": min(points["id"].to_pylist()),
        }
        return pa.array([[hit]] * len(queries), NO_HITS.type)

    for row in with_top_hits(
        skewed_df,
        search_by_cell(skewed_df, skewed_df, report_slice_sizes, slice_rows=40),
        k=100,
    ).collect():
        assert sum(hit.low for hit in row.hits) == 200
        assert max(max(hit.high, hit.low) for hit in row.hits) < 60


@pytest.mark.parametrize(
    ("vector", "bits", "digits"),
    [([2, 6], 3, "011100"), ([3], 4, "0011"), ([1, 1], 3, "000011")],
)
def test_z_order_key_interleaves_most_significant_bits_first(
    spark, vector, bits, digits
):
    assert (
        spark.range(1)
        .select(key_to_bit_string(z_order_key(F.lit(vector), bits), len(digits)))
        .first()[0]
        == digits
    )


def test_z_order_key_rejects_negative_coordinates(spark):
    with pytest.raises(Exception, match="coordinates from 0"):
        spark.range(1).select(z_order_key(F.lit([-1]))).collect()


@pytest.mark.usefixtures("many_partitions")
def test_key_neighbor_window_shifts_at_range_boundaries(spark):
    points_df = make_points_df(spark, {key: [key / 16] for key in range(1, 11)})
    queries_df = make_points_df(spark, {key: [key / 16] for key in (0, 5, 10, 11)})
    windows = {0: [1, 2, 3, 4], 5: [3, 4, 5, 6], 10: [7, 8, 9, 10], 11: [7, 8, 9, 10]}
    expected = [
        (
            key,
            neighbor,
            "below" if neighbor < key else "above",
            abs(key - neighbor) / 16,
        )
        for key, window in windows.items()
        for neighbor in window
    ]
    assert_rows_equal(find_key_neighbors(queries_df, points_df, per_side=2), expected)
