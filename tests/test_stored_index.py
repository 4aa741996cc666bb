"""Check that stored indexes match brute-force search, skip unneeded data, and rewrite only affected cells."""

from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, physical_plan
from tests.test_neighbor_search import select_neighbor_ids, make_points_df
from topicloom.limits import BROADCAST_ROWS, CELL_ROWS
from topicloom.operators import stored_index
from topicloom.operators.key_index import KeyIndex
from topicloom.operators.stored_index import SearchIndex
from topicloom.operators.zorder import find_key_neighbors
from topicloom.sources.parts import PartedFolder

TOPICS, STOCK = 4, [0.25] * 4


def mixtures(keys, seed):
    rng = np.random.default_rng(seed)
    return {key: rng.dirichlet([0.3] * TOPICS).tolist() for key in keys}


ARCHIVE = mixtures(range(600), 0) | dict.fromkeys(range(600, 1000), STOCK)
QUERIES = mixtures(range(40), 1) | {40: STOCK, 41: ARCHIVE[7]}


def make_articles_df(spark, articles):
    rows = [(key, key % 3 or None, theta) for key, theta in articles.items()]
    return spark.createDataFrame(
        rows, "articleid long, appid long, theta array<double>"
    ).coalesce(2)


def make_ids_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "articleid long").coalesce(1)


def assert_snapshot_matches(spark, snapshot, articles):
    assert_rows_equal(
        snapshot.articles().drop("cell"),
        [(key, key % 3 or None, theta) for key, theta in articles.items()],
    )
    expected = [
        (key, brute_force.find_nearest_ids(query, articles))
        for key, query in QUERIES.items()
    ]
    assert_rows_equal(
        select_neighbor_ids(
            snapshot.searcher(5).search(make_points_df(spark, QUERIES))
        ),
        expected,
    )


@pytest.fixture
def index(spark, configure, output):
    configure(CELL_ROWS.key, 25)
    SearchIndex(spark, output).build(
        make_articles_df(spark, ARCHIVE | {-1: [0.0] * TOPICS, -2: [1.0], -3: None}),
        TOPICS,
    )
    return SearchIndex(spark, output)


@pytest.fixture
def opened(monkeypatch):
    """Record the paths of all parts read after this fixture is set up."""
    paths, read_parts = set(), PartedFolder.read_parts

    def read_parts_spy(folder, requested_paths, schema):
        paths.update(requested_paths := list(requested_paths))
        return read_parts(folder, requested_paths, schema)

    monkeypatch.setattr(PartedFolder, "read_parts", read_parts_spy)
    return paths


def test_snapshots_match_brute_force_after_upserts_and_deletes(spark, index, configure):
    initial_snapshot = index.current()
    # The upserts include a dense cluster in one corner, updates to existing articles, and outliers outside every bounding box.
    dense_cluster = {
        key: [0.9 + x / 10, 0.0, y / 10, 0.0]
        for key, (x, y, *_) in mixtures(range(2000, 2200), 2).items()
    }
    upserts = (
        dense_cluster
        | mixtures([*range(0, 600, 9), 600, 601], 3)
        | {3000: [1.0] * TOPICS}
    )
    index.merge(make_articles_df(spark, upserts))
    merged_snapshot = index.current()
    deleted_ids = {*range(0, 1000, 2), 3000}
    index.withdraw(make_ids_df(spark, [*deleted_ids, 0, None, 9999]))
    remaining = {
        key: theta
        for key, theta in (ARCHIVE | upserts).items()
        if key not in deleted_ids
    }

    assert_snapshot_matches(spark, initial_snapshot, ARCHIVE)
    assert_snapshot_matches(spark, merged_snapshot, ARCHIVE | upserts)
    assert_snapshot_matches(spark, index.current(), remaining)
    assert max(cell.rows for cell in merged_snapshot.cells) < 75
    configure(BROADCAST_ROWS.key, 0)
    assert_snapshot_matches(spark, index.current(), remaining)


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["few queries", "many queries"]
)
def test_search_on_reopened_index_prunes_cells_and_writes_no_files(
    spark, index, opened, configure, broadcast_rows
):
    configure(BROADCAST_ROWS.key, broadcast_rows)
    snapshot = index.current()
    queries = {1: ARCHIVE[7], 2: STOCK}
    files_before = set(Path(snapshot.folder.path).rglob("*"))
    result_df = select_neighbor_ids(
        snapshot.searcher(2).search(make_points_df(spark, queries))
    )
    assert_rows_equal(
        result_df,
        [
            (key, brute_force.find_nearest_ids(query, ARCHIVE, 2))
            for key, query in queries.items()
        ],
    )
    duplicate_vector_paths = {
        cell.path
        for cell in snapshot.cells
        if cell.lows == cell.highs == brute_force.quantize(STOCK)
    }
    assert (
        len(duplicate_vector_paths) == 8 and len(opened & duplicate_vector_paths) == 2
    )
    assert len(opened) < len(snapshot.cells) / 4
    assert set(Path(snapshot.folder.path).rglob("*")) == files_before


def test_upserts_and_deletes_are_idempotent_and_rewrite_only_affected_cells(
    spark, index, output
):
    def apply_and_get_replaced_paths(operation, df):
        paths_before = {cell.path for cell in index.current().cells}
        operation(df)
        return paths_before - {cell.path for cell in index.current().cells}

    updates = {7: ARCHIVE[8]}
    replaced_paths = [
        apply_and_get_replaced_paths(index.merge, make_articles_df(spark, updates))
        for _ in range(2)
    ]
    replaced_paths += [
        apply_and_get_replaced_paths(index.withdraw, make_ids_df(spark, [9]))
        for _ in range(2)
    ]
    assert list(map(len, replaced_paths)) == [2, 1, 1, 0]
    assert_snapshot_matches(
        spark,
        index.current(),
        {key: theta for key, theta in (ARCHIVE | updates).items() if key != 9},
    )
    expected_superseded = sorted(
        f"{output}/{path}" for paths in replaced_paths for path in paths
    )
    assert PartedFolder(spark, output).superseded_paths() == expected_superseded


def test_interrupt_after_writing_cells_preserves_previous_version(
    spark, index, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    cells_before = index.current().cells
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(stored_index, "_describe", raise_interrupt)
        index.merge(make_articles_df(spark, {7: STOCK}))
    assert index.current().cells == cells_before
    index.merge(make_articles_df(spark, {8: STOCK}))
    assert_snapshot_matches(spark, index.current(), ARCHIVE | {8: STOCK})


def test_index_supports_empty_build_and_deleting_all_articles(spark, output):
    index = SearchIndex(spark, output)
    articles = mixtures(range(3), 4)
    with pytest.raises(FileNotFoundError):
        index.current()
    index.build(make_articles_df(spark, {}), TOPICS)
    index.merge(make_articles_df(spark, articles))
    assert_snapshot_matches(spark, index.current(), articles)
    assert not index.current().searcher(5).search(make_points_df(spark, {})).collect()
    index.withdraw(make_ids_df(spark, articles))
    assert_snapshot_matches(spark, index.current(), {})


class TestKeyIndex:
    @pytest.mark.parametrize(
        ("count", "page_rows"), [(0, 7), (3, 7), (700, 1), (700, 7)]
    )
    def test_lookups_match_sort_based_search(
        self, spark, configure, output, count, page_rows
    ):
        configure(CELL_ROWS.key, page_rows)
        points_df = make_points_df(spark, {key: ARCHIVE[key] for key in range(count)})
        queries_df = make_points_df(
            spark,
            QUERIES
            | {50: [0.0] * TOPICS, 51: [1.0] * TOPICS}
            | dict.fromkeys([52, 53], STOCK),
        )
        KeyIndex(spark, output).write(points_df)
        assert_rows_equal(
            KeyIndex(spark, output).neighbors(queries_df, 3),
            find_key_neighbors(queries_df, points_df, 3).collect(),
        )

    def test_lookup_pushes_down_rank_filter_and_avoids_global_sort(
        self, spark, configure, output
    ):
        configure(CELL_ROWS.key, 10)
        KeyIndex(spark, output).write(
            make_points_df(spark, {key: [key / 128] for key in range(100)})
        )
        neighbors_df = KeyIndex(spark, output).neighbors(
            make_points_df(spark, {0: [55 / 128]}), 1
        )
        configure("spark.sql.maxMetadataStringLength", 1000)
        plan = physical_plan(neighbors_df)
        assert (
            "GreaterThanOrEqual(z_rank,48), LessThanOrEqual(z_rank,62)" in plan
            and "rangepartitioning" not in plan
        )
        assert_rows_equal(
            neighbors_df.select("neighbor_id", "side"), [(54, "below"), (55, "above")]
        )
        assert (
            not KeyIndex(spark, output)
            .neighbors(make_points_df(spark, {}), 1)
            .collect()
        )
