import numpy as np

from tests.compare import assert_rows_equal
from tests.llm.made_up import reference_components
from topicloom.llm import embedding_duplicates
from topicloom.llm.embedding_duplicates import SmallWorldIndex
from topicloom.llm.kernels.range_search import RangeSearch
from topicloom.llm.kernels.small_world import SmallWorld

SCHEMA = "vec_id long, embedding array<double>"
COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_graph_reaches_90_percent_recall_after_serialization_round_trip():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3000, 24)))
    queries = l2_normalize(rng.normal(size=(200, 24)))
    graph = SmallWorld.build(vectors, 16, 48)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    approx_ids, _ = SmallWorld.from_rows(vectors, 16, graph.to_rows()).search(
        queries, 48
    )
    assert all(len(set(approx)) == 48 for approx in approx_ids)
    exact_ids = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                len(set(approx[:10]) & set(exact))
                for approx, exact in zip(approx_ids, exact_ids)
            ]
        )
        >= 9
    )


def test_near_duplicate_vectors_remain_reachable():
    rng = np.random.default_rng(0)
    original = rng.normal(size=(1, 64))
    vectors = l2_normalize(
        np.vstack([original, original + rng.normal(0, 0.08, (300, 64))])
    )
    neighbor_ids, _ = SmallWorld.build(vectors, 16, 48).search(vectors[:20], 128)
    assert (neighbor_ids >= 0).all()


def test_beam_widens_to_meet_target_recall_or_falls_back_to_full_scan():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1500, 48)))
    queries = l2_normalize(vectors[:500] + rng.normal(0, 0.03, (500, 48)))
    search = RangeSearch(SmallWorld.build(vectors, 6, 24), vectors, 0.95)
    beam, recall = search.audited_beam(queries, 2, 0.95)
    assert (
        beam > 2
        and recall >= 0.95
        and search.recall(queries, beam) >= 0.9 > search.recall(queries, 2)
    )

    edgeless_search = RangeSearch(
        SmallWorld.unlinked(vectors[:100], 6), vectors[:100], 0.95
    )
    assert edgeless_search.audited_beam(queries, 2, 0.95) == (None, 1.0)
    assert edgeless_search.groups(queries[:100], None).tolist() == [*range(100)] * 2


def test_each_partition_receives_its_graph_once_before_queries(spark):
    packs_df = spark.range(20).selectExpr(
        "8 dimensions", "20 shards", "int(id) shard", "0 part", "x'01' links"
    )
    partitioned_df = embedding_duplicates._distribute_to_graphs(packs_df)
    partitioned_df = partitioned_df.selectExpr(
        "spark_partition_id()", "shard", "links IS NOT NULL"
    )
    expected = (
        [(graph, graph, True), *((graph, shard, False) for shard in range(20))]
        for graph in range(20)
    )
    assert partitioned_df.collect() == [row for rows in expected for row in rows]


def test_edges_and_components_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_PACK_ENTRIES", 32 * 150)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 32))
    cluster = base_vectors[0] + rng.normal(0, 0.2, (250, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    perturbed = base_vectors[:80] + rng.normal(0, 0.3, (80, 32))
    duplicates = np.tile(base_vectors[1], (100, 1))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, chain, perturbed, duplicates, 3 * perturbed[:9]]
        )
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]
    index = SmallWorldIndex(shard_rows=500, min_shards=1, block_rows=100)
    result_df = index.components(table(enumerate(vectors.tolist()), SCHEMA))
    assert_rows_equal(
        result_df.selectExpr(*COLUMNS, "audit_recall >= 0.95"),
        [(*row, True) for row in expected],
    )


def test_invalid_vectors_are_isolated_and_null_or_duplicate_ids_match_normally(table):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (24, [2.0]), (None, None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, 24)] + [
        (None, 0, None, False)
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows_equal(
        SmallWorldIndex(min_shards=2).components(table(rows, SCHEMA)).select(COLUMNS),
        expected,
    )


def test_empty_input_returns_no_components(table):
    assert SmallWorldIndex().components(table([], SCHEMA)).collect() == []
