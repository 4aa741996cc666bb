import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import from_matrix
from topicloom.operators.exact_search import ScanningIndex


def test_scan_yields_bounded_batches_for_many_queries(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.integers(0, 100_000, (count, 3), np.int32) for count in (50, 40_000)
    )
    rows = [(point_id, 0, vector) for point_id, vector in enumerate(vectors.tolist())]
    index = ScanningIndex(
        spark.createDataFrame(rows, "id long, group long, vector array<int>").coalesce(
            1
        ),
        2,
    )
    ids = np.arange(len(query_vectors))
    queries = pa.table(
        {
            "id": ids,
            "group": 0 * ids,
            "vector": from_matrix(query_vectors),
            "reach": np.full(len(ids), np.inf),
        }
    )

    # Run the mapInArrow function on the driver to inspect its batches before Spark merges or splits them.
    tree_batches = index._trees.toArrow().to_batches()
    monkeypatch.setattr(
        index._trees, "mapInArrow", lambda scan, _: list(scan(iter(tree_batches)))
    )
    batches = index._scan(queries)

    assert max(map(len, batches)) < len(query_vectors) / 2
    results = pa.Table.from_batches(batches).sort_by("id")
    squared_distances = np.square(
        query_vectors[:, None].astype(np.int64) - vectors
    ).sum(axis=2)
    assert results["id"].to_pylist() == ids.tolist()
    neighbor_ids = [
        [hit["neighbor_id"] for hit in hits] for hits in results["hits"].to_pylist()
    ]
    assert (
        neighbor_ids
        == np.argsort(squared_distances, axis=1, kind="stable")[:, :2].tolist()
    )
