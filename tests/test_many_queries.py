import numpy as np

from tests.memory import peak_bytes
from topicloom.kernels.spatial import ExactSearch


def test_peak_memory_grows_sublinearly_with_query_count():
    rng, results = np.random.default_rng(0), []
    vectors, queries = (
        rng.integers(0, 100_000, (count, 20), np.int32) for count in (600, 96_000)
    )
    search = ExactSearch(np.arange(600), vectors, 5)
    distance_bounds = np.full(len(queries), np.inf)
    baseline_bytes = peak_bytes(
        lambda: search(queries[:16_000], distance_bounds[:16_000])
    )
    assert (
        peak_bytes(lambda: results.append(search(queries, distance_bounds)))
        < 3 * baseline_bytes
    )
    for row in range(0, len(queries), 997):
        sq_distances = np.square(vectors.astype(np.int64) - queries[row]).sum(axis=1)
        assert [hit["neighbor_id"] for hit in results[0][row].as_py()] == np.argsort(
            sq_distances, stable=True
        )[:5].tolist()
