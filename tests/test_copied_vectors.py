import numpy as np

from tests.memory import peak_bytes
from topicloom.kernels.spatial import ExactSearch


def test_search_over_duplicate_vectors_uses_no_extra_memory_and_breaks_ties_by_id():
    rng, results = np.random.default_rng(0), []
    distinct, queries = (
        rng.integers(0, 100_000, (count, 20), np.int32) for count in (8000, 2000)
    )
    duplicates = np.repeat(distinct[:20], 400, axis=0)
    ids = rng.permutation(8000)
    distance_bounds = np.full(2000, np.inf)
    distinct_search = ExactSearch(ids, distinct, 5)
    duplicate_search = ExactSearch(ids, duplicates, 5)
    assert peak_bytes(
        lambda: results.append(duplicate_search(queries, distance_bounds))
    ) < peak_bytes(lambda: distinct_search(queries, distance_bounds))
    for row in range(0, len(queries), 97):
        sq_distances = np.square(duplicates.astype(np.int64) - queries[row]).sum(axis=1)
        assert [hit["neighbor_id"] for hit in results[0][row].as_py()] == ids[
            np.lexsort((ids, sq_distances))[:5]
        ].tolist()
