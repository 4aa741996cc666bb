import numpy as np

from tests.memory import peak_bytes
from topicloom.kernels.zcurve import search_along_curve


def test_zorder_search_peak_memory_is_under_twice_result_size():
    rng, results = np.random.default_rng(0), []
    vectors, queries = (
        rng.integers(0, 100_000, (count, 20), np.int32) for count in (500, 60_000)
    )
    args = np.arange(500), vectors, 1, 5, 10
    assert (
        peak_bytes(lambda: results.append(search_along_curve(queries, *args)))
        < 2 * results[0].nbytes
    )
    assert results[0][::997] == search_along_curve(queries[::997], *args)
