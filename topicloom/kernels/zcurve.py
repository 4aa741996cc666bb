"""Bit-interleaved (z-order) keys and approximate nearest neighbour search along the z-order curve."""

import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import require_equal_lengths
from topicloom.kernels.spatial import rank_pairs

# The step is the coordinate range divided by the golden ratio, which distributes the shifts evenly.
_SHIFT_STEP, _SHIFT_RANGE = 61_803, 100_000
_SHIFTED_BITS = (2 * _SHIFT_RANGE).bit_length()

_QUERIES_PER_STEP = 4096


def z_order_keys(vectors: np.ndarray, num_bits: int) -> np.ndarray:
    """Interleave each vector's coordinate bits into a byte string, most significant bit first."""
    if vectors.min() < 0 or vectors.max() >= 1 << num_bits:
        raise ValueError(
            f"z-order keys need coordinates from 0 to {(1 << num_bits) - 1}"
        )
    bit_planes = np.empty((len(vectors), num_bits, vectors.shape[1]), bool)
    for level in range(num_bits):
        np.not_equal(
            vectors & (1 << (num_bits - 1 - level)), 0, out=bit_planes[:, level]
        )
    packed = np.packbits(bit_planes.reshape(len(vectors), -1), axis=1)
    return packed.view(f"S{packed.shape[1]}").ravel()


def shifted_z_order_keys(
    vectors: np.ndarray, shift_index: int, ids: np.ndarray | None = None
) -> np.ndarray:
    """Shift quantized mixtures and compute their z-order keys. A ``shift_index`` of 0 applies no shift.

    The ``ids`` of stored vectors are appended to break ties. A query has no ID, so it sorts before
    every stored vector with the same key.
    """
    shift = (
        _SHIFT_STEP * shift_index * np.arange(1, vectors.shape[1] + 1) % _SHIFT_RANGE
    )
    keys = z_order_keys(vectors + shift.astype(vectors.dtype), _SHIFTED_BITS)
    composite_keys = np.zeros(len(keys), [("key", keys.dtype), ("id", ">u8")])
    composite_keys["key"] = keys
    if ids is not None:
        composite_keys["id"] = ids.view(np.uint64) ^ np.uint64(1 << 63)
    return composite_keys.view(f"S{composite_keys.itemsize}")


def search_along_curve(
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    shift_index: int,
    window_radius: int,
    k: int,
) -> pa.ListArray:
    """Return each query's ``k`` nearest neighbours within a window on one shifted z-order curve.

    The window covers ``window_radius`` vectors on each side. If one side has fewer, the other is extended.
    """
    require_equal_lengths(queries.shape[1], vectors.shape[1])
    keys = shifted_z_order_keys(vectors, shift_index, ids)
    sort_indices = np.argsort(keys)
    window_size = min(2 * window_radius, len(keys))
    keys, neighbours = keys[sort_indices], []
    for query_batch in np.array_split(queries, len(queries) // _QUERIES_PER_STEP + 1):
        positions = np.searchsorted(
            keys, shifted_z_order_keys(query_batch, shift_index)
        )
        windows = np.clip(positions - window_radius, 0, len(keys) - window_size)[
            :, None
        ] + np.arange(window_size)
        query_indices = np.repeat(np.arange(len(query_batch)), window_size)
        neighbours.append(
            rank_pairs(
                query_batch,
                query_indices,
                sort_indices[windows.ravel()],
                ids,
                vectors,
                k,
            )
        )
    return pa.concat_arrays(neighbours)
