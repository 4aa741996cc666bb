"""Conversions between Arrow columns and NumPy arrays, and helpers for ragged data."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_SLICE_BYTES = 1 << 19


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def list_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sums(lists: ArrowColumn) -> np.ndarray:
    """Return the sum of each integer list."""
    prefix_sums = np.concatenate([[0], np.cumsum(list_values(lists))])
    return np.diff(prefix_sums[np.cumsum(list_lengths(lists))], prepend=0)


def to_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def require_equal_lengths(*lengths: int) -> None:
    if len(set(lengths)) > 1:
        raise ValueError(f"vectors differ in length: {sorted(set(lengths))}")


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. All lists must have the same length."""
    widths = np.unique(list_lengths(lists)).tolist()
    require_equal_lengths(*widths)
    return list_values(lists).reshape(len(lists), max(widths, default=0))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def iter_group_matrices(
    groups: ArrowColumn, vectors: ArrowColumn
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-null group in a batch with its row indices and the matrix of its vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    valid_rows = np.flatnonzero(groups.is_valid().to_numpy(zero_copy_only=False))
    for group, indices in group_indices_by_value(groups.drop_null().to_numpy()):
        yield group, valid_rows[indices], to_matrix(vectors.take(valid_rows[indices]))


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return each run's start offset, given the lengths of consecutive runs."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices of roughly ``target_size`` total size each. Rows are never split."""
    split_points = np.flatnonzero(np.diff(run_starts(sizes) // target_size)) + 1
    boundaries = [0, *split_points.tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in zip(boundaries, boundaries[1:]))


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, min_bytes: int = 0
) -> pa.Array:
    """Apply ``func`` to size-bounded slices of ``texts``, since its memory use can be many times its input size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return pa.concat_arrays(
        [
            func(texts[rows])
            for rows in chunk_by_size(sizes, max(_SLICE_BYTES, min_bytes))
        ]
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending = []
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
