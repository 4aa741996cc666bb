"""Tree aggregation of one model-sized array per task, for any number of tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.limits import COLLECT_BYTES

PARTIAL_SCHEMA = "source int, start bigint, terms binary, sums binary"
PARTIAL_TYPES = {
    "source": pa.int32(),
    "start": pa.int64(),
    "terms": pa.binary(),
    "sums": pa.binary(),
}

_SLICE_VALUES = 1 << 18
_FAN_IN = 32


def to_partial_rows(sums: np.ndarray) -> list[dict]:
    """Serialize the current task's terms-by-topics array as rows of :data:`PARTIAL_SCHEMA`.

    Only terms with nonzero values are included.
    """
    source = TaskContext.get().partitionId()
    slice_size = _terms_per_slice(sums.shape[1])
    rows = (
        _to_sparse_row(source, start, sums[start : start + slice_size])
        for start in range(0, len(sums), slice_size)
    )
    return [row for row in rows if row["terms"]]


def sum_partials(df: DataFrame, source_count: int, like: np.ndarray) -> np.ndarray:
    """Sum the partial arrays from ``source_count`` tasks, each with the shape and dtype of ``like``.

    While the partials could exceed the collect size limit, they are merged slice by slice on the
    executors with a fan-in of 32.
    """
    dtype, topic_count = like.dtype, like.shape[1]

    def merge_partials(group: pa.Table) -> pa.Table:
        target = group["target"][0].as_py()
        start = group["start"][0].as_py()
        merged = _accumulate_partials(
            group, np.zeros((_terms_per_slice(topic_count), topic_count), dtype), start
        )
        return pa.Table.from_pylist(
            [_to_sparse_row(target, start, merged)], pa.schema(PARTIAL_TYPES)
        )

    partials = df
    while source_count > 1 and source_count * like.nbytes > COLLECT_BYTES.of(
        df.sparkSession
    ):
        source_count = math.ceil(source_count / _FAN_IN)
        bucketed = partials.withColumn("target", F.col("source") % source_count)
        partials = bucketed.groupBy("target", "start").applyInArrow(
            merge_partials, PARTIAL_SCHEMA
        )
    return _accumulate_partials(partials.toArrow(), np.zeros(like.shape, dtype), 0)


def _terms_per_slice(topic_count: int) -> int:
    return _SLICE_VALUES // topic_count + 1


def _to_sparse_row(source: int, start: int, sums: np.ndarray) -> dict:
    term_indices = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
    return {
        "source": source,
        "start": start,
        "terms": term_indices.tobytes(),
        "sums": sums[term_indices].tobytes(),
    }


def _accumulate_partials(
    partials: pa.Table, total: np.ndarray, term_offset: int
) -> np.ndarray:
    """Add slices to ``total`` in source order, so that the floating-point sum is deterministic."""
    for row in np.argsort(partials["source"].to_numpy()):
        term_indices = np.frombuffer(partials["terms"][row].as_buffer(), np.int32)
        sums = np.frombuffer(partials["sums"][row].as_buffer(), total.dtype)
        total[
            term_indices + (partials["start"][row].as_py() - term_offset)
        ] += sums.reshape(-1, total.shape[1])
    return total
