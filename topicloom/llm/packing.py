"""Bin packing of document pieces into training sequences with minimal padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.llm.documents import packed, unpack_columns
from topicloom.llm.kernels.patterns import Plan, plan_sequences
from topicloom.llm.ranks import GroupRanker, hash_to_unit_interval, row_hash

_RUN_COLUMNS = [
    "run_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def _iter_pattern_runs(plan: Plan, capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_COLUMNS`` tuple per length in each pattern, with the rank range of the pieces assigned to it."""
    next_rank, sequence_id = [0] * (capacity + 1), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def pack_sequences(pieces: DataFrame, capacity: int, depth: int = 4) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` that start at 0 and leave no gaps.

    Patterns of up to ``depth`` lengths are fitted to the length histogram by non-negative least
    squares. Their repeat counts are rounded, and the remaining pieces are packed with best fit. Only the
    histogram is collected to the driver, and the size of the broadcast plan is bounded by ``capacity``.
    A piece's position follows from its rank among pieces of the same length. The input is scanned twice.

    Every row is assigned a position, including duplicates, and the result is independent of partitioning.
    Other columns may be null. A null length, or one outside 1 to ``capacity``, raises ``ValueError``;
    :func:`topicloom.llm.tokens.tokenize_into_pieces` never produces these. Empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    return _unpack_with_positions(
        _assign_positions(_with_sort_keys(pieces), capacity, depth, ["tie"])
    )


def pack_large_rows(pieces: DataFrame, capacity: int, depth: int = 4) -> DataFrame:
    """Pack like :func:`pack_sequences`, for rows that are large or expensive to compute, such as pieces with token ids.

    The rows are materialized once, and only their lengths and keys are sorted. The positions are then joined
    back, which shuffles the rows only if the position table is too large to broadcast.
    """
    df = checkpoint(
        _with_sort_keys(pieces).withColumn("number", F.monotonically_increasing_id())
    )
    positions = _assign_positions(
        checkpoint(df.drop("row")), capacity, depth, ["tie", "number"]
    )
    return _unpack_with_positions(
        df.join(
            broadcast_if_small(positions.select("number", "sequence_id", "offset")),
            "number",
        )
    )


def _with_sort_keys(pieces: DataFrame) -> DataFrame:
    return packed(pieces, length=F.col("length").cast("long"), tie=row_hash(pieces))


def _unpack_with_positions(df: DataFrame) -> DataFrame:
    return unpack_columns(df, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def _assign_positions(
    df: DataFrame, capacity: int, depth: int, tiebreak_cols: list[str]
) -> DataFrame:
    ranker = GroupRanker(
        df.withColumn("draw", hash_to_unit_interval(F.col("tie"))),
        ["length"],
        "draw",
        tiebreak_cols,
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in ranker.sizes().orderBy("length").take(capacity + 1):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        histogram[length] = count

    runs = np.array(
        list(_iter_pattern_runs(plan_sequences(histogram, depth), capacity)), np.int64
    )
    runs_table = pa.table(
        list(runs.reshape(-1, len(_RUN_COLUMNS)).T), names=_RUN_COLUMNS
    )
    assigned_df = ranker.ranked().join(
        F.broadcast(df.sparkSession.createDataFrame(runs_table)),
        F.expr("length = run_length and rank >= first_rank and rank < end_rank"),
    )
    return assigned_df.selectExpr(
        "*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``doc_ids``, ``lengths`` and concatenated ``token_ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
    )
