"""Spatially partitioned neighbour search: sampling for cell boundaries and cogrouping rows by cell.

The vector space is partitioned into cells. Indexed points and queries each list the ``cells`` they
belong to and are cogrouped on them. Oversized cells are salted into slices on both sides, which
bounds the number of rows a task holds regardless of data skew.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.kernels.arrays import list_lengths
from topicloom.limits import BROADCAST_ROWS, CELL_ROWS
from topicloom.operators.neighbors import HITS_TYPE, join_hits

_CELL_KEYS = ["group", "cell"]
_SLICE_PAIR_KEYS = [*_CELL_KEYS, "query_slice", "point_slice"]
_SAMPLED_PER_CELL = 256
_MIN_SAMPLED_PER_CELL = 16
_MAX_SAMPLED_COORDINATES = 20_000_000
_MAX_CELL_GROWTH = 40


def drop_excess_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids among duplicate vectors in each group. No search could return the others.

    Spark also applies the limit before the shuffle, so a heavily duplicated vector does not cause skew.
    """
    duplicate_window = Window.partitionBy("group", "vector").orderBy("id")
    ranked_df = points.select(
        "id", "group", "vector", F.row_number().over(duplicate_window).alias("copy")
    )
    return checkpoint(ranked_df.filter(F.col("copy") <= k).drop("copy"))


class PointSample(NamedTuple):
    """Sampled points for fitting cell boundaries, the sample count per cell, and the row threshold for slicing."""

    table: pa.Table
    per_cell: int
    slice_rows: int


def sample_points(points: DataFrame, cell_rows: int | None = None) -> PointSample:
    """Collect a sample of bounded size. Once that bound is reached, cells grow with the data."""
    coordinate_count = points.agg(F.sum(F.size("vector"))).first()[0] or 1
    cell_rows = cell_rows or CELL_ROWS.of(points.sparkSession)
    fraction = min(
        1.0, _SAMPLED_PER_CELL / cell_rows, _MAX_SAMPLED_COORDINATES / coordinate_count
    )
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < fraction * (1 << 40)
    samples_per_cell = max(_MIN_SAMPLED_PER_CELL, int(fraction * cell_rows))
    # Slicing multiplies the work, so allow a cell to exceed its expected size by 50%.
    slice_rows = min(
        int(1.5 * samples_per_cell / fraction), _MAX_CELL_GROWTH * cell_rows
    )
    return PointSample(
        points.filter(is_sampled).toArrow(), samples_per_cell, slice_rows
    )


def search_by_cell(
    queries: DataFrame,
    points: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Array],
    slice_rows: int,
    slice_points: bool = True,
) -> DataFrame:
    """Run ``search_fn`` in each query's cells and return ``(id, cell, hits)`` rows.

    ``search_fn`` receives the queries and points of one cell. Callers that already bound their cell sizes
    can disable ``slice_points``. Both inputs are read more than once, so they should be checkpointed.
    """
    query_side = queries.select(
        "id", "group", "vector", "reach", F.explode("cells").alias("cell")
    )
    point_side = points.select(
        "id", "group", "vector", F.explode("cells").alias("cell")
    )
    slice_plan, num_partitions = _plan_slices(
        query_side, point_side, slice_rows, slice_rows if slice_points else sys.maxsize
    )

    def search_slice(query_slice: pa.Table, point_slice: pa.Table) -> pa.Table:
        if not len(query_slice) or not len(point_slice):
            return pa.table({})
        hits = search_fn(query_slice, point_slice)
        return (
            query_slice.select(["id", "cell"])
            .append_column("hits", hits)
            .filter(list_lengths(hits) > 0)
        )

    # These joins also drop points in unqueried cells before the shuffle.
    query_side = _salt_and_replicate(
        query_side.join(slice_plan, _CELL_KEYS),
        num_partitions,
        own="query",
        other="point",
    )
    point_side = _salt_and_replicate(
        point_side.join(slice_plan, _CELL_KEYS),
        num_partitions,
        own="point",
        other="query",
    )
    return query_side.cogroup(point_side).applyInArrow(
        search_slice, f"id bigint, cell int, hits {HITS_TYPE}"
    )


def with_top_hits(queries: DataFrame, cell_hits: DataFrame, k: int) -> DataFrame:
    """Replace each query's ``cells`` with ``hits``, its top ``k`` results from :func:`search_by_cell`."""
    # Each query collects at most k hits per slice it probed.
    top_hits = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("hits")))), 1, k
    )
    return join_hits(
        queries.drop("cells"), cell_hits.groupBy("id").agg(top_hits.alias("hits"))
    )


def _plan_slices(
    queries: DataFrame, points: DataFrame, max_query_rows: int, max_point_rows: int
) -> tuple[DataFrame, int]:
    """Return the slice counts for each cell with both queries and points, and the number of partitions to use.

    Search is CPU-heavy per byte, so partitions are sized by row count instead of by AQE.
    """
    spark = queries.sparkSession
    query_counts = _count_slices(queries, "query", max_query_rows)
    slice_plan = checkpoint(
        query_counts.join(_count_slices(points, "point", max_point_rows), _CELL_KEYS)
    )
    replicated_rows_expr = "sum(query_rows * point_slices + point_rows * query_slices)"
    cell_count, row_count = slice_plan.selectExpr(
        "count(*)", replicated_rows_expr
    ).first()
    num_partitions = max(
        1,
        min(cell_count, spark.sparkContext.defaultParallelism),
        (row_count or 0) // CELL_ROWS.of(spark),
    )
    slice_plan = slice_plan.drop("query_rows", "point_rows")
    return (
        F.broadcast(slice_plan)
        if cell_count <= BROADCAST_ROWS.of(spark)
        else slice_plan
    ), num_partitions


def _count_slices(df: DataFrame, side: str, max_rows: int) -> DataFrame:
    row_count = F.count("*")
    return df.groupBy(_CELL_KEYS).agg(
        row_count.alias(f"{side}_rows"),
        F.ceil(row_count / max_rows).alias(f"{side}_slices"),
    )


def _salt_and_replicate(
    df: DataFrame, num_partitions: int, own: str, other: str
) -> GroupedData:
    """Hash each row into one slice of its own side and replicate it to every slice of the other side."""
    replicated_df = (
        df.withColumn(f"{own}_slice", F.pmod(F.hash("id"), F.col(f"{own}_slices")))
        .withColumn(
            f"{other}_slice",
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_slices") - 1)),
        )
        .drop("query_slices", "point_slices")
    )
    # New attribute ids avoid self-join ambiguity when both sides come from the same DataFrame.
    return (
        replicated_df.toDF(*replicated_df.columns)
        .repartition(num_partitions, *_SLICE_PAIR_KEYS)
        .groupBy(_SLICE_PAIR_KEYS)
    )
