"""Base class and shared helpers for nearest-neighbour search.

Searches compare quantized vectors and break ties by lower id. Queries and indexed points both have
the columns added by :func:`as_points`. A query matches only points in the same ``group``, and a
null group matches nothing.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.once import explode_once
from topicloom.functions.vectors import SCALE, quantize, squared_distance, to_distance

# Neighbours with their exact squared distance, high * 2**32 + low. They sort nearest first.
HITS_TYPE = "array<struct<high: bigint, low: bigint, neighbor_id: bigint>>"

# Inflates a squared distance enough to cover floating-point rounding error.
TOLERANCE_FACTOR = 1 + 1e-9


def as_points(
    df: DataFrame, key: str, vector_col: str, group: Column | None = None
) -> DataFrame:
    """Add the columns required for search: a unique ``id``, the ``group`` and the quantized ``vector``."""
    group = F.lit(0) if group is None else group
    return df.withColumns(
        {
            "id": F.col(key).cast("long"),
            "group": group.cast("long"),
            "vector": quantize(F.col(vector_col)),
        }
    )


class NeighborIndex(ABC):
    """A nearest-neighbour index that is built once and reused across searches."""

    def __init__(self, k: int):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.k = k

    def search(self, queries: DataFrame, within: Column | None = None) -> DataFrame:
        """Add ``neighbors``: up to ``k`` ``(distance, neighbor_id)`` structs, nearest first.

        ``within`` is a pruning hint: neighbours beyond this distance may be omitted.
        """
        squared_radius = (
            F.lit(None)
            if within is None
            else F.pow(within * SCALE, 2) * TOLERANCE_FACTOR
        )
        results = self.with_hits(
            queries.withColumn("reach", F.coalesce(squared_radius, F.lit(math.inf)))
        )
        return results.withColumn("neighbors", as_neighbors("hits")).drop(
            "reach", "hits"
        )

    @abstractmethod
    def with_hits(self, queries: DataFrame) -> DataFrame:
        """Add ``hits``, using each query's ``reach`` column as its squared search radius."""


IndexBuilder = Callable[[DataFrame, int], NeighborIndex]


def knn_self_join(points: DataFrame, k: int, build_index: IndexBuilder) -> DataFrame:
    """Add each point's ``neighbors``, excluding itself. Duplicate vectors count as neighbours at distance 0."""
    points = checkpoint(points)
    without_self = F.filter(
        "neighbors", lambda neighbor: neighbor.neighbor_id != F.col("id")
    )
    return (
        build_index(points, k + 1)
        .search(points)
        .withColumn("neighbors", F.slice(without_self, 1, k))
    )


def explode_neighbors(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per neighbour with ``keep_cols``, ``neighbor_rank``, ``neighbor_id`` and ``distance``."""
    return explode_once(df, "neighbors", "place", "neighbor").select(
        *keep_cols,
        (F.col("place") + 1).alias("neighbor_rank"),
        "neighbor.neighbor_id",
        "neighbor.distance",
    )


def with_distance_from(points: DataFrame, origin: list[float]) -> DataFrame:
    """Add each point's ``distance`` from the ``origin`` vector."""
    quantized = F.lit([int(coordinate * SCALE) for coordinate in origin])
    return points.withColumn(
        "distance", to_distance(squared_distance(F.col("vector"), quantized))
    )


def join_hits(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Left-join ``hits`` to the queries, using an empty array for unmatched queries."""
    return queries.join(hits, "id", "left").withColumn(
        "hits", F.coalesce("hits", F.array())
    )


def as_neighbors(hits_col: str) -> Column:
    """Convert each hit to a ``(distance, neighbor_id)`` struct."""

    def to_neighbor(hit: Column) -> Column:
        return F.struct(
            to_distance(hit_squared_distance(hit)).alias("distance"),
            hit.neighbor_id.alias("neighbor_id"),
        )

    return F.transform(hits_col, to_neighbor)


def hit_squared_distance(hit: Column) -> Column:
    """Return a hit's squared distance as a double."""
    return hit.high * float(1 << 32) + hit.low
