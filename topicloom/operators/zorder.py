"""Approximate nearest-neighbor search along z-order curves (Zhang, Li and Jestes, 2012).

Interleaving the bits of all coordinates gives a key under which nearby vectors tend to sort close
together. Vectors must be quantized mixtures, with coordinates from 0 to ``SCALE``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint, share
from topicloom.functions.vectors import SCALE, squared_distance, to_distance
from topicloom.kernels.arrays import (
    iter_group_matrices,
    positions_in_runs,
    to_lists,
    to_matrix,
)
from topicloom.kernels.zcurve import (
    search_along_curve,
    shifted_z_order_keys,
    z_order_keys,
)
from topicloom.limits import CELL_ROWS
from topicloom.operators.cells import search_by_cell, sample_points, with_top_hits
from topicloom.operators.neighbors import NeighborIndex, hit_squared_distance
from topicloom.operators.ranking import with_stored_row_index, with_row_index

KEY_BITS = SCALE.bit_length()
KEY_ORDERS = 10


def z_order_key(vector: Column, bits: int = KEY_BITS) -> Column:
    """Return a vector's packed binary z-order key. Keys are fixed-width, so they sort correctly."""

    @F.arrow_udf("binary")
    def interleave(vectors: pa.Array) -> pa.Array:
        keys = z_order_keys(to_matrix(vectors), bits)
        return pa.array(keys, pa.binary(keys.itemsize)).cast(pa.binary())

    return interleave(vector)


def key_to_bit_string(key: Column, num_bits: int) -> Column:
    """Format a packed key of ``num_bits`` bits as a string of '0' and '1' characters."""
    chunks = [
        F.substring(key, start + 1, 7) for start in range(0, -(-num_bits // 8), 7)
    ]
    values = [
        F.conv(F.rpad(F.hex(chunk), 14, "0"), 16, 10).cast("long") for chunk in chunks
    ]
    return F.substring(
        F.concat(*[F.lpad(F.bin(value), 56, "0") for value in values]), 1, num_bits
    )


def sort_by_key(points: DataFrame) -> DataFrame:
    """Return ``(id, vector, z_key, z_rank)`` sorted by key, with a 0-based rank."""
    keyed = points.select("id", "vector", z_order_key(F.col("vector")).alias("z_key"))
    return with_row_index(keyed, "z_rank", "z_key", "id")


def find_key_neighbors(
    queries: DataFrame, points: DataFrame, per_side: int
) -> DataFrame:
    """Return ``(id, neighbor_id, side, distance)`` for the points on either side of each query's key.

    Points with the same key as the query count as above it. If one side has too few points, the rest
    come from the other. Sorting queries and points together turns the range join into an equi-join on rank.
    """
    merged = queries.select(
        "id", "vector", F.lit(False).alias("is_stored")
    ).unionByName(points.select("id", "vector", F.lit(True).alias("is_stored")))
    keyed = merged.withColumn("z_key", z_order_key(F.col("vector")))
    merged = with_row_index(keyed, "place", "z_key", "is_stored", "id")
    ranked_points = with_stored_row_index(merged.filter("is_stored"), "z_rank").select(
        "z_rank", F.col("id").alias("neighbor_id"), F.col("vector").alias("neighbor")
    )
    window_size = 2 * per_side
    points_below = F.col("place") - F.col("earlier_queries")
    window_start = F.greatest(
        F.least(points_below - per_side, F.lit(ranked_points.count() - window_size)),
        F.lit(0),
    )
    # Many queries may share the same rank window, so salt the join key with a slice id to avoid skew.
    query_slice = F.floor(F.col("earlier_queries") / CELL_ROWS.of(points.sparkSession))
    ranked_queries = with_stored_row_index(
        merged.filter("NOT is_stored"), "earlier_queries"
    ).select(
        "id",
        "vector",
        points_below.alias("smaller"),
        window_start.alias("first"),
        query_slice.alias("slice"),
    )
    ranks = F.explode(F.sequence("first", F.col("first") + window_size - 1))
    windows = (
        ranked_queries.select("first", "slice")
        .distinct()
        .withColumn("z_rank", ranks)
        .join(ranked_points, "z_rank")
    )
    return ranked_queries.join(windows, ["first", "slice"]).select(
        "id",
        "neighbor_id",
        F.when(F.col("z_rank") < F.col("smaller"), "below")
        .otherwise("above")
        .alias("side"),
        to_distance(squared_distance(F.col("vector"), F.col("neighbor"))).alias(
            "distance"
        ),
    )


class _Borders(NamedTuple):
    """Range partition boundaries for one ordering, and the overlap that adjacent ranges share at each boundary."""

    cuts: np.ndarray
    shared_from: np.ndarray
    shared_until: np.ndarray

    @classmethod
    def of(cls, sampled_keys: np.ndarray, per_range: int, overlap: int) -> "_Borders":
        keys = np.sort(sampled_keys)
        split_indices = np.arange(per_range, len(keys) - per_range // 2, per_range)
        return cls(
            keys[split_indices],
            keys[split_indices - overlap],
            keys[split_indices + overlap],
        )


class ZOrderIndex(NeighborIndex):
    """Generates candidates from several differently shifted z-orderings and ranks them by exact distance.

    Each ordering covers all points and yields the ``k`` on either side of a query's key, as in
    :func:`find_key_neighbors`. Orderings are range-partitioned at sampled points. Adjacent ranges
    overlap by ``2 * k`` sampled points on each side, and so by at least that many actual points. Every
    window therefore fits within one range, and the results do not depend on the range size.
    """

    def __init__(self, points: DataFrame, k: int, orders: int = KEY_ORDERS):
        super().__init__(k)
        if orders < 1:
            raise ValueError(f"orders must be at least 1, not {orders}")
        self.orders = orders
        points = checkpoint(points, "id", "group", "vector")
        sample, per_cell, self._slice_rows = sample_points(points)
        ids = sample["id"].to_numpy()
        per_range = max(per_cell, 4 * k)
        boundaries = {
            (group, order): _Borders.of(
                shifted_z_order_keys(vectors, order, ids[group_rows]), per_range, 2 * k
            )
            for group, group_rows, vectors in iter_group_matrices(
                sample["group"], sample["vector"]
            )
            for order in range(orders)
            if len(group_rows) > per_range
        }
        self._borders = share(points.sparkSession, boundaries) if boundaries else None
        self._points = self._in_cells(points, stored=True)

    def with_hits(self, queries: DataFrame) -> DataFrame:
        queries = self._in_cells(queries, stored=False)
        return with_top_hits(queries, self._search(queries, self.k), self.k)

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return each query's distinct candidates as ``(id, neighbor_id, distance, first_order)``.

        ``first_order`` is the first ordering that produced the candidate.
        """
        unbounded = queries.select(
            "id", "group", "vector", F.lit(float("inf")).alias("reach")
        )
        hits = self._search(
            self._in_cells(unbounded, stored=False), 2 * self.k
        ).withColumn("hit", F.explode("hits"))
        distance = to_distance(hit_squared_distance(F.col("hit"))).alias("distance")
        first_order = F.min(F.col("cell") % self.orders).alias("first_order")
        return hits.groupBy("id", "hit.neighbor_id", distance).agg(first_order)

    def _search(self, queries: DataFrame, hits_per_order: int) -> DataFrame:
        per_side, orders = self.k, self.orders

        def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Array:
            ids = cell_points["id"].to_numpy()
            vectors = to_matrix(cell_points["vector"])
            order = cell_queries["cell"][0].as_py() % orders
            return search_along_curve(
                to_matrix(cell_queries["vector"]),
                ids,
                vectors,
                order,
                per_side,
                hits_per_order,
            )

        # Keys include the id, so even duplicate vectors are spread across ranges of bounded size.
        return search_by_cell(
            queries, self._points, search_cell, self._slice_rows, slice_points=False
        )

    def _in_cells(self, df: DataFrame, stored: bool) -> DataFrame:
        """Add a ``cells`` array of each row's cell ids, computed as ``range_index * orders + order``."""
        boundaries, orders = self._borders, self.orders
        if boundaries is None:
            return checkpoint(df).withColumn(
                "cells", F.sequence(F.lit(0), F.lit(orders - 1))
            )

        @F.arrow_udf("array<int>")
        def assign_cells(
            ids: pa.Array, groups: pa.Array, vectors: pa.Array
        ) -> pa.Array:
            row_indices = [np.empty(0, np.int64)]
            cells = [np.empty(0, np.int64)]
            for group, group_rows, matrix in iter_group_matrices(groups, vectors):
                for order in range(orders):
                    first_range = last_range = np.zeros(len(group_rows), np.int64)
                    if bounds := boundaries.value.get((group, order)):
                        keys = shifted_z_order_keys(
                            matrix,
                            order,
                            ids.to_numpy()[group_rows] if stored else None,
                        )
                        first_range = np.searchsorted(
                            bounds.shared_until if stored else bounds.cuts,
                            keys,
                            "right",
                        )
                        last_range = (
                            np.searchsorted(bounds.shared_from, keys, "right")
                            if stored
                            else first_range
                        )
                    num_ranges = last_range - first_range + 1
                    row_indices.append(np.repeat(group_rows, num_ranges))
                    cells.append(
                        (
                            np.repeat(first_range, num_ranges)
                            + positions_in_runs(num_ranges)
                        )
                        * orders
                        + order
                    )
            row_indices = np.concatenate(row_indices)
            cells = np.concatenate(cells).astype(np.int32)
            return to_lists(
                np.bincount(row_indices, minlength=len(groups)),
                cells[np.argsort(row_indices)],
            )

        return checkpoint(df.withColumn("cells", assign_cells("id", "group", "vector")))
