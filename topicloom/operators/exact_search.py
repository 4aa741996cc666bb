"""Exact k-nearest-neighbour joins. One of three equivalent strategies is chosen by input size.

================  ===============  ===========================================================
Indexed points    Queries          Strategy
================  ===============  ===========================================================
few               any number       broadcast a search tree of the points; no shuffle
many              few              broadcast the queries and scan checkpointed search trees
many              many             join packed blocks of both by spatial region, in two passes
================  ===============  ===========================================================

All three build a reusable index. :class:`SingleScan` handles a single query without building one.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint, share
from topicloom.functions.once import with_column_once
from topicloom.functions.vectors import squared_distance
from topicloom.kernels.arrays import iter_group_matrices, coalesce_batches
from topicloom.kernels.regions import PivotRegions
from topicloom.kernels.spatial import NO_HITS, ExactSearch, KdTree
from topicloom.limits import BROADCAST_BYTES, BROADCAST_ROWS, CELL_ROWS
from topicloom.operators.block_search import BlockIndex, locate_cell, pack_leaves
from topicloom.operators.cells import drop_excess_duplicates, sample_points
from topicloom.operators.neighbors import HITS_TYPE, NeighborIndex, join_hits

_MAX_SCAN_FRACTION = 0.95


def exact_index(points: DataFrame, k: int) -> NeighborIndex:
    """Build an exact k-NN index, broadcasting it if the points fit the broadcast limits."""
    spark = points.sparkSession
    points = checkpoint(points, "id", "group", "vector")
    local_points = collect_if_broadcastable(points, BROADCAST_ROWS.of(spark))
    return (
        ScanningIndex(points, k)
        if local_points is None
        else BroadcastIndex(spark, local_points, k)
    )


class SingleScan(NeighborIndex):
    """Runs a single query in one scan. Each task keeps its ``k`` nearest points, so no points are shuffled."""

    def __init__(self, points: DataFrame, k: int):
        super().__init__(k)
        self._points = points

    def with_hits(self, queries: DataFrame) -> DataFrame:
        local_queries = queries.limit(2).toArrow()
        if len(local_queries) != 1:
            raise ValueError("a single scan answers exactly one query")
        (query,) = local_queries.select(["id", "group", "vector"]).to_pylist()
        squared_dist = squared_distance(F.col("vector"), F.lit(query["vector"])).alias(
            "squared"
        )
        points = self._points.filter(F.col("group") == query["group"]).select(
            squared_dist, "id"
        )
        hit = F.expr(
            "struct(squared DIV 4294967296 AS high, squared % 4294967296 AS low, id AS neighbor_id)"
        )
        hits = (
            points.orderBy("squared", "id")
            .limit(self.k)
            .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        )
        queries = queries.sparkSession.createDataFrame(local_queries, queries.schema)
        return join_hits(queries, hits.withColumn("id", F.lit(query["id"])))


class BroadcastIndex(NeighborIndex):
    """Broadcasts one search tree per group of the collected points."""

    def __init__(self, spark: SparkSession, points: pa.Table, k: int):
        super().__init__(k)
        self._searches = share(spark, dict(_build_group_searches(points, k)))

    def with_hits(self, queries: DataFrame) -> DataFrame:
        searches = self._searches

        @F.arrow_udf(HITS_TYPE)
        def find_hits(
            groups: pa.Array, vectors: pa.Array, squared_radii: pa.Array
        ) -> pa.Array:
            results = [NO_HITS]
            result_indices = np.zeros(len(groups), np.int64)
            offset = 1
            for group, rows, matrix in iter_group_matrices(groups, vectors):
                if group in searches.value:
                    results.append(
                        searches.value[group](matrix, squared_radii.to_numpy()[rows])
                    )
                    result_indices[rows] = offset + np.arange(len(rows))
                    offset += len(rows)
            return pa.concat_arrays(results).take(result_indices)

        return with_column_once(queries, "hits", find_hits("group", "vector", "reach"))


class ScanningIndex(NeighborIndex):
    """Broadcasts small query sets and scans the points. Larger sets use a partitioned index, built once."""

    def __init__(self, points: DataFrame, k: int):
        super().__init__(k)
        self._points = points

    @cached_property
    def _partitioned(self) -> NeighborIndex:
        return PartitionedIndex(self._points, self.k)

    def with_hits(self, queries: DataFrame) -> DataFrame:
        spark = queries.sparkSession
        queries = checkpoint(queries)
        # For up to about two cells' worth of queries, a full scan is cheaper than shuffling the points.
        local_queries = collect_if_broadcastable(
            queries.select("id", "group", "vector", "reach"), 2 * CELL_ROWS.of(spark)
        )
        if local_queries is None:
            return self._partitioned.with_hits(queries)
        # Spark also applies the rank limit within each task, so a task shuffles at most k hits per query.
        hit_rank = F.row_number().over(Window.partitionBy("id").orderBy("hit"))
        hits = (
            self._scan(local_queries)
            .select("id", F.explode("hits").alias("hit"))
            .withColumn("place", hit_rank)
            .filter(F.col("place") <= self.k)
            .groupBy("id")
            .agg(F.sort_array(F.collect_list("hit")).alias("hits"))
        )
        return join_hits(queries, hits)

    @cached_property
    def _trees(self) -> DataFrame:
        """Checkpointed search trees for each chunk of points, built once and reused across searches."""
        k = self.k
        chunk_rows = CELL_ROWS.of(self._points.sparkSession)

        def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, chunk_rows):
                yield pa.record_batch(
                    {
                        "searches": [
                            cloudpickle.dumps(dict(_build_group_searches(chunk, k)))
                        ]
                    }
                )

        return checkpoint(self._points.mapInArrow(build_trees, "searches binary"))

    def _scan(self, queries: pa.Table) -> DataFrame:
        """Return each query's hits within each chunk of points. Tasks emit hits incrementally."""
        spark = self._points.sparkSession
        ids = queries["id"].to_numpy()
        squared_radii = queries["reach"].to_numpy()
        groups = iter_group_matrices(queries["group"], queries["vector"])
        queries_bc = share(
            spark,
            {
                group: (ids[rows], vectors, squared_radii[rows])
                for group, rows, vectors in groups
            },
        )

        def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for serialized in (
                serialized for batch in batches for serialized in batch["searches"]
            ):
                for group, search in cloudpickle.loads(serialized.as_buffer()).items():
                    if group in queries_bc.value:
                        query_ids, vectors, query_squared_radii = queries_bc.value[
                            group
                        ]
                        for rows, hits in search.in_parts(vectors, query_squared_radii):
                            yield pa.record_batch({"id": query_ids[rows], "hits": hits})

        return self._trees.mapInArrow(search_trees, f"id bigint, hits {HITS_TYPE}")


class PartitionedIndex(BlockIndex):
    """Partitions the points into cells derived from a sample. A small group uses a single cell.

    Cells are the leaves of a k-d tree. For dense, high-dimensional vectors, a search would visit
    nearly every leaf, so those are clustered around pivots instead. Pivot cells are as large as a
    task can hold, because each query is replicated to every cell that the pivots cannot prune.
    """

    def __init__(self, points: DataFrame, k: int):
        spark = points.sparkSession
        points = drop_excess_duplicates(points, k)
        sample, samples_per_cell, part_rows = sample_points(points)
        regions, cell_scales = {}, []
        for group, _, vectors in iter_group_matrices(sample["group"], sample["vector"]):
            if len(vectors) > samples_per_cell:
                regions[group], cell_scale = (
                    KdTree(vectors, samples_per_cell, cover_space=True),
                    1,
                )
                if regions[group].share_reached(vectors) > _MAX_SCAN_FRACTION:
                    cell_scale = max(
                        BROADCAST_BYTES.of(spark)
                        // (vectors[0].nbytes * CELL_ROWS.of(spark)),
                        1,
                    )
                    regions[group] = PivotRegions(
                        vectors, -(-len(vectors) // (samples_per_cell * cell_scale))
                    )
                cell_scales.append(cell_scale)
        part_rows = max(part_rows, min(cell_scales, default=1) * CELL_ROWS.of(spark))
        regions = share(spark, regions)
        points = checkpoint(points.withColumn("cell", locate_cell(regions)))
        cells = points.groupBy("group", "cell").agg(F.count("*").alias("point_rows"))
        cells = broadcast_if_small(
            cells.withColumn("parts", F.ceil(F.col("point_rows") / part_rows))
        )
        super().__init__(regions, cells, part_rows, k)
        salted = points.join(cells, ["group", "cell"]).withColumn(
            "part", F.pmod(F.hash("id"), F.col("parts"))
        )
        self._leaves = checkpoint(
            pack_leaves(salted.drop("point_rows", "parts"), "group", "cell", "part")
        )

    def _leaves_of(self, requested: DataFrame) -> DataFrame:
        return self._leaves


def collect_if_broadcastable(points: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the points if they fit the broadcast row and byte limits; otherwise return ``None``."""
    row_count, coordinate_count = points.selectExpr(
        "count(*)", "sum(size(vector))"
    ).first()
    within_limits = row_count <= max_rows and 4 * (
        coordinate_count or 0
    ) <= BROADCAST_BYTES.of(points.sparkSession)
    return points.toArrow() if within_limits else None


def _build_group_searches(
    points: pa.Table, k: int
) -> Iterator[tuple[int, ExactSearch]]:
    ids = points["id"].to_numpy()
    for group, rows, vectors in iter_group_matrices(points["group"], points["vector"]):
        yield group, ExactSearch(ids[rows], vectors, k)
