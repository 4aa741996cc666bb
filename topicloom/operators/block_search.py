"""Exact nearest-neighbour search between two large datasets, implemented as a join of packed matrices.

Indexed points are packed once into leaves of a few hundred nearby vectors. Queries are shuffled in
chunks, each a matrix of queries from one task that probe the same cell. Chunks and leaves are
cogrouped and compared by matrix multiplication, and only each query's top-k hits are emitted.
"""

from abc import abstractmethod
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.kernels.arrays import (
    ArrowColumn,
    iter_group_matrices,
    from_matrix,
    list_lengths,
    list_values,
    group_indices_by_value,
    coalesce_batches,
    to_lists,
    to_matrix,
)
from topicloom.kernels.regions import BoxRegions, Regions
from topicloom.kernels.spatial import LEAF_SIZE, ExactSearch, KdTree
from topicloom.limits import BROADCAST_ROWS, CELL_ROWS
from topicloom.operators.cells import with_top_hits
from topicloom.operators.neighbors import (
    HITS_TYPE,
    TOLERANCE_FACTOR,
    NeighborIndex,
    hit_squared_distance,
)

LEAF_SCHEMA = "ids array<bigint>, vectors binary, lows array<int>, highs array<int>"

_CELL_KEYS = ["group", "cell"]
_COGROUP_KEYS = [*_CELL_KEYS, "part", "slice"]
_QUERY_CHUNK_SCHEMA = (
    "group bigint, cell bigint, rows bigint, ids binary, vectors binary, reach binary"
)
_QUERY_CHUNK_BYTES = 1 << 20
_QUERY_CHUNKS_PER_BATCH = 32


def locate_cell(regions: Broadcast[dict[int, Regions]]) -> Column:
    """Return the cell of each row's ``vector`` within its ``group``. A group with no regions is a single cell."""

    @F.arrow_udf("bigint")
    def assign_cells(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(groups), np.int64)
        for group, indices, matrix in iter_group_matrices(groups, vectors):
            if group in regions.value:
                cells[indices] = regions.value[group].home_of(matrix)
        return pa.array(cells)

    return assign_cells("group", "vector")


def pack_leaves(points: DataFrame, *keys: str) -> DataFrame:
    """Group points by ``keys`` and pack them into :data:`LEAF_SCHEMA` rows. Each group must fit in one task.

    Every non-key column other than ``id`` and ``vector`` becomes an array aligned with ``ids``.
    """
    dtypes = dict(points.dtypes)
    passthrough_cols = [name for name in dtypes if name not in (*keys, "id", "vector")]

    def pack_cell(cell: pa.Table) -> pa.Table:
        vectors = to_matrix(cell["vector"])
        leaves = [indices for _, indices in KdTree(vectors, LEAF_SIZE).homes(vectors)]
        sizes = list(map(len, leaves))
        ordered = cell.take(np.concatenate(leaves))
        return pa.table(
            {name: cell[name][: len(leaves)] for name in keys}
            | {
                "ids": to_lists(sizes, ordered["id"].combine_chunks()),
                "vectors": [vectors[indices].tobytes() for indices in leaves],
                "lows": from_matrix(
                    np.array([vectors[indices].min(axis=0) for indices in leaves])
                ),
                "highs": from_matrix(
                    np.array([vectors[indices].max(axis=0) for indices in leaves])
                ),
            }
            | {
                name: to_lists(sizes, ordered[name].combine_chunks())
                for name in passthrough_cols
            }
        )

    fields = [*(f"{name} {dtypes[name]}" for name in keys), LEAF_SCHEMA]
    fields += (f"{name} array<{dtypes[name]}>" for name in passthrough_cols)
    return points.groupBy(*keys).applyInArrow(pack_cell, ", ".join(fields))


def search_leaves(
    leaves: pa.Table, ids: np.ndarray, vectors: np.ndarray, reach: np.ndarray, k: int
) -> pa.Table:
    """Search the leaves and return ``(id, hits)`` for each query with at least one hit."""
    boxes = BoxRegions(to_matrix(leaves["lows"]), to_matrix(leaves["highs"]))
    point_ids = list_values(leaves["ids"])
    points = _unpack_array(leaves["vectors"], np.int32).reshape(len(point_ids), -1)
    hits = ExactSearch(point_ids, points, k, (list_lengths(leaves["ids"]), boxes))(
        vectors, reach
    )
    return pa.table({"id": ids, "hits": hits}).filter(list_lengths(hits) > 0)


class BlockIndex(NeighborIndex):
    """A nearest-neighbour index that searches packed cells in two passes.

    Each query first probes its home cell. The distance to its k-th neighbour there is an upper bound on
    the true k-th distance, so the second pass probes only the cells that ``regions`` cannot prune with it.

    ``cells`` lists each ``group`` and ``cell`` with its ``point_rows`` and the number of ``parts`` they were
    packed into. A task searches one part with about ``slice_rows`` queries, even for a hot cell.
    """

    def __init__(
        self,
        regions: Broadcast[dict[int, Regions]],
        cells: DataFrame,
        slice_rows: int,
        k: int,
    ):
        super().__init__(k)
        self._regions = regions
        self._cells = cells
        self._slice_rows = slice_rows

    @abstractmethod
    def _leaves_of(self, probed_cells: DataFrame) -> DataFrame:
        """Return leaves with their ``group``, ``cell`` and ``part``, covering at least the probed cells."""

    def with_hits(self, queries: DataFrame) -> DataFrame:
        queries = checkpoint(queries.withColumn("home", locate_cell(self._regions)))
        first_pass_df = self._visit(queries, at_home=True).withColumnRenamed(
            "hits", "home_hits"
        )
        bound = hit_squared_distance(F.get("home_hits", self.k - 1)) * TOLERANCE_FACTOR
        second_pass_df = self._visit(
            checkpoint(first_pass_df.withColumn("reach", F.least("reach", bound))),
            at_home=False,
        )
        hits = F.slice(F.sort_array(F.concat("home_hits", "hits")), 1, self.k)
        return second_pass_df.withColumn("hits", hits).drop("home", "home_hits")

    def _visit(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Add each query's ``hits`` from its home cell if ``at_home``, otherwise from other cells within ``reach``."""
        spark, k = queries.sparkSession, self.k
        chunks = _parcels(queries, self._regions, at_home, self._slice_rows)
        cell_stats = (
            chunks.groupBy(_CELL_KEYS)
            .agg(F.sum("rows").alias("query_rows"))
            .join(self._cells, _CELL_KEYS)
        )
        probed_cells = checkpoint(
            cell_stats.withColumn(
                "slices", F.ceil(F.col("query_rows") / self._slice_rows)
            )
        )
        # Search is CPU-heavy per byte, so size partitions by row count instead of relying on AQE.
        cell_count, row_count = probed_cells.selectExpr(
            "count(*)", "sum(query_rows * parts + point_rows * slices)"
        ).first()
        num_partitions = max(
            1,
            min(cell_count, spark.sparkContext.defaultParallelism),
            (row_count or 0) // self._slice_rows,
        )
        slice_plan = probed_cells.select(*_CELL_KEYS, "parts", "slices")
        slice_plan = (
            F.broadcast(slice_plan)
            if cell_count <= BROADCAST_ROWS.of(spark)
            else slice_plan
        )

        def search_slice(query_slice: pa.Table, leaves: pa.Table) -> pa.Table:
            if not len(query_slice) or not len(leaves):
                return pa.table({})
            ids = _unpack_array(query_slice["ids"], np.int64)
            reach = _unpack_array(query_slice["reach"], float)
            return search_leaves(
                leaves,
                ids,
                _unpack_array(query_slice["vectors"], np.int32).reshape(len(ids), -1),
                reach,
                k,
            )

        salted_chunks = chunks.join(slice_plan, _CELL_KEYS).withColumn(
            "slice", F.pmod(F.xxhash64("ids"), F.col("slices"))
        )
        query_side = _replicate_and_group(salted_chunks, "part", num_partitions)
        point_side = _replicate_and_group(
            self._leaves_of(probed_cells).join(slice_plan, _CELL_KEYS),
            "slice",
            num_partitions,
        )
        return with_top_hits(
            queries,
            query_side.cogroup(point_side).applyInArrow(
                search_slice, f"id bigint, hits {HITS_TYPE}"
            ),
            k,
        )


def _parcels(
    queries: DataFrame,
    regions: Broadcast[dict[int, Regions]],
    at_home: bool,
    max_rows: int,
) -> DataFrame:
    """Pack queries into chunks for each cell they must probe, without a shuffle."""
    buffer_rows = max(max_rows, CELL_ROWS.of(queries.sparkSession))

    def iter_query_chunks(table: pa.Table) -> Iterator[dict]:
        for group, indices, vectors in iter_group_matrices(
            table["group"], table["vector"]
        ):
            ids, reach, home_cells = (
                table[name].to_numpy()[indices] for name in ("id", "reach", "home")
            )
            if at_home:
                probes = group_indices_by_value(home_cells)
            else:
                probes = (
                    regions.value[group].reached(vectors, reach, home_cells)
                    if group in regions.value
                    else []
                )
            columns = {"ids": ids, "vectors": vectors, "reach": reach}
            chunk_size = min(max_rows, _QUERY_CHUNK_BYTES // vectors[0].nbytes + 1)
            for cell, query_indices in probes:
                for chunk_indices in np.split(
                    query_indices, range(chunk_size, len(query_indices), chunk_size)
                ):
                    packed = {
                        name: values[chunk_indices].tobytes()
                        for name, values in columns.items()
                    }
                    yield {
                        "group": group,
                        "cell": cell,
                        "rows": len(chunk_indices),
                        **packed,
                    }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, buffer_rows):
            for chunks in batched(iter_query_chunks(table), _QUERY_CHUNKS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunks))

    return queries.select("id", "group", "vector", "reach", "home").mapInArrow(
        pack_partition, _QUERY_CHUNK_SCHEMA
    )


def _replicate_and_group(
    rows: DataFrame, other: str, num_partitions: int
) -> GroupedData:
    """Replicate each row to every part or slice on the other side of its cell, then group by the cogroup keys."""
    replicated_df = rows.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
    ).drop("parts", "slices")
    # New attribute ids avoid self-join ambiguity when both sides come from the same DataFrame.
    return (
        replicated_df.toDF(*replicated_df.columns)
        .repartition(num_partitions, *_COGROUP_KEYS)
        .groupBy(_COGROUP_KEYS)
    )


def _unpack_array(packed: ArrowColumn, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
