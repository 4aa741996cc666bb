"""A persisted z-order index, queried with key range scans to avoid re-sorting the archive."""

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint, share
from topicloom.functions.vectors import to_distance
from topicloom.kernels.arrays import ArrowColumn, require_equal_lengths, to_matrix
from topicloom.kernels.zcurve import z_order_keys
from topicloom.limits import CELL_ROWS
from topicloom.operators.zorder import KEY_BITS, sort_by_key
from topicloom.sources.files import VersionedFolder

_ENTRY_SCHEMA = "id bigint, vector array<int>, z_key binary, z_rank bigint"
_NEIGHBOR_SCHEMA = "id bigint, neighbor_id bigint, side string, squared bigint"

# Beyond _MAX_PAGES, the page size grows with the archive to keep the fence key table bounded.
_PAGE_ROWS, _MAX_PAGES = 4096, 200_000
_MAX_RANGES = 64
_ROW_GROUP_BYTES = 16 << 20


class KeyIndex:
    """Points sorted by z-order key and split into pages, with a table of each page's first key (its fence key)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, folder)

    def write(self, points: DataFrame) -> None:
        """Rebuild the index from ``points``. The global sort happens only here."""
        ranked = sort_by_key(points)
        page_rows = max(
            min(_PAGE_ROWS, CELL_ROWS.of(self._spark)), ranked.count() // _MAX_PAGES + 1
        )
        fences = ranked.filter(F.col("z_rank") % page_rows == 0).select(
            "z_key", F.lit(page_rows).alias("page_rows")
        )
        with self._folder.new_version() as path:
            ranked.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                f"{path}/entries"
            )
            fences.write.parquet(f"{path}/fences")

    def read(self) -> DataFrame:
        """Return the ``id``, ``vector``, ``z_key`` and ``z_rank`` of every indexed point."""
        return self._entries(*self._folder.current_paths())

    def neighbors(self, queries: DataFrame, per_side: int) -> DataFrame:
        """Return the same result as :func:`~topicloom.operators.zorder.find_key_neighbors`, using the index.

        Only the pages that the queries fall in are read. Their rank ranges are pushed down to the
        scan, where Parquet statistics skip the rest.
        """
        (path,), width = self._folder.current_paths(), 2 * per_side
        fences = (
            self._spark.read.schema("z_key binary, page_rows int")
            .parquet(f"{path}/fences")
            .toArrow()
        )
        page_rows = fences["page_rows"][0].as_py() if len(fences) else 1
        probes = checkpoint(
            queries.select(
                "id", "vector", self._page_of("vector", fences["z_key"]).alias("page")
            )
        )
        # Queries may be skewed toward one page, so salt them into slices and replicate the page to each slice.
        slice_count = F.ceil(F.count("*") / CELL_ROWS.of(self._spark)).alias("slices")
        requested_pages = probes.groupBy("page").agg(slice_count).toArrow()
        page_slices = F.broadcast(self._spark.createDataFrame(requested_pages))
        rank = F.col("z_rank")

        # Pad each page with enough adjacent rows to cover the window of any query that falls in it.
        ranges = _coalesce_page_ranges(np.sort(requested_pages["page"].to_numpy()))
        filters = (
            rank.between(first * page_rows - width, (last + 1) * page_rows + width)
            for first, last in ranges
        )
        pages = F.sequence(
            F.floor((rank - width) / page_rows), F.floor((rank + width) / page_rows)
        )
        entries = (
            self._entries(path)
            .filter(reduce(or_, filters, F.lit(False)))
            .withColumn("page", F.explode(pages))
        )
        entries = entries.join(page_slices, "page").withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        probes = probes.join(page_slices, "page").withColumn(
            "slice", F.pmod(F.hash("id"), F.col("slices"))
        )

        def search_page(query_batch: pa.Table, page: pa.Table) -> pa.Table:
            if not len(query_batch) or not len(page):
                return pa.table({})
            return _find_window_neighbors(query_batch, page.sort_by("z_rank"), per_side)

        probes, entries = (
            df.drop("slices").groupBy("page", "slice") for df in (probes, entries)
        )
        neighbors = probes.cogroup(entries).applyInArrow(search_page, _NEIGHBOR_SCHEMA)
        return neighbors.withColumn("distance", to_distance(F.col("squared"))).drop(
            "squared"
        )

    def _entries(self, path: str) -> DataFrame:
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries")

    def _page_of(self, vector_col: str, fence_keys: ArrowColumn) -> Column:
        """Return the page containing the last indexed key below the vector's key, or the first page if none."""
        fences_bc = share(self._spark, np.sort(_keys_to_numpy(fence_keys))[1:])

        @F.arrow_udf("bigint")
        def find_page(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(
                    fences_bc.value, z_order_keys(to_matrix(vectors), KEY_BITS)
                )
            )

        return find_page(vector_col)


def _keys_to_numpy(keys: ArrowColumn) -> np.ndarray:
    return np.array(keys.to_pylist(), bytes)


def _coalesce_page_ranges(pages: np.ndarray) -> list[tuple[int, int]]:
    """Cover the sorted pages with at most ``_MAX_RANGES`` inclusive ranges, merging across the smallest gaps."""
    gaps = np.diff(pages)
    largest_gap_indices = np.argsort(gaps)[1 - _MAX_RANGES :]
    runs = np.split(
        pages, np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1]) + 1
    )
    return [(int(run[0]), int(run[-1])) for run in runs if len(run)]


def _find_window_neighbors(
    queries: pa.Table, page: pa.Table, per_side: int
) -> pa.Table:
    query_vecs = to_matrix(queries["vector"])
    page_vecs = to_matrix(page["vector"])
    width = min(2 * per_side, len(page))
    require_equal_lengths(query_vecs.shape[1], page_vecs.shape[1])
    insert_positions = np.searchsorted(
        _keys_to_numpy(page["z_key"]), z_order_keys(query_vecs, KEY_BITS)
    )[:, None]
    indices = np.clip(insert_positions - per_side, 0, len(page) - width) + np.arange(
        width
    )
    squared_dists = [
        np.square(np.subtract(query_vecs, page_vecs[rows], dtype=np.int64)).sum(axis=1)
        for rows in indices.T
    ]
    return pa.table(
        {
            "id": np.repeat(queries["id"].to_numpy(), width),
            "neighbor_id": page["id"].to_numpy()[indices.ravel()],
            "side": pa.array(["above", "below"]).take(
                (indices < insert_positions).ravel().astype(np.int8)
            ),
            "squared": np.transpose(squared_dists).ravel(),
        }
    )
