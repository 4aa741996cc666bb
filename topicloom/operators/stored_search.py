"""Read and search a snapshot of a stored index, scanning only the cells within the search radius."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint, share
from topicloom.kernels.arrays import group_indices_by_value, to_matrix
from topicloom.kernels.regions import BoxRegions, squared_distances_to_box
from topicloom.limits import BROADCAST_ROWS, CELL_ROWS
from topicloom.operators.block_search import LEAF_SCHEMA, BlockIndex, search_leaves
from topicloom.operators.cells import with_top_hits
from topicloom.operators.exact_search import collect_if_broadcastable
from topicloom.operators.neighbors import (
    HITS_TYPE,
    TOLERANCE_FACTOR,
    NeighborIndex,
    hit_squared_distance,
)
from topicloom.sources.parts import PartedFolder

_STORED_LEAF_SCHEMA = (
    f"cell bigint, {LEAF_SCHEMA}, appid array<bigint>, theta array<array<double>>"
)


class Cell(NamedTuple):
    """A spatial partition of articles, with the bounding box of their quantized topic mixtures."""

    number: int
    path: str
    rows: int
    lowest_id: int
    lows: list[int]
    highs: list[int]


@dataclass(frozen=True)
class Snapshot:
    """All or some of the cells of one index version, in spatial order. Remains valid after index updates."""

    folder: PartedFolder
    topic_count: int
    cells: tuple[Cell, ...] = ()

    def only(self, cell_ids: Iterable[int]) -> "Snapshot":
        selected_ids = set(cell_ids)
        return replace(
            self,
            cells=tuple(cell for cell in self.cells if cell.number in selected_ids),
        )

    def without(self, cell_ids: set[int]) -> "Snapshot":
        return self.only(
            cell.number for cell in self.cells if cell.number not in cell_ids
        )

    def leaves(self) -> DataFrame:
        return self.folder.read_parts(
            (cell.path for cell in self.cells), _STORED_LEAF_SCHEMA
        )

    def articles(self) -> DataFrame:
        """Return ``(articleid, appid, theta, cell)`` for each stored article."""
        article_cols = F.inline(F.arrays_zip("ids", "appid", "theta")).alias(
            "articleid", "appid", "theta"
        )
        return self.leaves().select(article_cols, "cell")

    def cells_holding(self, articles: DataFrame) -> set[int]:
        """Return the ids of the cells containing any of the given ``articleid``s. Reads only the stored ids."""
        stored_ids = self.leaves().select("cell", F.explode("ids").alias("articleid"))
        matched = stored_ids.join(
            broadcast_if_small(checkpoint(articles, "articleid")),
            "articleid",
            "left_semi",
        )
        return {cell_id for (cell_id,) in matched.select("cell").distinct().collect()}

    def boxes(self) -> BoxRegions:
        return BoxRegions(
            *map(np.array, zip(*map(attrgetter("lows", "highs", "number"), self.cells)))
        )

    def searcher(self, k: int) -> NeighborIndex:
        """Return an exact nearest-neighbor index over these cells, for queries in group 0.

        Among cells containing only duplicates of the same mixture, only the ``k`` with the lowest article ids
        can affect the result, so the rest are pruned.
        """
        duplicate_counts = Counter()
        redundant_cells = set()
        for cell in sorted(
            (cell for cell in self.cells if cell.lows == cell.highs),
            key=attrgetter("lowest_id"),
        ):
            duplicate_counts[tuple(cell.lows)] += 1
            if duplicate_counts[tuple(cell.lows)] > k:
                redundant_cells.add(cell.number)
        return _StoredSearch(self.without(redundant_cells), k)


class _StoredSearch(NeighborIndex):
    """Broadcasts small query sets to avoid shuffling the cells, and uses a block join for larger ones."""

    def __init__(self, snapshot: Snapshot, k: int):
        super().__init__(k)
        self._snapshot = snapshot

    @cached_property
    def _by_join(self) -> NeighborIndex:
        return _StoredBlockIndex(self._snapshot, self.k)

    def with_hits(self, queries: DataFrame) -> DataFrame:
        spark = queries.sparkSession
        no_hits = F.array().cast(HITS_TYPE)
        if not self._snapshot.cells:
            return queries.withColumn("hits", no_hits)
        queries = checkpoint(queries)
        eligible = queries.filter(F.col("group") == 0).select("id", "vector", "reach")
        if (
            local := collect_if_broadcastable(
                eligible, min(BROADCAST_ROWS.of(spark), CELL_ROWS.of(spark))
            )
        ) is None:
            return self._by_join.with_hits(queries)
        return (
            with_top_hits(queries, self._search(local), self.k)
            if len(local)
            else queries.withColumn("hits", no_hits)
        )

    def _search(self, queries: pa.Table) -> DataFrame:
        """Scan each query's home cell to bound its search radius, then scan all cells within that radius."""
        boxes = self._snapshot.boxes()
        vectors = to_matrix(queries["vector"])
        sq_radii = queries["reach"].to_numpy().copy()
        home = boxes.home_of(vectors)
        home_hits = self._scan(
            home.tolist(), np.arange(len(queries)), vectors, sq_radii, home
        )
        bounds = (
            home_hits.select(
                "id", hit_squared_distance(F.get("hits", self.k - 1)).alias("bound")
            )
            .dropna()
            .toArrow()
        )
        np.minimum.at(
            sq_radii,
            bounds["id"].to_numpy(),
            bounds["bound"].to_numpy() * TOLERANCE_FACTOR,
        )
        candidate_cells = [
            *home.tolist(),
            *(cell for cell, _ in boxes.reached(vectors, sq_radii, home)),
        ]
        return self._scan(candidate_cells, queries["id"].to_numpy(), vectors, sq_radii)

    def _scan(
        self,
        cells: list[int],
        ids: np.ndarray,
        vectors: np.ndarray,
        sq_radii: np.ndarray,
        home: np.ndarray | None = None,
    ) -> DataFrame:
        """Return ``(id, hits)`` from each given cell, for the queries whose search radius intersects it.

        If ``home`` is given, each query searches only its home cell.
        """
        k = self.k
        broadcast_queries = share(
            self._snapshot.folder.spark, (ids, vectors, sq_radii, home)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, vectors, sq_radii, home = broadcast_queries.value
            for batch in batches:
                for cell, row_indices in group_indices_by_value(
                    batch["cell"].to_numpy()
                ):
                    leaves = pa.table(batch.take(row_indices))
                    box = to_matrix(leaves["lows"]).min(axis=0), to_matrix(
                        leaves["highs"]
                    ).max(axis=0)
                    mask = (
                        squared_distances_to_box(vectors, *box) <= sq_radii
                        if home is None
                        else home == cell
                    )
                    if mask.any():
                        yield from search_leaves(
                            leaves, ids[mask], vectors[mask], sq_radii[mask], k
                        ).to_batches()

        return (
            self._snapshot.only(cells)
            .leaves()
            .drop("appid", "theta")
            .mapInArrow(scan_partition, f"id bigint, hits {HITS_TYPE}")
        )


class _StoredBlockIndex(BlockIndex):
    """Block join index that treats each stored cell as a single part."""

    def __init__(self, snapshot: Snapshot, k: int):
        spark = snapshot.folder.spark
        cell_sizes = pa.Table.from_pylist(
            [{"cell": cell.number, "point_rows": cell.rows} for cell in snapshot.cells]
        )
        cells = spark.createDataFrame(cell_sizes).selectExpr(
            "*", "0L AS group", "1L AS parts"
        )
        super().__init__(
            share(spark, {0: snapshot.boxes()}), cells, CELL_ROWS.of(spark), k
        )
        self._snapshot = snapshot

    def _leaves_of(self, requested_cells: DataFrame) -> DataFrame:
        pruned_snapshot = self._snapshot.only(
            cell_id for (cell_id,) in requested_cells.select("cell").collect()
        )
        return (
            pruned_snapshot.leaves()
            .drop("appid", "theta")
            .selectExpr("*", "0L AS group", "0L AS part")
        )
