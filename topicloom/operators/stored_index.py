"""A persistent search index that is built once, updated incrementally by cell, and queried by later jobs.

Similar mixtures are stored together in cells, each a Parquet partition of packed leaves. A small manifest
records each cell's bounding box. A new article is assigned to the cell with the nearest box, and a cell
that exceeds twice its target size is split. Bounding boxes always fit their cells' contents exactly, so
searches stay exact regardless of the index's update history.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint, share
from topicloom.functions.once import with_column_once
from topicloom.kernels.arrays import iter_group_matrices
from topicloom.kernels.spatial import KdPartitioner
from topicloom.limits import CELL_ROWS
from topicloom.operators.block_search import LEAF_SCHEMA, locate_cell, pack_leaves
from topicloom.operators.cells import sample_points
from topicloom.operators.mixtures import filter_valid_mixtures
from topicloom.operators.neighbors import as_points
from topicloom.operators.stored_search import Cell, Snapshot
from topicloom.sources.parts import PartedFolder

# Cell size is adjusted to keep the cell count roughly within these bounds. The upper bound limits the manifest size.
_FEW_CELLS, _MANY_CELLS = 8, 50_000
_MIN_CELL_ROWS = 256


class SearchIndex:
    """A versioned index stored in a folder. Each change commits a new version atomically and deletes no files.

    Mixtures are passed as one ``(articleid, appid, theta)`` row per article. Those that are all zero, or do
    not have one weight in [0, 1] per topic, are ignored. An update scans the ids in all cells, but rewrites
    only the cells that gain or lose an article.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = PartedFolder(spark, folder)

    def has(self, label: str = "*") -> bool:
        """Return whether a version with this label (by default, any version) was ever committed."""
        return self._folder.has(label)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. This reads one small file and triggers no Spark job."""
        manifest = self._folder.listing()
        return Snapshot(
            self._folder,
            manifest["topic_count"],
            tuple(Cell(**part) for part in manifest["parts"]),
        )

    def build(self, mixtures: DataFrame, topic_count: int) -> None:
        """Rebuild the index from scratch with only these articles."""
        self._replace(
            Snapshot(self._folder, topic_count),
            set(),
            _points(filter_valid_mixtures(mixtures, topic_count)),
        )

    def merge(self, mixtures: DataFrame, label: str = "") -> None:
        """Upsert these articles by ``articleid``."""
        snapshot = self.current()
        upserts = _points(filter_valid_mixtures(mixtures, snapshot.topic_count))
        if snapshot.cells:
            upserts = upserts.withColumn(
                "group", locate_cell(share(self._folder.spark, {0: snapshot.boxes()}))
            )
        upserts = checkpoint(upserts)
        affected_cells = snapshot.cells_holding(upserts) | {
            cell for (cell,) in upserts.select("group").distinct().collect()
        }
        self._replace(
            snapshot,
            affected_cells,
            _exclude_articles(snapshot.only(affected_cells), upserts).unionByName(
                upserts
            ),
            label,
        )

    def withdraw(self, articles: DataFrame, label: str = "") -> None:
        """Delete articles by ``articleid``. Unknown, duplicate and null ids are tolerated."""
        snapshot = self.current()
        articles = checkpoint(articles.select("articleid").distinct())
        affected_cells = snapshot.cells_holding(articles)
        self._replace(
            snapshot,
            affected_cells,
            _exclude_articles(snapshot.only(affected_cells), articles),
            label,
        )

    def _replace(
        self,
        snapshot: Snapshot,
        affected_cells: set[int],
        points: DataFrame,
        label: str = "",
    ) -> None:
        """Commit a version that replaces the affected cells with ``points``, whose ``group`` column holds their cell id."""
        points, cells = checkpoint(points), list(snapshot.without(affected_cells).cells)
        position_by_cell = {
            cell.number: position for position, cell in enumerate(snapshot.cells)
        }
        with self._folder.new_version(full=not cells, label=label) as version:
            if group_sizes := dict(points.groupBy("group").count().collect()):
                total_rows = sum(group_sizes.values()) + sum(
                    cell.rows for cell in cells
                )
                assigned, source_groups = _split_into_cells(
                    points,
                    group_sizes,
                    self._cell_rows(total_rows),
                    max(position_by_cell, default=0) + 1,
                )
                leaves = pack_leaves(
                    assigned.select("cell", "id", "vector", "appid", "theta"), "cell"
                )
                cells += _describe(
                    snapshot, self._folder.write_parts(version, leaves, F.col("cell"))
                )
                position_by_cell |= {
                    cell_id: position_by_cell.get(group, 0)
                    for cell_id, group in source_groups.items()
                }
            cells.sort(key=lambda cell: (position_by_cell[cell.number], cell.number))
            self._folder.write_listing(
                version,
                [cell._asdict() for cell in cells],
                topic_count=snapshot.topic_count,
            )

    def _cell_rows(self, articles: int) -> int:
        preferred_rows = max(articles // _FEW_CELLS, _MIN_CELL_ROWS)
        return max(
            min(preferred_rows, CELL_ROWS.of(self._folder.spark)),
            articles // _MANY_CELLS,
        )


def _points(mixtures: DataFrame) -> DataFrame:
    column_types = {"articleid": "bigint", "appid": "bigint", "theta": "array<double>"}
    return as_points(
        mixtures.select(
            *(F.col(name).cast(dtype) for name, dtype in column_types.items())
        ),
        "articleid",
        "theta",
    )


def _exclude_articles(cells: Snapshot, articles: DataFrame) -> DataFrame:
    """Return the points in ``cells``, excluding the given articles."""
    remaining = cells.articles().join(
        broadcast_if_small(checkpoint(articles, "articleid")), "articleid", "left_anti"
    )
    return as_points(remaining, "articleid", "theta", F.col("cell")).drop("cell")


def _split_into_cells(
    points: DataFrame, group_sizes: dict[int, int], target_rows: int, first_cell_id: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign each point a new ``cell``, and return the points with a mapping from cell id to source group.

    Ids start at ``first_cell_id``. A group of up to twice ``target_rows`` stays one cell. A larger group is
    split into regions based on a sample, and a region that is still too large, such as one with many
    duplicates of a common mixture, is hash-partitioned by id.
    """
    spark = points.sparkSession
    max_rows = 2 * target_rows
    if oversized_groups := [
        group for group, size in group_sizes.items() if size > max_rows
    ]:
        sample, samples_per_cell, _ = sample_points(
            points.filter(F.col("group").isin(oversized_groups)), target_rows
        )
        partitioners = {
            group: KdPartitioner(vectors, samples_per_cell)
            for group, _, vectors in iter_group_matrices(
                sample["group"], sample["vector"]
            )
        }
        points = with_column_once(
            points, "region", locate_cell(share(spark, partitioners))
        )
        regions = sorted(
            map(tuple, points.groupBy("group", "region").count().collect())
        )
    else:
        points = points.withColumn("region", F.lit(0))
        regions = [(group, 0, size) for group, size in group_sizes.items()]
    cell_ranges, source_groups = [], {}
    for group, region, size in regions:
        start = first_cell_id + len(source_groups)
        cell_count = -(-size // max_rows)
        cell_ranges.append(
            {"group": group, "region": region, "start": start, "count": cell_count}
        )
        source_groups |= dict.fromkeys(range(start, start + cell_count), group)
    joined = points.join(
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(cell_ranges))),
        ["group", "region"],
    )
    return (
        joined.withColumn(
            "cell", F.col("start") + F.pmod(F.hash("id"), F.col("count"))
        ),
        source_groups,
    )


def _describe(index: Snapshot, paths: dict[int, str]) -> list[Cell]:
    """Compute the row count, minimum id and bounding box of each newly written cell from its leaves."""
    leaves = index.folder.read_parts(paths.values(), f"cell bigint, {LEAF_SCHEMA}")
    bounds = (
        F.expr(
            f"array({', '.join(f'{agg_func}({bound_col}[{topic}])' for topic in range(index.topic_count))})"
        )
        for agg_func, bound_col in (("min", "lows"), ("max", "highs"))
    )
    cell_stats = leaves.groupBy("cell").agg(
        F.sum(F.size("ids")), F.min(F.array_min("ids")), *bounds
    )
    return [
        Cell(cell_id, paths[cell_id], *stats)
        for cell_id, *stats in cell_stats.collect()
    ]
