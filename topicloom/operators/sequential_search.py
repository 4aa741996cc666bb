"""Exact nearest neighbors for a sequence of points, each upserted immediately after its own search.

Each version of a point is valid for an interval of sequence numbers (``turn``). The interval is split into
aligned blocks with power-of-two lengths, and each sequence number falls in one block of each length. A query
therefore shares exactly one block with each version valid for it, so the sequence runs as one grouped search.

Short blocks would create two groups per query, so the minimum block length is one window. The few versions that
start or end inside a window, at most two per sequence number, are compared directly with that window's queries.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.kernels.arrays import to_matrix
from topicloom.kernels.spatial import masked_knn
from topicloom.operators.exact_search import exact_index
from topicloom.operators.neighbors import HITS_TYPE, as_neighbors
from topicloom.operators.ranking import with_row_index

_LEVELS = 64

# Base-2 logarithm of the window size, in sequence numbers.
_WINDOW_LEVEL = 10


def search_in_turn(
    stored: DataFrame, upserts: DataFrame, k: int, *order_by: str
) -> DataFrame:
    """Add ``neighbors`` to each row of ``upserts``, searching the stored points with all earlier upserts applied.

    Both tables have an ``id`` and a quantized ``vector``. An upsert replaces any existing point with
    the same id. ``order_by`` must have no ties.
    """
    upserts = with_row_index(upserts, "turn", *order_by)
    max_level = max(upserts.count().bit_length(), _WINDOW_LEVEL)
    end_sentinel = F.lit(1 << max_level).cast("long")

    # Adjacent rows in this order are consecutive versions. Unlike a window function, this spreads a skewed id across partitions.
    history = with_row_index(
        upserts.select("id", "turn", "vector"), "place", "id", "turn"
    )
    successors = history.selectExpr("place - 1 AS place", "id", "turn + 1 AS until")
    new_versions = history.join(successors, ["place", "id"], "left").selectExpr(
        "id", "vector", "turn + 1 AS since", "until"
    )
    expirations = broadcast_if_small(
        upserts.groupBy("id").agg((F.min("turn") + 1).alias("until"))
    )
    stored_versions = stored.join(expirations, "id", "left").selectExpr(
        "id", "vector", "0L AS since", "until"
    )

    is_unchanged = (F.col("since") == 0) & F.col("until").isNull()
    blocks = _blocks(F.col("since"), F.coalesce("until", end_sentinel), max_level)
    groups = F.explode(
        F.when(is_unchanged, F.array(F.lit(max_level))).otherwise(blocks)
    )
    versions = stored_versions.union(checkpoint(new_versions))
    index = exact_index(versions.select("id", groups.alias("group"), "vector"), k)

    queries = upserts.select(
        "turn", "vector", F.explode(_levels(max_level)).alias("level")
    )
    queries = queries.selectExpr(
        "turn",
        "vector",
        f"turn * {_LEVELS} + level AS id",
        f"shiftright(turn, level) * {_LEVELS} + level AS group",
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("neighbors"))), 1, k)
    candidates = (
        index.search(queries)
        .select("turn", "neighbors")
        .union(_inside_windows(versions, upserts, k))
    )
    return upserts.join(
        candidates.groupBy("turn").agg(top_k.alias("neighbors")), "turn"
    ).drop("turn")


def _inside_windows(versions: DataFrame, upserts: DataFrame, k: int) -> DataFrame:
    """Find each ``turn``'s ``neighbors`` among the versions valid at that turn but not for its entire window."""
    window_size = 1 << _WINDOW_LEVEL
    end_sentinel = 1 << 62

    def search_window(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return pa.table({})
        seq_nums = queries["turn"].to_numpy()[:, None]
        ids = points["id"].to_numpy()
        is_valid = (points["since"].to_numpy() <= seq_nums) & (
            seq_nums < points["until"].fill_null(end_sentinel).to_numpy()
        )
        hits = masked_knn(
            to_matrix(queries["vector"]), ids, to_matrix(points["vector"]), is_valid, k
        )
        return pa.table({"turn": queries["turn"], "hits": hits})

    boundary_windows = (
        F.expr(f"if({bound} % {window_size} > 0, {bound} DIV {window_size}, NULL)")
        for bound in ("since", "until")
    )
    points = versions.withColumn(
        "window",
        F.explode(F.array_distinct(F.array_compact(F.array(*boundary_windows)))),
    )
    queries = upserts.selectExpr("turn", "vector", f"turn DIV {window_size} AS window")
    # Both sides derive from the upserts, so assign new attribute ids to avoid ambiguous column references.
    queries, points = (
        df.toDF(*df.columns).groupBy("window") for df in (queries, points)
    )
    search_results = queries.cogroup(points).applyInArrow(
        search_window, f"turn bigint, hits {HITS_TYPE}"
    )
    return search_results.select("turn", as_neighbors("hits").alias("neighbors"))


def _levels(max_level: int) -> Column:
    return F.sequence(F.lit(_WINDOW_LEVEL), F.lit(max_level))


def _blocks(valid_from: Column, valid_to: Column, max_level: int) -> Column:
    """Return the fewest blocks that cover the complete windows in ``[valid_from, valid_to)``, at most two per level."""

    def get_level_blocks(level: Column) -> Column:
        start = F.call_function("shiftright", valid_from - 1, level) + 1
        end = F.call_function("shiftright", valid_to, level)
        edges = F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
        return F.array(*(F.when(start < end, edge * _LEVELS + level) for edge in edges))

    return F.array_compact(F.flatten(F.transform(_levels(max_level), get_level_blocks)))
