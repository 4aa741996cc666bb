"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in each shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.documents import packed, unpack_columns
from topicloom.llm.ranks import GroupRanker, hash_to_unit_interval, row_hash


def assign_shards(
    documents: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position within its shard), both numbered consecutively from 0.

    The rows of each source are ordered by a seeded hash and spaced evenly from 0 to 1. All rows are then
    sorted by that fractional rank and split into shards whose sizes differ by at most one. Every shard,
    and every contiguous range within it, approximates the overall source distribution. Each source
    has its own starting offset, so that small sources do not cluster in the middle.

    Null is treated as its own source. Every row gets a unique slot regardless of its id and text, and
    duplicates are distributed like other rows. The result is independent of input partitioning. With
    fewer rows than shards, some shards are empty, and empty input gives empty output. Existing ``shard``
    and ``slot`` columns are overwritten. Shards are balanced by row count, not text length.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive: {num_shards}")
    rows = packed(documents, source=F.struct(stratify_by), tie=row_hash(documents))
    rows = rows.withColumn(
        "draw", hash_to_unit_interval(F.xxhash64(F.lit(seed), "tie"))
    )
    source_ranked = GroupRanker(rows, ["source"], "draw", ["tie"]).ranked()

    fractional_rank = (
        F.col("rank") + hash_to_unit_interval(F.xxhash64(F.lit(seed), "source"))
    ) / F.col("group_rows")
    interleaved = source_ranked.select("row", "source", fractional_rank.alias("place"))
    globally_ranked = GroupRanker(interleaved, [], "place", ["source"]).ranked()

    sharded = globally_ranked.withColumn(
        "shard", F.expr(f"rank * {num_shards} div group_rows")
    )
    first_rank = F.expr(f"(shard * group_rows + {num_shards - 1}) div {num_shards}")
    return unpack_columns(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("rank") - first_rank
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in name order gives its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
