"""Global ranking without moving the whole table into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint

_MAX_MERGED_ROWS = 10_000_000


def most_frequent(counts: DataFrame, key: str, count: str, size: int) -> DataFrame:
    """Return the top ``size`` rows in descending ``count`` order, breaking ties by ``key``.

    A single task merges the top rows of every partition. If that would be too many rows, a histogram
    first finds the minimum qualifying count, and rows below it are filtered out.
    """
    conf = counts.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")) * size
        > _MAX_MERGED_ROWS
    ):
        counts = checkpoint(counts)
        histogram = (
            counts.groupBy(count).agg(F.count("*")).orderBy(F.desc(count)).take(size)
        )
        running_totals = accumulate(row_count for _, row_count in histogram)
        cutoff = next(
            (
                value
                for (value, _), row_count in zip(histogram, running_totals)
                if row_count >= size
            ),
            0,
        )
        counts = counts.filter(F.col(count) >= cutoff)
    return counts.orderBy(F.desc(count), key).limit(size)


def with_row_index(
    rows: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must have no ties.

    Range partitioning uses all sort columns, so the last one spreads a skewed leading key across partitions.
    """
    return with_stored_row_index(checkpoint(rows.orderBy(*order_by)), output_col)


def with_stored_row_index(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index in the existing order of a checkpointed, optionally filtered DataFrame.

    Only per-partition row counts are collected to the driver.
    """
    # The low 33 bits of this id are the row index within the partition.
    local_index = F.monotonically_increasing_id() % (1 << 33)
    partition_count = rows.rdd.getNumPartitions()
    if partition_count <= 1:
        return rows.withColumn(output_col, local_index)
    partition_sizes = dict(rows.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (partition_sizes.get(partition, 0) for partition in range(partition_count)),
        initial=0,
    )
    offsets = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")
    return rows.withColumn(output_col, offsets[F.spark_partition_id()] + local_index)
