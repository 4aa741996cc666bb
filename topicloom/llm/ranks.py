"""Skew-resistant row numbering within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint

_RANGES_PER_PARTITION = 3


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns. Use as the final sort key to keep row order deterministic across task retries."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in rows.columns]
    hashable = (
        "map<" not in dtype and "variant" not in dtype for _, dtype in rows.dtypes
    )
    return F.xxhash64(
        *(
            col if is_hashable else col.cast("string")
            for col, is_hashable in zip(columns, hashable)
        )
    )


class GroupRanker:
    """Ranks rows within groups by the ``place`` column, distributed between 0 and 1, and then by ``tiebreak_cols``.

    Each group is range-partitioned on ``place``. Tasks sort only within ranges, and the cumulative count of
    the preceding ranges offsets local row numbers into ranks. The input is scanned twice and shuffled once.
    Grouping columns must not contain nulls. With no grouping columns, the whole table is one group.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: list[str],
        place: str,
        tiebreak_cols: list[str],
    ):
        num_ranges = _RANGES_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._rows = rows.withColumn("range", F.floor(F.col(place) * num_ranges))
        self._groups = group_cols
        self._order = [place, *tiebreak_cols]
        self._counts = checkpoint(self._rows.groupBy(*group_cols, "range").count())

    def sizes(self) -> DataFrame:
        """Return one row per group, with its row count in ``group_rows``."""
        return self._counts.groupBy(*self._groups).agg(
            F.sum("count").alias("group_rows")
        )

    def ranked(self) -> DataFrame:
        """Return the input rows with a zero-based ``rank`` and their group's row count in ``group_rows``."""
        keys = [*self._groups, "range"]
        group_window = Window.partitionBy(*self._groups or [F.lit(0)])
        offsets = self._counts.select(
            *keys,
            (F.sum("count").over(group_window.orderBy("range")) - F.col("count")).alias(
                "rank"
            ),
            F.sum("count").over(group_window).alias("group_rows"),
        )
        local_rank = (
            F.row_number().over(Window.partitionBy(*keys).orderBy(*self._order)) - 1
        )
        return (
            self._rows.join(offsets, keys)
            .withColumn("rank", F.col("rank") + local_rank)
            .drop("range")
        )
