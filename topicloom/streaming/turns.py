"""Order streaming requests by arrival time across files and micro-batches."""

import logging
from collections.abc import Iterator
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.ranking import with_row_index
from topicloom.sources.files import HadoopPath, Version, VersionedFolder

logger = logging.getLogger(__name__)

ARRIVAL_ORDER_COLUMNS = ("received_at", "request_id")

_PENDING = -1


class ArrivalOrderQueue:
    """A durable queue that accepts out-of-order requests and emits them sorted by :data:`ARRIVAL_ORDER_COLUMNS`.

    Batches are buffered in an inbox. A release sorts all due requests and stages them as consecutive chunks of
    ``turn_rows`` rows, partitioned by ``turn``. It is committed before its first chunk is emitted, so a restart
    replays identical chunks. Its cost depends only on the pending requests, not on earlier releases.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, turn_rows: int):
        self._spark = spark
        self._schema = schema
        self._turn_rows = turn_rows
        self._inbox, self._releases = (
            VersionedFolder(spark, f"{folder}/{name}") for name in ("inbox", "releases")
        )

    def add(self, requests: DataFrame, batch_name: str) -> None:
        """Enqueue a batch, unless one with the same name already exists."""
        if not self._inbox.has(batch_name):
            with self._inbox.new_version(full=False, label=batch_name) as path:
                requests.write.mode("append").parquet(path)

    def turns(self, cutoff: datetime | None = None) -> Iterator[tuple[DataFrame, str]]:
        """Release requests received up to ``cutoff`` (all if ``None``) and yield each chunk with its unique name.

        The previous release's chunks are replayed first, in case processing was interrupted. The caller
        must skip names it has already processed and finish each chunk before requesting the next.
        """
        last_release = next(self._releases.newest_first(), None)
        if last_release:
            yield from self._turns_of(last_release)
        if self._release(last_release, cutoff):
            yield from self._turns_of(next(self._releases.newest_first()))

    def _release(self, last_release: Version | None, cutoff: datetime | None) -> bool:
        """Stage any due requests. The release label is its high-water mark: the last batch number it includes."""
        high_water_mark = int(last_release.label) if last_release else 0
        batches = list(
            takewhile(
                lambda batch: batch.number > high_water_mark, self._inbox.newest_first()
            )
        )
        paths = [f"{self._inbox.path}/{batch.name}" for batch in batches]
        if (
            last_release
            and HadoopPath(self._spark, self._path(last_release, _PENDING)).is_folder()
        ):
            paths.append(self._path(last_release, _PENDING))
        is_due = (
            F.lit(True)
            if cutoff is None
            else F.coalesce(F.col("received_at") <= cutoff, F.lit(True))
        )
        if not paths or (due_df := self._read(*paths).filter(is_due)).isEmpty():
            return False
        if last_release:
            self._warn_of_latecomers(due_df, last_release)
        indexed_df = with_row_index(due_df, "place", *ARRIVAL_ORDER_COLUMNS)
        staged_df = indexed_df.withColumn(
            "turn", F.expr(f"place div {self._turn_rows}")
        ).drop("place")
        pending_df = (
            self._read(*paths).filter(~is_due).withColumn("turn", F.lit(_PENDING))
        )
        with self._releases.new_version(
            label=str(batches[0].number if batches else high_water_mark)
        ) as path:
            staged_df.union(pending_df).write.mode("append").partitionBy(
                "turn"
            ).parquet(path)
        self._releases.drop_superseded()
        return True

    def _warn_of_latecomers(self, due_df: DataFrame, last_release: Version) -> None:
        last_chunk_df = self._read(
            self._path(last_release, self._turn_count(last_release) - 1)
        )
        (max_received_micros,) = last_chunk_df.agg(
            F.max(F.unix_micros("received_at"))
        ).first()
        if late_count := due_df.filter(
            F.unix_micros("received_at") < F.lit(max_received_micros)
        ).count():
            logger.warning(
                "%d requests turned up after later ones were answered; they are next in turn",
                late_count,
            )

    def _turns_of(self, release: Version) -> Iterator[tuple[DataFrame, str]]:
        for chunk_index in range(self._turn_count(release)):
            yield self._read(
                self._path(release, chunk_index)
            ), f"{release.name.rpartition('-')[2]}.{chunk_index}"

    def _turn_count(self, release: Version) -> int:
        return len(
            list(
                HadoopPath(self._spark, f"{self._releases.path}/{release.name}").names(
                    "turn=[0-9]*"
                )
            )
        )

    def _path(self, release: Version, chunk_index: int) -> str:
        return f"{self._releases.path}/{release.name}/turn={chunk_index}"

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
