"""Output tables for jobs. All writes are atomic."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.files import VersionedFolder


class Table(Protocol):
    """A job's output table: a :class:`FolderTable` or a database table."""

    def exists(self) -> bool:
        """Return whether the table has been written to."""

    def read(self) -> DataFrame:
        """Read the current rows."""

    def append(self, rows: DataFrame, batch: str = "") -> None:
        """Append rows. Passing a ``batch`` name makes the write idempotent, so it is safe to retry."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""


class FolderTable:
    """A Parquet table in a :class:`VersionedFolder`."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.has()

    def read(self) -> DataFrame:
        return self._folder.spark.read.parquet(*self.paths())

    def paths(self) -> list[str]:
        """Return the plain Parquet folders of the current snapshot, for other tools to read."""
        return self._folder.current_paths()

    def append(self, rows: DataFrame, batch: str = "") -> None:
        self._write(rows, full=False, batch=batch)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        self._commit(rows, True, label)

    def holds(self, label: str) -> bool:
        """Return whether the table was last overwritten with this label and has not changed since."""
        return self._folder.holds(label)

    def _write(self, rows: DataFrame, full: bool, batch: str) -> None:
        if not (batch and self._folder.has(batch)):
            self._commit(rows, full, batch)

    def _commit(self, rows: DataFrame, full: bool, label: str) -> None:
        with self._folder.new_version(full, label) as path:
            rows.write.mode("append").parquet(path)


class MergeOnReadTable(FolderTable):
    """A keyed table that supports frequent small updates without a full rewrite for each.

    ``merge`` reduces rows to one per key, and must give the same result whether applied to all rows
    at once or incrementally. Updates are stored as deltas, merged on read, and compacted once the
    table has ``max_parts`` active versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        return self._merge(super().read())

    def append(self, rows: DataFrame, batch: str = "") -> None:
        if len(self._folder.current()) < self._max_parts:
            self._write(self._merge(rows), full=False, batch=batch)
        else:
            # Delete superseded versions before compaction, not after, to give active readers time to finish.
            self._folder.drop_superseded()
            self._write(
                self._merge(super().read().unionByName(rows)), full=True, batch=batch
            )


def filter_new_rows(table: Table, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not already in the table."""
    return (
        rows.join(table.read().select(key), key, "left_anti")
        if table.exists()
        else rows
    )
