"""Partitioned Parquet outputs where each write replaces only the affected partitions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from topicloom.sources.files import HadoopPath, VersionedFolder

_MANIFEST_FILE = "_parts.json"


class PartedFolder(VersionedFolder):
    """A folder where each version stores the partitions it wrote and a manifest of all active partitions.

    The manifest has a ``path`` relative to this folder for each entry in ``parts``, plus any writer metadata.
    A single marker commits the data and manifest atomically, so an interrupted write is never partly visible.
    """

    def is_parted(self) -> bool:
        """Return whether the latest committed version exists and has a partition manifest."""
        latest = next(self.newest_first(), None)
        return (
            latest is not None
            and HadoopPath(
                self.spark, f"{self.path}/{latest.name}/{_MANIFEST_FILE}"
            ).is_file()
        )

    def listing(self) -> dict:
        if (latest := next(self.newest_first(), None)) is None:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return json.loads(
            HadoopPath(
                self.spark, f"{self.path}/{latest.name}/{_MANIFEST_FILE}"
            ).read_text()
        )

    def read_parts(self, paths: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read the given partitions without listing or opening any others."""
        if full_paths := [f"{self.path}/{path}" for path in paths]:
            return self.spark.read.schema(schema).parquet(*full_paths)
        return self.spark.createDataFrame([], schema).limit(0)

    def write_parts(
        self, version_path: str, df: DataFrame, part_number: Column
    ) -> dict[int, str]:
        """Write rows to a new version's folder and return a mapping of partition number to relative path."""
        df.withColumn("part_number", part_number).write.mode("append").partitionBy(
            "part_number"
        ).parquet(version_path)
        names = HadoopPath(self.spark, version_path).names("part_number=*")
        return {
            int(name.partition("=")[2]): f"{version_path.rpartition('/')[2]}/{name}"
            for name in names
        }

    def write_listing(
        self, version_path: str, parts: list[dict], **metadata: object
    ) -> None:
        HadoopPath(self.spark, f"{version_path}/{_MANIFEST_FILE}").create_file(
            json.dumps({**metadata, "parts": parts})
        )

    def current_paths(self) -> list[str]:
        return [f"{self.path}/{part['path']}" for part in self.listing()["parts"]]

    def superseded_paths(self) -> list[str]:
        written_paths = (
            f"{version_path}/{name}"
            for version_path in super().current_paths()
            for name in HadoopPath(self.spark, version_path).names("part_number=*")
        )
        return sorted(
            {*super().superseded_paths(), *written_paths} - set(self.current_paths())
        )
