"""A Parquet table hash-bucketed by key, so that updates rewrite only the affected buckets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.cluster import checkpoint
from topicloom.sources.parts import PartedFolder

_MIN_BUCKETS, _MAX_BUCKETS = 16, 1 << 16


class BucketedTable:
    """A :class:`~topicloom.sources.tables.Table` stored in buckets of about ``rows_per_bucket`` rows.

    :meth:`replace` sets the bucket count, so call it again to rebucket once the table has grown severalfold.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, rows_per_bucket: int = 500_000
    ):
        self._folder = PartedFolder(spark, path)
        self._key = key
        self._bucket_rows = rows_per_bucket

    def exists(self) -> bool:
        return self._folder.has()

    def read(self) -> DataFrame:
        return self._buckets().read()

    def paths(self) -> list[str]:
        """Return the table's current plain Parquet folders, one per non-empty bucket."""
        return self._folder.current_paths()

    def replace(self, rows: DataFrame) -> None:
        rows = checkpoint(rows)
        num_buckets = min(
            max(rows.count() // self._bucket_rows, _MIN_BUCKETS), _MAX_BUCKETS
        )
        Buckets(
            self._folder,
            self._key,
            rows.schema.toNullable(),
            num_buckets,
            {},
            frozenset(range(num_buckets)),
        ).replace(rows)

    def append(self, rows: DataFrame, batch: str = "") -> None:
        if not self.exists():
            self.replace(rows.limit(0))
        if not (batch and self._folder.has(batch)):
            affected_buckets = self.buckets_of(rows := checkpoint(rows))
            affected_buckets.replace(affected_buckets.read().unionByName(rows), batch)

    def buckets_of(self, rows: DataFrame) -> "Buckets":
        """Return the buckets that the keys in ``rows`` hash to, whether or not those keys exist yet."""
        return self._buckets(rows)

    def _buckets(self, rows: DataFrame | None = None) -> "Buckets":
        manifest = self._folder.listing()
        if manifest["key"] != self._key:
            raise ValueError(
                f"{self._folder.path} is laid out by {manifest['key']}, not by {self._key}"
            )
        schema = StructType.fromJson(manifest["schema"])
        num_buckets = manifest["buckets"]
        bucket_ids = range(num_buckets)
        if rows is not None:
            bucket_ids = (
                bucket_id
                for (bucket_id,) in rows.select(
                    _bucket_id(self._key, schema, num_buckets)
                )
                .distinct()
                .collect()
            )
        paths = {part["number"]: part["path"] for part in manifest["parts"]}
        return Buckets(
            self._folder, self._key, schema, num_buckets, paths, frozenset(bucket_ids)
        )


@dataclass(frozen=True)
class Buckets:
    """A subset (``chosen``) of a table's ``count`` buckets that can be read and overwritten independently."""

    folder: PartedFolder
    key: str
    schema: StructType
    count: int
    paths: dict[int, str]
    chosen: frozenset[int]

    def read(self) -> DataFrame:
        return self.folder.read_parts(
            (self.paths[bucket_id] for bucket_id in self.paths.keys() & self.chosen),
            self.schema,
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the selected buckets with ``rows``. Raise ``ValueError`` if a row hashes to any other bucket."""
        unchanged_paths = {
            bucket_id: path
            for bucket_id, path in self.paths.items()
            if bucket_id not in self.chosen
        }
        bucket_col = _bucket_id(self.key, self.schema, self.count)
        repartitioned = rows.to(self.schema).repartition(
            len(self.chosen) or 1, bucket_col
        )
        with self.folder.new_version(
            full=not unchanged_paths, label=label
        ) as version_path:
            written_paths = self.folder.write_parts(
                version_path, repartitioned, bucket_col
            )
            if not written_paths.keys() <= self.chosen:
                raise ValueError("some rows belong to other buckets")
            parts = [
                {"number": bucket_id, "path": path}
                for bucket_id, path in sorted((unchanged_paths | written_paths).items())
            ]
            self.folder.write_listing(
                version_path,
                parts,
                key=self.key,
                buckets=self.count,
                schema=self.schema.jsonValue(),
            )


def _bucket_id(key: str, schema: StructType, num_buckets: int) -> Column:
    """Hash the key to a bucket id, first casting it to the stored type because the hash is type-dependent."""
    return F.pmod(F.xxhash64(F.col(key).cast(schema[key].dataType)), F.lit(num_buckets))
