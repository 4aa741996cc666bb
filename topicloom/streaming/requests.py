"""Streaming source for article requests, with exactly-once micro-batch processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicloom.sources.catalog import SCHEMAS
from topicloom.sources.files import HadoopPath

# Without coalescing, a small batch spans all state partitions and writes one tiny file per partition.
_MIN_REQUESTS_PER_TASK = 400
_BYTES_PER_CORE = 128 << 20


def read_requests(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or a single Parquet file with the declared schema.

    Unless ``files_per_batch`` is given, a backlog is split into batches small enough for the cluster to cache.
    """
    reader = spark.readStream.schema(SCHEMAS["article_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BYTES_PER_CORE,
        )
    if HadoopPath(spark, path).is_file():
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class RequestStream:
    """A streaming DataFrame of requests and the checkpoint location of the job that consumes it.

    With a trigger ``interval`` such as ``"30 seconds"``, the job keeps running. Without one, it processes
    all available data and stops.
    """

    requests: DataFrame
    checkpoint_folder: str
    interval: str | None = None

    def until_caught_up(self) -> "RequestStream":
        """Return a copy of the stream that stops after processing the data available at its start."""
        return replace(self, interval=None)

    def once_each(self) -> "RequestStream":
        """Deduplicate requests by ``request_id``.

        There is no watermark, because late requests must not be dropped and a duplicate may
        arrive at any time. The state store holds one id per request.
        """
        locally_deduped_df = self.requests.mapInArrow(
            _drop_local_duplicates, self.requests.schema
        )
        return replace(self, requests=locally_deduped_df.dropDuplicates(["request_id"]))

    def for_each_batch(
        self, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_name)`` for each micro-batch.

        After a restart, the last batch may be replayed under the same name. Tables skip batch names
        they have already committed, which makes the job exactly-once end to end.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # Spark commits a batch's state only after every row is read, so materialize even skipped batches.
            row_count = batch_df.persist().count()
            try:
                handler(
                    batch_df.coalesce(row_count // _MIN_REQUESTS_PER_TASK + 1),
                    f"{query_id[:8]}.{batch_id}",
                )
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = self.requests.writeStream.option(
            "checkpointLocation", self.checkpoint_folder
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Spark shuffles a stream before deduplicating, so retry storms would cause skew."""
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
