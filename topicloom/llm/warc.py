"""Write pages as WARC, make single-stream gzip archives seekable, and read them in parallel.

A single gzip stream is not splittable: one task must read it from the start. :func:`normalize_archives`
does this once, rewriting each record as a separate gzip member and indexing its offset. After that,
records support random access, and any number of tasks can read an archive in parallel.

Tasks open archives through ``pyarrow.fs``, so they must be stored on a shared mount, HDFS or an object store.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.llm.kernels.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    parse_http_message,
    open_decompressed,
    iter_records,
)
from topicloom.sources.files import HadoopPath, VersionedFolder

MIN_REVISIT_BYTES = 1000

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "source": "string",
        "archive": "string",
        "records": "int64",
        "bytes": "int64",
        "problem": "string",
    }
)
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": "string",
        "offset": "int64",
        "fields": _HEADER_FIELDS_TYPE,
        "http": _HEADER_FIELDS_TYPE,
        "payload": "binary",
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a WARC record per ``(page_id, url, html)`` row to a new directory, as one gzip stream per task.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id becomes a response record, and the others become revisits that refer to it.
    Rows tied for that id are all responses, and null ids sort lowest. Duplicate rows produce identical records.
    Whitespace and control characters in URLs are percent-encoded, and a null URL becomes ``about:blank``.
    Other columns are ignored, and empty input produces an empty archive. Each page must fit in memory.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        _encode_uri("url").alias("url"),
        html.alias("html"),
    )
    # Record headers use SHA-1, which has known collisions, so deduplicate on SHA-256 instead.
    pages = pages.withColumn("content", F.unhex(F.sha2("html", 256)))
    pages = pages.withColumn(
        "key", F.md5(F.concat_ws(" ", "page_id", "url", F.hex("content")))
    )
    revisits = _find_revisits(
        pages.where(F.octet_length("html") >= min_revisit_bytes).drop("html")
    )
    records = pages.join(broadcast_if_small(revisits), "key", "left").select(
        _format_record(captured_at or datetime.now(UTC))
    )
    # Use the fastest compression level, since these files are only read once, for normalization.
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def _encode_uri(url_col: str) -> Column:
    segments = F.split(F.coalesce(url_col, F.lit("about:blank")), r"(?=[\x00-\x20])")

    def encode_segment(segment: Column) -> Column:
        escaped = F.format_string(
            "%%%02X%s", F.ascii(segment), F.substr(segment, F.lit(2))
        )
        return F.when(segment.rlike(r"\A[\x00-\x20]"), escaped).otherwise(segment)

    return F.array_join(F.transform(segments, encode_segment), "")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the ``key`` of each duplicate page and the ``original`` it refers to, without shuffling payloads."""
    pages = checkpoint(pages)
    groups = pages.groupBy("content").agg(
        F.max(F.struct("page_id", "key", "url")).alias("original"), F.count("*")
    )
    # Materializing the aggregated table lets Spark split a join that is skewed by a very common payload.
    duplicate_groups = broadcast_if_small(
        groups.where(F.col("count(1)") > 1).select("content", "original")
    )
    duplicates = pages.join(duplicate_groups, "content").where(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    return duplicates.select("key", "original").distinct()


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the trailing blank lines. Null header fields are omitted."""

    def format_record_id(key_col: str) -> Column:
        return F.regexp_replace(
            key_col, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def when_revisit(value: str) -> Column:
        return F.when(F.col("original").isNotNull(), value)

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = F.concat(
        F.lit(http_prefix),
        F.octet_length("html"),
        F.lit("\r\n\r\n"),
        when_revisit("").otherwise(F.col("html")),
    )
    fields = {
        "WARC-Type": when_revisit("revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("key"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html")),
        "WARC-Profile": when_revisit(_REVISIT_PROFILE),
        "WARC-Refers-To": format_record_id("original.key"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": when_revisit(date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), block)


@dataclass(frozen=True)
class SeekableArchives:
    """The output of one :func:`normalize_archives` run at ``path``: archives, sidecar indexes and a manifest."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "SeekableArchives":
        """Open the latest complete output of :func:`normalize_archives` in ``directory``."""
        return cls(
            spark,
            *VersionedFolder(
                spark, HadoopPath(spark, directory).qualified()
            ).current_paths(),
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``source``, with its ``archive`` name, ``records``, ``bytes`` and any ``problem``."""
        return self.spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
            f"{self.path}/manifest"
        )

    def index(self) -> DataFrame:
        """Return each record's ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.

        Orphaned files from failed or duplicate task attempts are not in the manifest and are ignored.
        """
        sidecars = (
            self.spark.read.schema(_INDEX_SCHEMA)
            .option("pathGlobFilter", "*.index.jsonl")
            .json(self.path)
        )
        return sidecars.join(
            broadcast_if_small(self.manifest().select("archive")),
            "archive",
            "left_semi",
        )

    def read(
        self, index_rows: DataFrame | None = None, task_bytes: int = 32 << 20
    ) -> DataFrame:
        """Read all records, or seek to only those in ``index_rows``, a subset of :meth:`index`.

        Returns ``archive``, ``offset``, the WARC ``fields`` and ``http`` headers as maps keyed by lowercase
        name, and ``payload``, which is empty for revisits. Each task reads about ``task_bytes`` of an archive.
        """
        index_rows = (self.index() if index_rows is None else index_rows).select(
            "archive", "offset", "length"
        )
        path = self.path
        num_splits = (
            self.manifest().agg(F.sum(F.ceil(F.col("bytes") / task_bytes))).first()[0]
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records, num_bytes = [], 0
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for archive, members in groupby(entries, itemgetter("archive")):
                fs, archive_path = _resolve_filesystem(f"{path}/{archive}")
                with fs.open_input_file(archive_path) as file:
                    stream = io.BufferedReader(file, 256 << 10)
                    for member in members:
                        records.append(
                            member
                            | _fetch_record(stream, member["offset"], member["length"])
                        )
                        if (
                            num_bytes := num_bytes
                            + member["length"]
                            + len(records[-1]["payload"])
                        ) >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                            records, num_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        partitioned = index_rows.repartition(
            num_splits or 1, "archive", F.floor(F.col("offset") / task_bytes)
        )
        return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )


def normalize_archives(
    spark: SparkSession,
    source_glob: str,
    output_dir: str,
    compression_level: int = 6,
    salvage: bool = False,
) -> SeekableArchives:
    """Rewrite the WARC files matching a path or glob with one gzip member per record and a sidecar index.

    A source may be single-stream gzip, multi-member gzip or uncompressed. It is decompressed once, by one task
    that buffers a single compressed record at a time. Record bytes and order are preserved, and empty files
    are skipped. A corrupt source fails the job unless ``salvage`` is set, which keeps the records before the
    corruption and reports the error in the manifest. The output is committed atomically as the current
    version of ``output_dir``.
    """
    files = checkpoint(
        spark.read.format("binaryFile").load(source_glob).select("path", "length")
    )
    num_files, total_bytes = files.agg(F.count("*"), F.sum("length")).first()
    num_tasks = min(
        num_files,
        max(4 * spark.sparkContext.defaultParallelism, (total_bytes or 0) >> 26),
    )
    with VersionedFolder(
        spark, HadoopPath(spark, output_dir).qualified()
    ).new_version() as path:

        def normalize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for source in (
                source for batch in batches for source in batch["path"].to_pylist()
            ):
                manifest_row = _normalize_archive(source, path, compression_level)
                if manifest_row["problem"] and not salvage:
                    raise CorruptArchiveError(f"{source}: {manifest_row['problem']}")
                yield pa.RecordBatch.from_pylist([manifest_row], _MANIFEST_SCHEMA)

        manifest = files.repartition(num_tasks or 1).mapInArrow(
            normalize_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest.write.parquet(f"{path}/manifest")
    return SeekableArchives(spark, path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path. Unlike URIs, Hadoop paths are not percent-encoded."""
    return FileSystem.from_uri(
        quote(path, safe=":/@") if re.match(r"\w+:/", path) else path
    )


def _normalize_archive(source: str, output_dir: str, compression_level: int) -> dict:
    """Normalize one file and return its manifest row. Each attempt uses a unique name to avoid write conflicts."""
    archive = (
        f"{source.rpartition('/')[2].partition('.')[0]}-{uuid.uuid4().hex[:12]}.warc.gz"
    )
    manifest_row = {
        "source": source,
        "archive": archive,
        "records": 0,
        "bytes": 0,
        "problem": None,
    }
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(f"{output_dir}/{archive}")
    with (
        source_fs.open_input_stream(source_path, compression=None) as input_stream,
        target_fs.open_output_stream(
            target_path, compression=None, buffer_size=_BATCH_BYTES
        ) as output_stream,
        target_fs.open_output_stream(
            f"{target_path}.index.jsonl", compression=None, buffer_size=_BATCH_BYTES
        ) as sidecar,
    ):
        try:
            for header, fields, block in iter_records(open_decompressed(input_stream)):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                chunks = [
                    compressor.compress(header),
                    *map(compressor.compress, block),
                    compressor.compress(RECORD_END),
                ]
                length = output_stream.write(b"".join([*chunks, compressor.flush()]))
                index_entry = {
                    "archive": archive,
                    "offset": manifest_row["bytes"],
                    "length": length,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                sidecar.write(f"{json.dumps(index_entry)}\n".encode())
                manifest_row["records"] += 1
                manifest_row["bytes"] += length
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            manifest_row["problem"] = str(error)
    return manifest_row


def _fetch_record(archive: BinaryIO, offset: int, length: int) -> dict:
    archive.seek(offset)
    _, fields, block = next(
        iter_records(io.BytesIO(zlib.decompress(archive.read(length), _GZIP_WBITS)))
    )
    http_headers, payload = parse_http_message(fields, b"".join(block))
    return {
        "fields": list(fields.items()),
        "http": list(http_headers.items()),
        "payload": payload,
    }
