"""All pages, URLs and corrupt archives in this module are synthetic test data."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal, collect_column
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator
from topicloom.llm.queries import archived_pages
from topicloom.llm.warc import SeekableArchives, normalize_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\turn:x:{record_number}\r\nContent-Length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


BLOCKS = [
    b"",
    make_warc_record(99, b"quoted"),
    bytes(range(256)) * 10_000,
    b"\r\n\r\n",
    b"last",
]
RECORDS = [make_warc_record(i, block) for i, block in enumerate(BLOCKS)]


def read_gzip_members(data: bytes):
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset = 0
    while offset < len(data):
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(data[offset:])
        yield offset, (
            length := len(data) - offset - len(decompressor.unused_data)
        ), content
        offset += length


def get_local_path(archives: SeekableArchives) -> Path:
    return Path(archives.path.removeprefix("file:"))


@pytest.fixture
def source(tmp_path):
    def write_source_file(data: bytes) -> str:
        (file := tmp_path / "a crawl 100%.warc.gz").write_bytes(data)
        return str(file)

    return write_source_file


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda data: gzip.compress(data[:50]) + gzip.compress(data[50:]),
    ],
)
def test_normalize_writes_one_indexed_gzip_member_per_record(
    spark, source, output, pack
):
    normalize_archives(spark, source(pack(b"".join(RECORDS))), output)
    archives = SeekableArchives.open(spark, output)
    (archive,) = get_local_path(archives).glob("*.warc.gz")
    members = list(read_gzip_members(archive.read_bytes()))
    assert [content for *_, content in members] == RECORDS
    expected = [
        (offset, length, "resource", f"urn:x:{i}")
        for i, (offset, length, _) in enumerate(members)
    ]
    assert_rows_equal(
        archives.index().select("offset", "length", "record_type", "url"), expected
    )
    records_df = archives.read(task_bytes=2000)
    assert (
        records_df.rdd.getNumPartitions() > 1
        and collect_column(records_df.orderBy("offset"), "payload") == BLOCKS
    )


def test_seeks_to_single_record_and_ignores_orphaned_files(spark, source, output):
    archives = normalize_archives(
        spark, source(gzip.compress(b"".join(RECORDS))), output
    )
    (archive,), (sidecar,) = get_local_path(archives).glob("*.warc.gz"), get_local_path(
        archives
    ).glob("*.jsonl")
    # Simulate the partial index file a task leaves behind when its executor is lost.
    sidecar.with_name("lost.warc.gz.index.jsonl").write_text(
        sidecar.read_text().replace(archive.name, "lost")[:-9]
    )
    assert archives.index().count() == len(RECORDS)
    filtered_index_df = archives.index().filter("url = 'urn:x:4'")
    offset = filtered_index_df.first().offset
    archive.write_bytes(bytes(offset) + archive.read_bytes()[offset:])
    assert collect_column(archives.read(filtered_index_df), "payload") == [b"last"]


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(b"".join(RECORDS))[:5000],
        b"".join(RECORDS)[:5000],
        b"".join(RECORDS[:2]) + b"<html>",
    ],
    ids=["cut stream", "cut record", "no record"],
)
def test_corrupt_archive_fails_job_or_is_reported_in_salvage_mode(
    spark, source, output, damaged
):
    with pytest.raises(PythonException, match="a crawl"):
        normalize_archives(spark, source(damaged), output)
    with pytest.raises(FileNotFoundError):
        SeekableArchives.open(spark, output)
    salvaged = normalize_archives(spark, source(damaged), output, salvage=True)
    assert (
        salvaged.manifest().first().problem
        and collect_column(salvaged.read(), "payload") == BLOCKS[:2]
    )


def test_pages_round_trip_through_single_gzip_stream(spark, table, tmp_path, output):
    long_text = TextGenerator().text(400)
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: z", long_text),
        (2, None, long_text),
        (3, "http://é.example/", "é\r\n\r\n"),
    ]
    write_archives(
        table(pages, PAGE_SCHEMA, partitions=1),
        str(tmp_path / "crawl"),
        datetime(2026, 3, 1, tzinfo=UTC),
    )
    (file,) = (tmp_path / "crawl").glob("*.gz")
    ((_, _, content),) = read_gzip_members(file.read_bytes())
    assert (
        content.count(b"WARC/1.1\r\n")
        == content.count(b"WARC-Date: 2026-03-01T00:00:00Z\r\n")
        == 3
    )
    rows = normalize_archives(spark, str(tmp_path / "crawl"), output).read().collect()
    revisit, response, short_response = sorted(
        rows, key=lambda row: row.fields["page-id"]
    )
    assert (revisit.payload, response.payload, short_response.payload) == (
        b"",
        long_text.encode(),
        "é\r\n\r\n".encode(),
    )
    assert (
        revisit.fields["warc-target-uri"]
        == "http://a.example/x%20y%0D%0AWARC-Type:%20z"
    )
    assert (
        revisit.fields["warc-refers-to"]
        == response.fields["warc-record-id"]
        != revisit.fields["warc-record-id"]
    )
    assert (
        revisit.fields["warc-refers-to-target-uri"]
        == response.fields["warc-target-uri"]
        == "about:blank"
    )


@pytest.mark.usefixtures("either_plan")
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, table, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = TextGenerator().text(300_000)
    htmls = (
        [large_html] * 300 + [small_html] * 2 + [huge_html] * 2 + EDGE_CASE_TEXTS * 2
    )
    pages = [(page_id, "http://a.example/", html) for page_id, html in enumerate(htmls)]
    pages += [
        pages[0],
        pages[299],
        (None, None, large_html),
        (None, "", "y" * 2000),
        (None, None, "y" * 2000),
    ]
    table(pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_records(spark, table, tmp_path):
    table([], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
