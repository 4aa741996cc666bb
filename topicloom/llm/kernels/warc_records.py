"""Parsers for WARC records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 64 << 20
_CHUNK_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


class WarcRecord(NamedTuple):
    """A record's raw header, its fields keyed by lowercase name, and a single-use iterator over its content block."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def open_decompressed(raw: BinaryIO) -> BinaryIO:
    """Return a decompressed stream for a single-member gzip, multi-member gzip or uncompressed file."""
    buffered = io.BufferedReader(raw, _CHUNK_BYTES)
    return (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if buffered.peek(2)[:2] == _GZIP_MAGIC
        else buffered
    )


def iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the WARC records in a decompressed stream.

    Records are delimited by Content-Length alone, so a block may contain nested records. Blocks of any
    size are streamed in chunks, and each must be consumed before advancing to the next record.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                raise CorruptArchiveError("a header does not end")
            header += line
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        yield WarcRecord(
            bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))
        )


def _read_chunks(stream: BinaryIO, remaining: int) -> Iterator[bytes]:
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut short")
        remaining -= len(chunk)
        yield chunk


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` lines that follow the first line of a WARC or HTTP header."""
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in lines
        if colon
    }


def parse_http_message(
    fields: dict[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    """Return a block's HTTP header fields and raw body. A non-HTTP block is returned whole as the body."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    header, *body = _BLANK_LINE.split(block, maxsplit=1)
    return parse_header_fields(header), b"".join(body)
