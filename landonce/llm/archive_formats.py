"""Read ARC (versions 1 and 2) records, and read and write WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Old crawlers left spaces in URLs and content types, so anchor the pattern on the IP and date.
_COMMON_FIELDS = r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) ?"
_ARC_HEADER = {
    1: re.compile(_COMMON_FIELDS + r"(?<= )(?P<length>\d+)"),
    2: re.compile(
        _COMMON_FIELDS + r"(?<= )(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+)"
        r" (?P<offset>\d+) (?P<file_name>\S+) (?P<length>\d+)"
    ),
}
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 2**24
_READ_BYTES = 2**26


class ArchiveFormatError(ValueError):
    """Raised when an archive is truncated or malformed."""


class ArcRecord(NamedTuple):
    """An ARC record at `offset` in the decompressed file. `timestamp` uses the WARC format."""

    offset: int
    version: int
    url: str
    ip: str
    timestamp: str
    content_type: str
    block: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files, including version blocks.

    Records are delimited by their declared length, so a block may itself contain header lines.
    """
    offset, version = 0, None
    while raw_line := stream.readline(_MAX_LINE_BYTES):
        start, offset = offset, offset + len(raw_line)
        line = raw_line.decode(errors="backslashreplace").rstrip("\r\n")
        if not line:
            continue
        length = line.rpartition(" ")[2]
        if not length.isascii() or not length.isdigit():
            raise ArchiveFormatError(f"no record length at offset {start}")
        block = _read_exactly(stream, int(length))
        offset += len(block)
        if line.startswith("filedesc:"):
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
        if version is None:
            raise ArchiveFormatError(
                f"no block of version 1 or 2 before offset {offset}"
            )
        fields = _ARC_HEADER[version].fullmatch(line)
        if fields is None:
            raise ArchiveFormatError(f"no version {version} header at offset {start}")
        url, ip, date, content_type = fields.group("url", "ip", "date", "content_type")
        yield ArcRecord(start, version, url, ip, _timestamp(date), content_type, block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (including the blank line) and payload.

    Non-HTTP blocks are returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = _END_OF_HTTP_HEAD.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def warc_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with a `sha1:` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_warc(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are None or empty."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercased names) and content block of each WARC record."""
    while version_line := stream.readline(_MAX_LINE_BYTES):
        if not version_line.startswith(b"WARC/1."):
            raise ArchiveFormatError(f"a record starts with {version_line[:20]!r}")
        fields = {}
        while line := stream.readline(_MAX_LINE_BYTES).rstrip(b"\r\n"):
            name, _, value = line.decode(errors="backslashreplace").partition(":")
            fields[name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveFormatError("a record has no Content-Length")
        block = _read_exactly(stream, int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ArchiveFormatError("a record does not end after its Content-Length")
        yield fields, block


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks, remaining = [], length
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise ArchiveFormatError(f"a record of {length} bytes is cut off")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _timestamp(date: str) -> str:
    """Convert a UTC ARC date to ISO 8601, zero-padding the time and dropping fractional seconds."""
    try:
        return datetime.fromisoformat(f"{date[:8]}T{date[8:14]:0<6}").isoformat() + "Z"
    except ValueError:
        raise ArchiveFormatError(f"{date} is not a date") from None
