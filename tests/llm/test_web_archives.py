"""Tests for ARC parsing and WARC conversion, using synthetic valid and corrupt crawls."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from landonce.llm.archive_formats import (
    ArchiveFormatError,
    read_arc,
    read_warc,
    split_http,
)
from landonce.llm.web_archives import convert_arc_files, read_warc_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\n\nhttp://not.a.record/ 1.1.1.1 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\0"


def make_arc(version, *captures):
    description = f"{version} 0 Old Crawler\nURL IP-address Archive-date\n".encode()
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return b"".join(
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in [
            ("filedesc://old.arc", 19960923142103, description),
            *captures,
        ]
    )


def test_reads_arc_v1_and_v2_by_declared_length():
    captures = [
        (
            "http://a.example/with space 1",
            199611041421,
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        ),
        ("ftp://b", 19961104, b""),
    ]
    content = make_arc(1, *captures) + make_arc(2, *captures)
    records = list(read_arc(io.BytesIO(content)))
    timestamps = "1996-11-04T14:21:00Z", "1996-11-04T00:00:00Z"
    assert [
        (r.version, r.url, r.timestamp, r.content_type, r.block)
        for r in records
        if r.url[:4] != "file"
    ] == [
        (version, url, timestamp, "text/plain", block)
        for version in (1, 2)
        for (url, _, block), timestamp in zip(captures, timestamps)
    ]
    assert all(
        content[record.offset :].startswith(record.url.encode()) for record in records
    )


@pytest.mark.parametrize(
    "content, reason",
    [
        (make_arc(1, ("http://a", 19990101000000, b"payload"))[:-4], "cut off"),
        (make_arc(1, ("http://a", 19991301000000, b"")), "not a date"),
        (
            make_arc(2) + b"http://a 1.1.1.1 19990101000000 text/html 0\n",
            "no version 2 header",
        ),
        (make_arc(3), "version 1 or 2"),
        (make_arc(1) + b"stray text\n", "no record length"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_malformed_arc_raises_descriptive_error(content, reason):
    with pytest.raises(ArchiveFormatError, match=reason):
        list(read_arc(io.BytesIO(content)))


def test_http_header_ends_at_first_empty_line():
    assert split_http(b"HTTP/1.0 200 OK\n\n\r\n\r\nbody") == (
        b"HTTP/1.0 200 OK\n\n",
        b"\r\n\r\nbody",
    )
    assert split_http(b"<html>\n\n") == (b"", b"<html>\n\n")


@pytest.fixture
def crawl(tmp_path):
    (tmp_path / "old crawl/sub").mkdir(parents=True)
    duplicates = [
        (f"http://copy/{n}", 20000101000000 + n, HTTP_HEADER + HEADER_LIKE_PAYLOAD)
        for n in range(30)
    ]
    empty = [(f"http://empty/{n}", 20000101000000 + n, HTTP_HEADER) for n in range(2)]
    non_http = [
        ("dns:a.example", 20000101, b"a.example. IN A"),
        ("ftp://a b", 20000101, HEADER_LIKE_PAYLOAD),
    ]
    (tmp_path / "old crawl/a.arc").write_bytes(
        make_arc(1, *duplicates[1:], *empty, *non_http)
    )
    (tmp_path / "old crawl/sub/a.arc.gz").write_bytes(
        gzip.compress(make_arc(2, duplicates[0]))
    )
    return str(tmp_path / "old crawl")


def test_conversion_deduplicates_payloads(spark, crawl, either_size, tmp_path):
    manifest = convert_arc_files(spark, crawl, str(tmp_path / "warc")).collect()
    rows = read_warc_files(spark, str(tmp_path / "warc")).collect()
    records = {row.url: row for row in rows}

    assert {(m.arc_file, m.n_records, m.n_revisits) for m in manifest} == {
        ("a.arc", 34, 30),
        ("sub/a.arc.gz", 2, 0),
    }
    assert len({row.record_id for row in rows}) == 36
    original = records["http://copy/0"]
    digest = base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode()
    assert (original.record_type, original.date, original.payload) == (
        "response",
        "2000-01-01T00:00:00Z",
        HEADER_LIKE_PAYLOAD,
    )
    for revisit in (records[f"http://copy/{n}"] for n in range(1, 30)):
        assert (revisit.record_type, revisit.refers_to, revisit.payload) == (
            "revisit",
            original.record_id,
            b"",
        )
        assert (revisit.payload_digest, revisit.http_head) == (
            f"sha1:{digest}",
            HTTP_HEADER.decode(),
        )
    urls = ["http://empty/1", "dns:a.example", "ftp://a%20b", "filedesc://old.arc"]
    assert [records.get(url, records[None]).record_type for url in urls] == [
        "revisit",
        "response",
        "resource",
        "warcinfo",
    ]


def test_conversion_respects_min_revisit_bytes_and_is_deterministic(
    spark, crawl, tmp_path
):
    for name in "one", "two":
        manifest = convert_arc_files(
            spark, crawl, str(tmp_path / name), min_revisit_bytes=1
        )
    warc_bytes = (tmp_path / "one/a.arc.warc.gz").read_bytes()
    assert warc_bytes == (tmp_path / "two/a.arc.warc.gz").read_bytes()
    assert sum(row.n_revisits for row in manifest.collect()) == 29
    first_member = zlib.decompressobj(wbits=31).decompress(warc_bytes)
    assert [
        fields["warc-type"] for fields, _ in read_warc(io.BytesIO(first_member))
    ] == ["warcinfo"]


def test_corrupt_file_error_includes_file_name(spark, crawl, tmp_path):
    convert_arc_files(spark, crawl, str(tmp_path / "warc"))
    valid_warc = gzip.decompress((tmp_path / "warc/a.arc.warc.gz").read_bytes())
    (tmp_path / "warc/changed.warc").write_bytes(valid_warc.replace(b"IN A", b"IN B"))
    with pytest.raises(Exception, match="changed.warc: .* does not match"):
        read_warc_files(spark, str(tmp_path / "warc")).collect()
    (tmp_path / "old crawl/cut.arc").write_bytes(make_arc(1)[:-9])
    with pytest.raises(Exception, match="cut.arc: .* cut off"):
        convert_arc_files(spark, crawl, str(tmp_path / "again"))
