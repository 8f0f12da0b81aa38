"""Converts legacy ARC crawls to WARC with payload deduplication, and reads WARC files.

The first pass lists every capture without its payload. Spark groups the captures by payload hash to
decide which become revisit records. The second pass converts each ARC file to one WARC file.
Payloads are never shuffled, and a task holds one record in memory at a time. The output is
deterministic, so task retries are idempotent.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.scratch import materialize, materialize_to_folder
from landonce.llm.archive_formats import (
    ArchiveFormatError,
    ArcRecord,
    format_warc,
    read_arc,
    read_warc,
    split_http,
    warc_digest,
)
from landonce.llm.batches import map_arrow_partitions
from landonce.llm.task_files import create_file, create_output_folder, open_file
from landonce.operators.joins import join_lookup, join_salted
from landonce.settings import MAX_BLOCKS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_VALUES = ("", "-", "0.0.0.0", "no-type")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES, _BATCH_ROWS = 8 * 1024 * 1024, 5_000

_CAPTURES_SCHEMA = """name string, offset long, record_id string, url string, date string,
    http_head string, payload_bytes long, payload_sha256 binary"""
_MANIFEST_SCHEMA = (
    "arc_file string, warc_file string, n_records long, n_revisits long, n_bytes long"
)
_RECORDS_SCHEMA = """file string, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_head string, payload_bytes long, payload binary"""


def convert_arc_files(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    priority: Column | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Convert every `*.arc` and `*.arc.gz` under `arc_folder` to WARC in a new `warc_folder`.

    A version block becomes a `warcinfo` record, an HTTP or DNS capture a `response`, and any other
    capture a `resource`. Record ids are derived from the ARC file name and the record's offset.

    HTTP captures with identical payloads of at least `min_revisit_bytes`, including empty ones, are
    deduplicated: the one with the highest `priority` stays a response and the rest become revisits
    of it. `priority` is an expression over `url`, `date` and `http_head` that by default favours
    the earliest date. Nulls rank lowest, and ties are broken by record id. A malformed file fails
    the job with an error naming the file.

    Returns the manifest, one row per file, which is written to `_manifest` as the last step.
    """
    archives = _list_files(spark, arc_folder, "*.{arc,arc.gz}")
    warc_folder = create_output_folder(spark, warc_folder)
    if priority is None:
        priority = -F.regexp_replace("date", r"\D", "").cast("long")
    captures = _flat_map_files(
        archives, archives.count(), _list_captures, _CAPTURES_SCHEMA
    )
    captures = captures.filter(F.col("payload_bytes") >= min_revisit_bytes)
    captures = materialize(captures.withColumn("priority", priority).drop("http_head"))

    originals = captures.groupBy("payload_sha256").agg(
        F.expr("max(struct(priority, record_id, url, date)) AS original"),
        F.expr("count(*) AS n"),
    )
    revisit = F.struct("offset", "original.record_id", "original.url", "original.date")
    revisits = (
        join_salted(
            captures, materialize(originals.filter("n > 1")), ["payload_sha256"], "n"
        )
        .filter("record_id != original.record_id")
        .groupBy("name")
        .agg(F.collect_list(revisit).alias("revisits"))
    )
    convert = partial(_convert_file, warc_folder, compression_level)
    archives_with_revisits = join_lookup(archives, revisits, ["name"])
    manifest = _flat_map_files(
        archives_with_revisits, archives.count(), convert, _MANIFEST_SCHEMA
    )
    return materialize_to_folder(manifest, f"{warc_folder}/_manifest/files")


def read_warc_files(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read every `*.warc` and `*.warc.gz` under `folder`, returning one row per record.

    The columns are `file`, `record_id`, `record_type`, `url`, `date`, `refers_to` (a record id),
    `payload_digest`, `http_head`, `payload_bytes` and `payload`. Revisit records have no payload.
    The job fails if a record's block or payload does not match its declared SHA-1 digest.
    """
    archives = _list_files(spark, folder, "*.{warc,warc.gz}")
    read = partial(_read_records, with_payload)
    records = _flat_map_files(archives, archives.count(), read, _RECORDS_SCHEMA)
    return records if with_payload else records.drop("payload")


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List each file's `path` and its `name` relative to `folder`, without reading contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    name = F.substr("path", F.lit(len(files.qualify_path(spark, folder)) + 2))
    return reader.load(files.escape_glob(folder)).select("path", name.alias("name"))


def _flat_map_files(
    files_df: DataFrame,
    n_files: int,
    process_file: Callable[..., Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Call `process_file` with each row's columns, using one task per file up to `MAX_BLOCKS`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in process_file(**entry):
                rows.append(row)
                buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    return map_arrow_partitions(
        files_df.repartitionByRange(min(n_files, MAX_BLOCKS) or 1, "name"),
        process_partition,
        schema,
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    with open_file(path) as file:
        raw = pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
        try:
            yield io.BufferedReader(raw, 2**18)
        except ArchiveFormatError as error:
            raise ArchiveFormatError(f"{path}: {error}") from None
        except OSError as error:
            error.add_note(f"while reading {path}")
            raise


def _build_record_id(name: str, record: ArcRecord) -> str:
    record_key = f"{name}#{record.offset} {record.timestamp} {record.url}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>"


def _encode_target_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _list_captures(path: str, name: str) -> Iterator[tuple]:
    with _open_archive(path) as stream:
        for record in read_arc(stream):
            http_head, payload = split_http(record.block)
            if http_head:
                identifiers = (
                    name,
                    record.offset,
                    _build_record_id(name, record),
                    _encode_target_uri(record.url),
                )
                payload_values = len(payload), hashlib.sha256(payload).digest()
                yield *identifiers, record.timestamp, http_head.decode(
                    "latin-1"
                ), *payload_values


def _convert_file(
    folder: str, level: int, path: str, name: str, revisits: list[dict] | None
) -> Iterator[tuple]:
    originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
    warc_name = f"{quote(name, safe='')}.warc.gz"
    warcinfo_id = None
    n_records = 0
    n_bytes = 0
    with _open_archive(path) as stream, create_file(f"{folder}/{warc_name}") as output:
        for record in read_arc(stream):
            fields = {
                "WARC-Record-ID": _build_record_id(name, record),
                "WARC-Date": record.timestamp,
            }
            if record.url.startswith("filedesc:"):
                type_fields, block = _to_warcinfo(record, warc_name)
                warcinfo_id = fields["WARC-Record-ID"]
            else:
                type_fields, block = _to_capture(
                    record, originals_by_offset.get(record.offset)
                )
                fields["WARC-Warcinfo-ID"] = warcinfo_id
            fields["WARC-Block-Digest"] = warc_digest(block)
            # Write one gzip member per record to allow random access through an index.
            n_bytes += output.write(
                zlib.compress(format_warc(type_fields | fields, block), level, wbits=31)
            )
            n_records += 1
    yield name, warc_name, n_records, len(originals_by_offset), n_bytes


def _to_warcinfo(record: ArcRecord, warc_name: str) -> tuple[dict, bytes]:
    origin = (
        record.block.splitlines()[0].decode(errors="backslashreplace").split(" ", 2)[-1]
    )
    block = (
        "format: WARC File Format 1.1\r\n"
        f"description: converted from ARC version {record.version}, {_encode_target_uri(record.url)}\r\n"
        f"operator: {origin}\r\n"
    )
    fields = {"WARC-Type": "warcinfo", "WARC-Filename": warc_name}
    return fields | {"Content-Type": "application/warc-fields"}, block.encode()


def _to_capture(record: ArcRecord, original: dict | None) -> tuple[dict, bytes]:
    http_head, payload = split_http(record.block)
    content_type = (
        "application/octet-stream"
        if record.content_type in _UNKNOWN_VALUES
        else record.content_type
    )
    fields = {
        "WARC-Type": (
            "response" if http_head or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": _encode_target_uri(record.url),
        "WARC-IP-Address": None if record.ip in _UNKNOWN_VALUES else record.ip,
        "WARC-Payload-Digest": warc_digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if http_head else content_type
        ),
    }
    if original is None:
        return fields, record.block
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return fields | revisit_fields, http_head


def _read_records(with_payload: bool, path: str, name: str) -> Iterator[tuple]:
    field_names = (
        "record-id",
        "type",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    with _open_archive(path) as stream:
        for fields, block in read_warc(stream):
            http_head, payload = split_http(block)
            _check_digest(fields, "warc-block-digest", block)
            if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
                _check_digest(fields, "warc-payload-digest", payload)
            field_values = [fields.get(f"warc-{field}") for field in field_names]
            payload_values = len(payload), payload if with_payload else None
            yield name, *field_values, http_head.decode("latin-1"), *payload_values


def _check_digest(fields: dict[str, str], field: str, content: bytes) -> None:
    if fields.get(field, "").startswith("sha1:") and fields[field] != warc_digest(
        content
    ):
        raise ArchiveFormatError(
            f"{fields.get('warc-record-id')} does not match its {field}"
        )
