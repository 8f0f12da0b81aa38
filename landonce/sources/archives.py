"""Extracts zip archives on the executors, since Spark has no built-in zip reader.

An archive's members are its files; for duplicate names, the last entry is used. A member is good
if it decompresses, passes its checksum and is a valid document, and bad otherwise.

`unpack_archives` returns *entries*, which the rest of the library consumes: one row per member,
one summary row per archive, and overflow rows for the records of large members. Use the SQL
predicates below to filter them.
"""

import fnmatch
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from landonce.cluster.tasks import ship_module_to_executors
from landonce.functions.paths import source_name
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.blobs import expand_blobs
from landonce.sources.documents import InvalidDocument, read_records
from landonce.sources.json_values import Converter, build_converter

DELIVERY_KEYS = ["delivery_id", "path"]
MEMBER_KEYS = ["path", "member_name"]

IS_SUMMARY = "member_no = 0"
IS_VALID_ARCHIVE = "summary.bad_members = 0"
IS_VALID_MEMBER = "member_no > 0 AND problem IS NULL"
IS_LEADING_MEMBER = "is_leading"
HAS_RECORDS = "(record_count > 0 OR member_no IS NULL)"

# Capping the row size lets downstream stages split a very large member across tasks.
_RECORDS_PER_ROW = 1_000

_ENTRY_SCHEMA = """
    member_no BIGINT, member_name STRING, problem STRING, detail STRING, byte_count BIGINT,
    record_count BIGINT, is_leading BOOLEAN,
    summary STRUCT<
        folder_entries: BIGINT, shadowed_entries: BIGINT, good_members: BIGINT,
        bad_members: BIGINT, record_count: BIGINT, leading_members: BIGINT,
        first_bad_member: STRING, reason: STRING>"""

# Errors zipfile raises on corrupt input. MemoryError is excluded: it does not imply bad data.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(
    deliveries: DataFrame,
    record_schema: StructType | None = ORDER_SCHEMA,
    member_glob: str = "*",
    with_records: bool = True,
    with_payload: bool = False,
    keep: Sequence[str] = (),
    is_spread: bool = False,
) -> DataFrame:
    """Extract each archive in (delivery_id, path, content) into entries. Bad data does not raise.

        member_no     1-based, in name order; 0 for the summary row, which every archive has
        member_name   the full name inside the archive
        problem       null, 'damaged' or 'invalid_document'; in a summary, 'unreadable_archive'
        detail        error details for the problem
        byte_count    an undamaged member's uncompressed size; the bytes are `payload`, if requested
        record_count  a good member's record count; the records are `records`, if requested
        is_leading    whether this member and all preceding members are good
        summary       the counts for a readable archive; see `summarize_archives`

    An overflow row contains only `member_name` and another chunk of that member's `records`.

    If `record_schema` is None, document validation is skipped and every undamaged member is good.
    Files whose full name does not match `member_glob` are ignored entirely. The `keep` columns of
    a delivery are copied to each of its entries. For `is_spread`, see `expand_blobs`.
    """
    convert = None if record_schema is None else build_converter(record_schema)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    if convert and with_records:
        schema.add("records", ArrayType(record_schema.toNullable()))
    if with_payload:
        schema.add("payload", BinaryType())

    def decode_archive(content: bytes | None) -> Iterator[tuple[dict, int]]:
        for entry in _entries(content, convert, member_glob):
            if with_records and entry.get("record_count", 0) > _RECORDS_PER_ROW:
                yield from _chunk_member_records(entry)
            else:
                yield entry, entry.get("byte_count", 0)

    archives = deliveries.select(*DELIVERY_KEYS, *keep, "content")
    return expand_blobs(archives, "content", decode_archive, schema, is_spread)


def summarize_archives(entries: DataFrame) -> DataFrame:
    """Return one row per delivery with its counts, a `passes` flag and any failure `reason`.

    `leading_members` counts the good members before the first bad one. If an archive is not
    `readable`, that count is 0 and its other counts are null.
    """
    return entries.filter(IS_SUMMARY).selectExpr(
        *DELIVERY_KEYS,
        "problem IS NULL AS readable",
        "summary.folder_entries",
        "summary.shadowed_entries",
        "summary.good_members",
        "summary.bad_members",
        "summary.first_bad_member",
        "summary.record_count",
        f"coalesce({IS_VALID_ARCHIVE}, false) AS passes",
        "coalesce(summary.reason, problem || ': ' || detail) AS reason",
        "zeroifnull(summary.leading_members) AS leading_members",
    )


def find_bad_files(entries: DataFrame) -> DataFrame:
    """Return bad members and unreadable archives; the latter have a null member_name."""
    bad_entries = entries.filter("problem IS NOT NULL")
    return bad_entries.selectExpr(
        *DELIVERY_KEYS, "member_name", "problem AS reason", "detail"
    )


def explode_member_records(entries: DataFrame, *keep: str) -> DataFrame:
    """Explode good members to one row per record: the `keep` columns, its fields and `source`."""
    with_source = entries.select(*keep, "records", source_name().alias("source"))
    return with_source.select(*keep, F.inline("records"), "source")


@dataclass
class _ArchiveSummary:
    """Counts accumulated while reading an archive, to avoid a later groupBy over its members."""

    folder_entries: int
    shadowed_entries: int
    good_members: int = 0
    bad_members: int = 0
    record_count: int = 0
    leading_members: int = 0
    first_bad_member: str | None = None
    reason: str | None = None

    def count(self, member: dict) -> None:
        if "problem" in member:
            if self.bad_members == 0:
                self.first_bad_member = member["member_name"]
                self.reason = f"{member['problem']}: {member['detail']}"
            self.bad_members += 1
            return
        self.good_members += 1
        self.record_count += member.get("record_count", 0)
        if self.bad_members == 0:
            self.leading_members += 1


def _entries(
    content: bytes | None, convert: Converter | None, member_glob: str
) -> Iterator[dict]:
    try:
        archive = _open(content or b"")
    except _ZIP_ERRORS as error:
        yield {"member_no": 0, "problem": "unreadable_archive", "detail": repr(error)}
        return
    all_infos = archive.infolist()
    file_infos = [info for info in all_infos if not info.filename.endswith("/")]
    members = {info.filename: info for info in file_infos}
    summary = _ArchiveSummary(
        len(all_infos) - len(file_infos), len(file_infos) - len(members)
    )
    for member_no, name in enumerate(
        sorted(fnmatch.filter(members, member_glob)), start=1
    ):
        member = {"member_no": member_no, "member_name": name}
        member.update(_read_member(archive, members[name], convert))
        summary.count(member)
        member["is_leading"] = summary.bad_members == 0
        yield member
    yield {"member_no": 0, "summary": vars(summary)}


def _chunk_member_records(member: dict) -> Iterator[tuple[dict, int]]:
    records = member["records"]
    bytes_per_row = member["byte_count"] * _RECORDS_PER_ROW // len(records)
    for start in range(0, len(records), _RECORDS_PER_ROW):
        row = member if start == 0 else {"member_name": member["member_name"]}
        yield {
            **row,
            "records": records[start : start + _RECORDS_PER_ROW],
        }, bytes_per_row


def _open(content: bytes) -> zipfile.ZipFile:
    """Open a zip, trying UTF-8 file names before CP437 because many tools omit the UTF-8 flag."""
    try:
        return zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8")
    except UnicodeDecodeError:
        return zipfile.ZipFile(io.BytesIO(content))


def _read_member(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo, convert: Converter | None
) -> dict:
    try:
        payload = archive.read(info)
    except _ZIP_ERRORS as error:
        return {"problem": "damaged", "detail": repr(error)}
    unpacked = {"byte_count": len(payload), "payload": payload}
    if convert is None:
        return unpacked
    try:
        records = read_records(payload, convert)
    except InvalidDocument as error:
        return {**unpacked, "problem": "invalid_document", "detail": str(error)}
    return {**unpacked, "record_count": len(records), "records": records}


ship_module_to_executors(_entries)
