"""Tests for strict parsing of documents, archives and commit logs.

All corrupt input in these tests is synthetic.
"""

import json
import math
import zipfile

import pytest
from pyspark.sql.types import StructType

from landonce.operators import log_audit
from landonce.sources.archives import (
    IS_VALID_MEMBER,
    summarize_archives,
    explode_member_records,
    unpack_archives,
)
from landonce.sources.commit_log import LOG_FOLDER, read_log_folders
from landonce.sources.documents import parse_documents
from tests.awkward_data import DOCUMENTS
from tests.support import assert_rows, make_document, order, order_ids, zip_bytes


def parse_payloads(spark, *payloads, **options):
    documents_df = spark.createDataFrame(
        list(enumerate(payloads)), "n BIGINT, payload BINARY"
    )
    return parse_documents(documents_df, **options)


def unpack_archive_content(spark, content):
    rows = [(1, "sender/day.zip", content)]
    schema = "delivery_id BIGINT, path STRING, content BINARY"
    return unpack_archives(spark.createDataFrame(rows, schema))


def test_each_document_gets_first_matching_verdict(spark):
    payloads, verdicts = zip(*DOCUMENTS)
    assert_rows(
        parse_payloads(spark, *payloads).select("n", "verdict"),
        list(enumerate(verdicts)),
    )


def test_parses_edge_case_values(spark):
    digits = "9" * 5000
    payload = f"""[
        {{"order_id": 7, "customer": " Zo\\u00eb\\n", "amount": 75, "note": [1]}},
        {{"amount": "first", "amount": NaN}},
        {{"order_id": {digits}, "customer": "\\ud800", "amount": -{digits}}}]"""
    assert_rows(
        parse_payloads(spark, payload.encode("utf-16")).selectExpr("inline(records)"),
        [("7", " Zoë\n", 75.0), (None, None, math.nan), (digits, "�", -math.inf)],
    )


def test_integer_and_boolean_fields_are_not_coerced(spark):
    records = [
        {"n": -(2**63), "b": False},
        {"n": 2**63},
        {"n": 1.0},
        {"n": True},
        {"b": 1},
    ]
    payloads = [json.dumps([record]).encode() for record in records]
    parsed_df = parse_payloads(
        spark, *payloads, record_schema=StructType.fromDDL("n BIGINT, b BOOLEAN")
    )
    assert_rows(
        parsed_df.select("n", "verdict"), list(enumerate(["ok"] + ["bad_type"] * 4))
    )


def test_unsupported_record_schema_fails_fast(spark):
    with pytest.raises(ValueError, match="types"):
        parse_payloads(spark, b"[]", record_schema=StructType.fromDDL("day DATE"))


def test_archive_members_are_sorted_by_name_and_validated(spark):
    entries = [
        ("é.json", make_document("e")),
        ("a.json", make_document("shadowed")),
        ("folder/", ""),
        ("folder/notes.txt", "no JSON"),
        ("c.json", make_document("checksummed")),
        ("a.json", make_document("a")),
        ("Z.json", "[]"),
    ]
    content = zip_bytes(entries, zipfile.ZIP_STORED).replace(
        b"checksummed", b"overwritten"
    )
    entries_df = unpack_archive_content(spark, content)
    assert_rows(
        entries_df.filter("member_no > 0").select(
            "member_no", "member_name", "problem", "is_leading"
        ),
        [
            (1, "Z.json", None, True),
            (2, "a.json", None, True),
            (3, "c.json", "damaged", False),
            (4, "folder/notes.txt", "invalid_document", False),
            (5, "é.json", None, False),
        ],
    )
    assert_rows(
        explode_member_records(entries_df),
        [(*order("a"), "day.zip/a.json"), (*order("e"), "day.zip/é.json")],
    )
    summary = summarize_archives(entries_df).first()
    assert (summary.folder_entries, summary.shadowed_entries) == (1, 1)
    assert (summary.good_members, summary.leading_members, summary.bad_members) == (
        3,
        2,
        2,
    )
    assert summary.reason.startswith("damaged: ")


def test_archive_corruption_does_not_fail_job_or_alter_records(spark):
    content = zip_bytes({"a.json": make_document("a"), "b.json": make_document("a")})
    truncated = [content[:length] for length in range(len(content))]
    bit_flipped = [
        content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :]
        for offset in range(len(content))
        for mask in (0x01, 0x06, 0x80, 0xFF)
    ]
    rows = [
        (n, "day.zip", archive) for n, archive in enumerate(truncated + bit_flipped)
    ]
    entries_df = unpack_archives(
        spark.createDataFrame(rows, ["delivery_id", "path", "content"])
    )

    summaries = summarize_archives(entries_df).collect()
    assert len(summaries) == len(rows)
    assert not any(
        row.readable for row in summaries if row.delivery_id < len(truncated)
    )
    assert_rows(
        explode_member_records(entries_df).drop("source").distinct(), [order("a")]
    )


def test_large_archive_unpacks_across_multiple_batches(spark):
    entries_df = unpack_archive_content(
        spark, zip_bytes({f"{n}.json": make_document(str(n)) for n in range(12_000)})
    )
    assert (
        explode_member_records(entries_df)
        .select("order_id", "source")
        .distinct()
        .count()
        == 12_000
    )


def test_large_member_is_split_across_rows_but_counted_once(spark):
    ids = [str(n) for n in range(3_500)]
    entries_df = unpack_archive_content(
        spark, zip_bytes({"a.json": make_document(*ids)})
    )
    assert entries_df.selectExpr("max(array_size(records))").first()[0] == 1_000
    assert_rows(entries_df.filter(IS_VALID_MEMBER).select("record_count"), [(3_500,)])
    assert order_ids(explode_member_records(entries_df)) == sorted(ids)


def test_reads_log_folders_from_storage(spark, tmp_path):
    def make_txn(version):
        return json.dumps(
            {"txn": {"appId": "nightly", "version": version, "lastUpdated": 5}}
        )

    log_files = {
        ("my orders", f"{0:020}.json"): f'{{"protocol": {{}}}}\r\n{make_txn(4)}\r\n',
        ("my orders", f"{1:020}.json"): '{"add": {"path": "part-0"}}\n',
        ("my orders", f"{2:020}.json"): make_txn(9),
        ("my orders", f"{2:020}.crc"): make_txn(99),
        ("my orders", f"{0:020}.{2:020}.compacted.json"): "{}",
        ("other", f"{0:020}.json"): make_txn(0),
    }
    for (table_name, file_name), content in log_files.items():
        (tmp_path / table_name / LOG_FOLDER).mkdir(parents=True, exist_ok=True)
        (tmp_path / table_name / LOG_FOLDER / file_name).write_bytes(content.encode())

    all_logs_df = read_log_folders(spark, tmp_path)
    assert_rows(
        log_audit.table_versions(all_logs_df), [("my orders", 2, 3), ("other", 0, 1)]
    )
    assert_rows(
        log_audit.identity_history(read_log_folders(spark, tmp_path, "my*")),
        [
            ("my orders", f"{0:020}.json", 2, 1, "nightly", 4, 5),
            ("my orders", f"{2:020}.json", 1, 2, "nightly", 9, 5),
        ],
    )


def test_empty_commit_file_counts_as_table_version(spark, tmp_path):
    log_dir = tmp_path / "my orders+" / LOG_FOLDER
    log_dir.mkdir(parents=True)
    for version, content in enumerate(["{}", ""]):
        (log_dir / f"{version:020}.json").write_text(content)
    assert_rows(
        log_audit.table_versions(read_log_folders(spark, tmp_path)),
        [("my orders+", 1, 2)],
    )


def test_log_line_over_nesting_limit_raises_instead_of_dropping_txn(spark):
    def count_txns(depth, closing_brackets):
        line = (
            '{"txn": {"appId": "a", "version": 1}, "x": '
            + "[" * depth
            + "]" * closing_brackets
            + "}"
        )
        log_df = spark.createDataFrame(
            [("t", f"{0:020}.json", line)], ["table_name", "file_name", "content"]
        )
        return len(log_audit.get_committed_identities(log_df).collect())

    assert (count_txns(900, 900), count_txns(1100, 1000)) == (1, 0)
    with pytest.raises(Exception, match="levels deep"):
        count_txns(1100, 1100)
