"""Test landing folder ingestion with failures, repairs, withdrawn archives and checkpoint loss."""

import os

import pytest
from pyspark.sql.types import StructType

from landonce import (
    BadArchiveError,
    IngestPolicy,
    LandingFolder,
    OnBadMember,
    duplicate_rows,
    ingest_folder,
)
from landonce.streaming import ingest_reports as reports
from landonce.streaming.archive_ingest import ingest_table
from tests.support import assert_rows, make_document, order_ids, zip_bytes

# Synthetic document that simulates truncation during transfer.
TRUNCATED_DOCUMENT = make_document("f")[:-8]

MONDAY = {"east.json": make_document("a", "b"), "west.json": make_document("c")}
TUESDAY = {"west.json": make_document("f"), "east.json": make_document("d", "e")}
TUESDAY_MALFORMED = {**TUESDAY, "west.json": TRUNCATED_DOCUMENT}


class LandingFixture:
    """Test helper that manages a landing folder and its target table."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.landing = base_dir / "landing zone"
        self.landing.mkdir()
        self.table = ingest_table(spark, base_dir / "orders")

    def drop(self, path, members):
        (self.landing / path).parent.mkdir(parents=True, exist_ok=True)
        (self.landing / path).write_bytes(zip_bytes(members))

    def run(self, checkpoint="checkpoint", max_bytes=None, **options):
        landing = LandingFolder(self.landing, max_bytes)
        return ingest_folder(
            self.spark, landing, self.table.path, self.folder / checkpoint, **options
        )

    def ids(self):
        return "".join(order_ids(self.table.read()))


@pytest.fixture
def site(spark, tmp_path):
    return LandingFixture(spark, tmp_path)


@pytest.mark.parametrize(
    "policy, after_failure, after_repair",
    [
        (IngestPolicy(use_identities=False), "abcde", "abcddeef"),
        (IngestPolicy(), "abcde", "abcdef"),
        (IngestPolicy(OnBadMember.REFUSE), "abc", "abcdef"),
    ],
    ids=["at least once", "exactly once", "whole archives"],
)
def test_failed_batch_is_replayed_after_repair(
    site, policy, after_failure, after_repair
):
    site.drop("monday.zip", MONDAY)
    assert site.run(policy=policy).check().batch_ids == (0,)

    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    failed_run = site.run(policy=policy)
    assert isinstance(failed_run.error, BadArchiveError)
    assert "tuesday.zip" in failed_run.reason and "west.json" in failed_run.reason
    assert site.ids() == after_failure

    site.drop("tuesday.zip", TUESDAY)
    assert site.run(policy=policy).check().batch_ids == failed_run.batch_ids == (1,)
    assert site.ids() == after_repair
    expected_duplicate_ids = [] if policy.use_identities else ["d", "e"]
    assert order_ids(duplicate_rows(site.table.read())) == expected_duplicate_ids


def test_replay_skips_committed_members_and_defers_new_files_to_next_batch(site):
    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    site.run()
    site.drop("tuesday.zip", {**TUESDAY, "east.json": make_document("corrected")})
    site.drop("monday.zip", MONDAY)

    assert site.run().check().batch_ids == (0, 1)
    assert site.ids() == "abcdef"
    assert_rows(
        reports.read_folder_attempts(site.table),
        [
            (1, "tuesday.zip", 0, "failed", 1, 0, 2),
            (2, "tuesday.zip", 0, "completed", 1, 1, 1),
            (3, "monday.zip", 1, "completed", 2, 0, 3),
        ],
    )


def test_completed_file_is_not_reprocessed(site):
    site.drop("monday.zip", MONDAY)
    site.run().check()
    site.drop("monday.zip", {"late.json": make_document("z")})
    assert site.run().check().batch_ids == ()
    assert site.ids() == "abc"


def test_quarantine_keeps_stream_running(site):
    site.drop("tuesday.zip", {**TUESDAY_MALFORMED, "zone.json": make_document("g")})
    (site.landing / "half.zip").write_bytes(zip_bytes(MONDAY)[:40])
    site.run(policy=IngestPolicy(OnBadMember.QUARANTINE)).check()
    assert site.ids() == "deg"
    assert_rows(
        reports.read_report(site.table, reports.QUARANTINE).select(
            "path", "member_name", "reason"
        ),
        [
            ("tuesday.zip", "west.json", "invalid_document"),
            ("half.zip", None, "unreadable_archive"),
        ],
    )


def test_quarantined_archive_is_ingested_after_repair(site):
    quarantine_policy = IngestPolicy(OnBadMember.QUARANTINE)
    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    site.drop("never repaired.zip", {"a.json": TRUNCATED_DOCUMENT})
    (site.landing / "monday.zip").touch()
    site.run(policy=quarantine_policy).check()
    assert site.ids() == "de"

    site.drop("tuesday.zip", TUESDAY)
    site.drop("monday.zip", MONDAY)
    for _ in range(2):
        site.run(policy=quarantine_policy).check()
        assert (site.ids(), len(site.table.commits())) == ("abcdef", 2)


def test_replay_extracts_only_failed_or_modified_archives(site):
    site.drop("monday.zip", MONDAY)
    site.drop("sunday.zip", {"a.json": make_document("x")})
    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    site.run()
    # Zero-fill the archive but keep its size and mtime, so extracting it again would fail the run.
    monday_path = site.landing / "monday.zip"
    original_stat = (site.landing / "monday.zip").stat()
    monday_path.write_bytes(bytes(original_stat.st_size))
    os.utime(monday_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert "tuesday.zip" in site.run().reason

    site.drop(
        "sunday.zip", {"a.json": make_document("x"), "b.json": make_document("y")}
    )
    site.drop("tuesday.zip", TUESDAY)
    site.run().check()
    assert site.ids() == "abcdefxy"
    attempts = reports.read_folder_attempts(site.table).collect()
    assert (3, "monday.zip", 0, "completed", 0, 2, 0) in attempts


def test_withdrawn_archive_is_reported(site, caplog):
    site.drop(
        "tuesday.zip", {**TUESDAY_MALFORMED, "zone.json": make_document("g", "h", "i")}
    )
    site.run()
    (site.landing / "tuesday.zip").unlink()

    site.run().check()
    assert site.ids() == "de"
    assert "gone, unrepaired" in caplog.text
    assert_rows(
        reports.withdrawn_archives(site.table), [("tuesday.zip", 1, 2, 1, 1, 3)]
    )


def test_empty_upload_is_not_marked_as_processed(site):
    (site.landing / "monday.zip").touch()
    assert isinstance(site.run().error, BadArchiveError)
    assert isinstance(site.run().error, BadArchiveError)
    site.drop("monday.zip", MONDAY)
    site.run().check()
    assert site.ids() == "abc"


def test_checkpoint_loss_rebatches_files_without_duplicates(site):
    site.drop("monday.zip", MONDAY)
    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    site.run()
    site.drop("tuesday.zip", TUESDAY)

    assert site.run("new checkpoint", max_bytes=1).check().batch_ids == (0, 1)
    assert site.ids() == "abcdef"


def test_archives_are_identified_by_full_relative_path(site):
    paths = ["sender=1/day.zip", "sender=2/day.zip", "deep/er/día 1+%41.zip"]
    for path in [*paths, "day.ZIP", "day.zip.partial"]:
        site.drop(path, {"a.json": make_document("a")})
    # Simulate a sender whose clock is decades behind.
    os.utime(site.landing / paths[0], (1_000_000, 1_000_000))

    site.run().check()
    assert_rows(
        reports.read_recorded_identities(site.table).select("txn_app_id"),
        [(f"zip-ingest/{path}/a.json",) for path in paths],
    )
    expected_sources = ["day.zip/a.json", "day.zip/a.json", "día 1+%41.zip/a.json"]
    assert_rows(
        site.table.read().select("source"), [(source,) for source in expected_sources]
    )


def test_batch_files_are_resolved_from_compacted_checkpoint(site, settings):
    settings("spark.sql.streaming.fileSource.log.compactInterval", "2")
    site.drop("monday.zip", MONDAY)
    site.run().check()
    site.drop("tuesday.zip", TUESDAY)
    assert site.run().check().batch_ids == (1,)
    assert reports.read_report(site.table, reports.ABSENT).isEmpty()


def test_ingests_records_with_custom_schema(site):
    site.drop("meters.zip", {"a.json": '[{"meter": 7, "on": true}, {"reading": 2}]'})
    schema = StructType.fromDDL("meter BIGINT, `on` BOOLEAN, reading DOUBLE")
    site.run(record_schema=schema).check()
    assert_rows(site.table.read().drop("source"), [(7, True, None), (None, None, 2.0)])


def test_members_not_matching_glob_are_skipped(site):
    site.drop("monday.zip", {**MONDAY, "README.txt": "no JSON"})
    site.run(member_glob="*.json").check()
    assert site.ids() == "abc"


def test_empty_folder_creates_no_commit(site):
    assert site.run().check().batch_ids == ()
    assert site.table.commits() == []
