"""Test that ingested data is unaffected by micro-batch boundaries, crashes and lost checkpoints."""

import os
from functools import partial

import pytest

from landonce import ConcurrentWriteError, compact, ingest_archives
from landonce.sources.archives import unpack_archives
from landonce.sources.inputs import input_path, stream_input
from landonce.streaming import archive_ingest as ingest
from landonce.streaming import ingest_reports as reports
from landonce.streaming.corrections import CorrectionSink, corrected_table
from landonce.tables.archive_loads import (
    backfill_missing_sources,
    folder_batch_table,
    load_in_strict_order,
)
from landonce.tables.faults import CrashInjector, InjectedCrashError
from landonce.tables.late_arrivals import LATE
from landonce.tables.table import RETRACTED, Table
from tests import awkward_data
from tests import ingest_model as model
from tests.support import assert_rows, make_document, order_ids, zip_bytes

CASES = {
    "exactly once": (
        ingest.EXACTLY_ONCE,
        {
            Table.read: model.zip_ingest_exactly_once,
            reports.write_outcomes: model.zip_ingest_write_outcomes,
        },
    ),
    "at least once": (
        ingest.AT_LEAST_ONCE,
        {Table.read: model.zip_ingest_plain_append},
    ),
    "whole archives": (
        ingest.WHOLE_ARCHIVES,
        {Table.read: model.zip_ingest_atomic_archives},
    ),
    "quarantine": (
        ingest.WITH_QUARANTINE,
        {reports.member_dispositions: model.zip_ingest_quarantine},
    ),
}


def write_deliveries(directory, part, deliveries):
    awkward_data.write_part(directory, "landing_files", part, deliveries)
    os.utime(directory / f"part-{part}.parquet", (1_700_000_000 + part,) * 2)


@pytest.mark.parametrize("policy, models", CASES.values(), ids=CASES)
def test_output_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path, policy, models
):
    deliveries = sorted(model.table(awkward_dir, "landing_files"), reverse=True)
    for part in range(3):
        write_deliveries(tmp_path / "input", part, deliveries[part::3])
    table = CrashInjector(after_commit=True).arm(
        ingest.ingest_table(spark, tmp_path / "orders")
    )
    run_ingest = partial(
        ingest_archives,
        spark,
        tmp_path / "input",
        table,
        tmp_path / "checkpoint",
        policy,
    )

    batch_size = len(model.archives(awkward_dir)) // 3 + 1
    assert isinstance(
        run_ingest(max_deliveries_per_commit=batch_size).error, InjectedCrashError
    )
    run_ingest(max_deliveries_per_commit=batch_size + 5).check()
    assert sum(commit.row_count > 0 for commit in table.commits()) == 3
    assert not table.holds(LATE)
    for read_actual, compute_expected in models.items():
        assert_rows(read_actual(table), compute_expected(awkward_dir))


def test_reports_late_arriving_delivery(spark, tmp_path, caplog):
    paths = tmp_path / "input", tmp_path / "orders", tmp_path / "checkpoint"
    for part, arrivals in enumerate([{5: "day.zip"}, {3: "day.zip", 4: "night.zip"}]):
        archives = {n: zip_bytes({"a.json": make_document(str(n))}) for n in arrivals}
        write_deliveries(
            paths[0],
            part,
            [awkward_data.make_delivery(n, arrivals[n], archives[n]) for n in arrivals],
        )
        ingest_archives(spark, *paths).check()
    table = Table(spark, paths[1])
    assert order_ids(table.read()) == ["4", "5"]
    assert_rows(table.read_dataset(LATE), [(3, "day.zip", 5)])
    assert "arrived after higher ones" in caplog.text


@pytest.mark.parametrize("after_commit", [False, True])
def test_retry_after_commit_crash_is_idempotent(
    spark, awkward_dir, tmp_path, after_commit
):
    table = CrashInjector(after_commit).open_table(spark, tmp_path / "orders")
    stream_args = (
        stream_input(spark, awkward_dir, "landing_files"),
        tmp_path / "checkpoint",
    )

    failed_run = ingest.stream_archives(*stream_args, ingest.ArchiveSink(table))
    assert isinstance(failed_run.error, InjectedCrashError)
    assert ingest.stream_archives(
        *stream_args, ingest.ArchiveSink(table)
    ).check().batch_ids == (0,)
    assert len(table.commits()) == 1
    assert_rows(table.read(), model.zip_ingest_exactly_once(awkward_dir))
    assert_rows(
        reports.write_outcomes(table), model.zip_ingest_write_outcomes(awkward_dir)
    )


def test_new_checkpoint_after_compaction_writes_no_duplicates(
    spark, awkward_dir, tmp_path
):
    deliveries = input_path(awkward_dir, "landing_files")
    policy = ingest.WITH_QUARANTINE
    ingest_archives(
        spark, deliveries, tmp_path / "orders", tmp_path / "lost", policy
    ).check()
    table = compact(Table(spark, tmp_path / "orders"), tmp_path / "compacted")
    version = table.version()
    row_count = table.read().count()

    (tmp_path / "emptied").mkdir()
    for checkpoint in ("new", "emptied"):
        ingest_archives(
            spark, deliveries, table.path, tmp_path / checkpoint, policy
        ).check()
    assert (table.version(), table.read().count()) == (version, row_count)
    assert_rows(
        reports.member_dispositions(table), model.zip_ingest_quarantine(awkward_dir)
    )


def test_every_failed_delivery_is_reported_with_its_reason(
    spark, awkward_dir, tmp_path, caplog
):
    deliveries = input_path(awkward_dir, "landing_files")
    ingest_archives(
        spark, deliveries, tmp_path / "orders", tmp_path / "checkpoint"
    ).check()

    report = reports.read_report(Table(spark, tmp_path / "orders"), reports.DELIVERIES)
    failed = [
        archive for archive in model.iter_attempts(awkward_dir) if not archive.sound
    ]
    reported_failures = report.filter("status = 'failed' AND reason != ''")
    assert_rows(
        reported_failures.select("delivery_id", "first_bad_member"),
        [
            (archive.delivery_id, archive.bad[0].name if archive.bad else None)
            for archive in failed
        ],
    )
    assert "deliveries failed" in caplog.text


def test_deduplication_in_shared_table_is_scoped_by_app_id(spark, tmp_path):
    for app_id in ("east", "west"):
        archive = zip_bytes({"a.json": make_document(app_id)})
        write_deliveries(
            tmp_path / app_id, 0, [awkward_data.make_delivery(1, "day.zip", archive)]
        )
        paths = (
            tmp_path / app_id,
            tmp_path / "orders",
            tmp_path / f"{app_id}-checkpoint",
        )
        ingest_archives(spark, *paths, app_id=app_id).check()
    assert order_ids(Table(spark, tmp_path / "orders").read()) == ["east", "west"]


def test_rejects_policy_with_different_idempotency_key(spark, awkward_dir, tmp_path):
    paths = input_path(awkward_dir, "landing_files"), tmp_path / "orders"
    ingest_archives(spark, *paths, tmp_path / "members", ingest.EXACTLY_ONCE).check()
    with pytest.raises(ValueError, match="identifies"):
        ingest_archives(
            spark, *paths, tmp_path / "archives", ingest.WHOLE_ARCHIVES
        ).check()


def test_only_one_concurrent_backfill_commits(spark, tmp_path, monkeypatch):
    deliveries = [(1, "day.zip", zip_bytes({"a.json": make_document("a")}))]
    entries = unpack_archives(
        spark.createDataFrame(deliveries, ["delivery_id", "path", "content"])
    )
    slow_writer, fast_writer = (
        ingest.ingest_table(spark, tmp_path / "orders") for _ in range(2)
    )
    original_publish = slow_writer.publish

    def publish_after_concurrent_write(commit):
        backfill_missing_sources(entries, fast_writer)
        return original_publish(commit)

    monkeypatch.setattr(slow_writer, "publish", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        backfill_missing_sources(entries, slow_writer)
    assert order_ids(slow_writer.read()) == ["a"]


def test_batch_loads_are_idempotent(spark, tmp_path):
    # The truncated JSON document is synthetic test data.
    deliveries = [
        (1, "day.zip", zip_bytes({"a.json": make_document("a"), "b.json": "[{"})),
        (2, "x/y.zip", b""),
    ]
    entries = unpack_archives(
        spark.createDataFrame(deliveries, ["delivery_id", "path", "content"])
    )
    backfilled = ingest.ingest_table(spark, tmp_path / "backfilled")
    in_order = folder_batch_table(spark, tmp_path / "in order")
    for _ in range(2):
        backfill_missing_sources(entries, backfilled)
        load_in_strict_order(entries, in_order, "app")
    assert (
        len(backfilled.commits()),
        backfilled.read_dataset("passed_over").count(),
    ) == (1, 2)
    assert (
        len(in_order.commits()),
        in_order.read_dataset("failed_batches").count(),
    ) == (1, 2)


def test_applies_out_of_order_corrections(spark, awkward_dir, tmp_path):
    table = corrected_table(spark, tmp_path / "orders")
    shuffled = model.table(awkward_dir, "landing_files")
    for part in range(3):
        write_deliveries(tmp_path / "landing_files.parquet", part, shuffled[part::3])
        deliveries = stream_input(spark, tmp_path, "landing_files")
        ingest.stream_archives(
            deliveries, tmp_path / "checkpoint", CorrectionSink(table)
        ).check()

    expected = model.zip_ingest_apply_corrections(awkward_dir)
    assert table.holds(RETRACTED)
    assert_rows(table.read(), expected)

    compacted = compact(table, tmp_path / "compacted")
    ingest.stream_archives(
        deliveries, tmp_path / "new", CorrectionSink(compacted)
    ).check()
    assert not compacted.holds(RETRACTED)
    assert_rows(compacted.read(), expected)
