"""Tests that appends are atomic, enforce the schema, and are idempotent per app ID and version."""

from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext

from landonce import (
    ConcurrentWriteError,
    DamagedTableError,
    SchemaMismatchError,
    Table,
    compact,
    duplicate_rows,
)
from landonce.cluster.concurrency import run_concurrently
from landonce.schemas import ORDER_SCHEMA
from landonce.tables import inspection, markers
from landonce.tables.faults import CrashInjector, InjectedCrashError
from landonce.tables.table import NoSuchDatasetError
from tests.support import assert_rows, order, order_ids


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "orders")


def test_appends_only_when_txn_version_is_higher_or_absent(table, orders):
    steps = [
        ("first", 4, "appended", 0, 1),
        ("first", None, "appended", 1, 2),
        ("first", 4, "skipped", 1, 2),
        ("late", 3, "skipped", 1, 2),
        ("second", 9, "appended", 2, 3),
    ]
    for order_id, version, *expected in steps:
        result = table.append(
            orders(order_id), None if version is None else "nightly", version
        )
        assert [result.outcome, result.table_version, table.read().count()] == expected

    assert_rows(duplicate_rows(table.read()), [(*order("first"), 2)])
    assert_rows(
        inspection.identity_history(table), [(0, "nightly", 4, 1), (2, "nightly", 9, 1)]
    )
    assert_rows(
        inspection.get_latest_versions(table.ledger()),
        [("nightly", 9, 2, 2), (None, None, 1, 1)],
    )
    history_df = inspection.commit_history(table)
    assert_rows(
        history_df.select("table_version", "total_appended"), [(0, 1), (1, 2), (2, 3)]
    )


def test_table_without_commits(spark, table):
    assert table.version() == -1
    assert inspection.commit_history(table).isEmpty()
    assert Table(spark, table.path, ORDER_SCHEMA).read().schema == ORDER_SCHEMA
    with pytest.raises(NoSuchDatasetError):
        table.read()


def test_txn_versions_are_tracked_per_app_id(table, orders):
    for app_id in ("a", "A", ""):
        assert table.append(orders(app_id), app_id, 0).outcome == "appended"
    assert order_ids(table.read()) == ["", "A", "a"]


@pytest.mark.parametrize("identity", [{"app_id": "nightly"}, {"version": 0}])
def test_app_id_and_version_must_be_passed_together(table, orders, identity):
    with pytest.raises(ValueError, match="both"):
        table.append(orders("a"), **identity)


def test_empty_write_consumes_txn_version(table, orders):
    assert table.append(orders(), "nightly", 0).outcome == "appended"
    assert table.append(orders("a"), "nightly", 0).outcome == "skipped"
    assert table.read().isEmpty()


def test_skipped_write_does_not_evaluate_dataframe(table, orders):
    table.append(orders("a"), "nightly", 0)
    failing_df = orders("a").selectExpr("string(raise_error('computed')) AS order_id")
    assert table.append(failing_df, "nightly", 0).outcome == "skipped"


@pytest.mark.parametrize(
    "columns",
    [["*", "1 AS extra"], ["string(amount) AS amount"], ["amount", "amount AS AMOUNT"]],
)
def test_rejects_schema_mismatch_without_consuming_txn_version(table, orders, columns):
    table.append(orders("a"))
    with pytest.raises(SchemaMismatchError):
        table.append(orders("b").selectExpr(*columns), "nightly", 0)
    assert inspection.list_uncommitted_folders(table) == []
    assert table.append(orders("b"), "nightly", 0).outcome == "appended"


def test_columns_match_by_name_and_missing_columns_are_null(table, orders):
    table.append(orders("a"))
    table.append(orders("b").selectExpr("amount", "order_id AS ORDER_ID"))
    assert table.read().schema == ORDER_SCHEMA
    assert_rows(table.read(), [order("a"), ("b", None, 1.5)])


@pytest.mark.parametrize("after_commit", [False, True])
def test_append_is_atomic_on_crash(spark, table, orders, after_commit):
    with pytest.raises(InjectedCrashError):
        CrashInjector(after_commit).open_table(spark, table.path).append(
            orders("a", "b"), "nightly", 0
        )
    assert Table(spark, table.path, ORDER_SCHEMA).read().count() == (
        2 if after_commit else 0
    )

    retry = table.append(orders("a", "b"), "nightly", 0)
    assert retry.outcome == ("skipped" if after_commit else "appended")
    assert order_ids(table.read()) == ["a", "b"]
    assert len(inspection.list_uncommitted_folders(table)) == (0 if after_commit else 1)


def test_failed_task_attempt_leaves_no_partial_output(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    result = table.append(
        spark.range(0, 50_000, 1, 2).mapInArrow(fail_first_attempt, "id BIGINT")
    )
    assert result.row_count == table.read().distinct().count() == 50_000


def test_reads_have_snapshot_isolation(table, orders):
    table.append(orders("a"))
    snapshot_df = table.read()
    table.append(orders("b"))
    assert order_ids(snapshot_df) == ["a"]


def test_concurrent_writes_with_same_app_id_and_version_commit_once(
    spark, table, orders
):
    pending_txn = table.begin()
    pending_txn.stage_rows(orders("slow"))
    Table(spark, table.path).append(orders("fast"), "nightly", 0)
    with pytest.raises(ConcurrentWriteError):
        pending_txn.commit("nightly", 0)
    assert order_ids(table.read()) == ["fast"]


def test_concurrent_initial_writes_with_different_schemas_conflict(
    spark, table, orders
):
    pending_txn = table.begin()
    pending_txn.stage_rows(spark.range(1))
    table.append(orders("fast"))
    with pytest.raises(ConcurrentWriteError):
        pending_txn.commit()


def test_concurrent_writes_with_distinct_app_ids_all_commit(spark, table, orders):
    app_ids = list("abcdef")
    run_concurrently(
        spark,
        *(
            partial(Table(spark, table.path).append, orders(app_id), app_id, 0)
            for app_id in app_ids
        ),
    )
    assert order_ids(table.read()) == app_ids
    assert table.version() == len(app_ids) - 1


@pytest.mark.parametrize("fetched_one_by_one", [0, 100])
def test_detects_missing_commit_marker(
    spark, table, orders, monkeypatch, fetched_one_by_one
):
    monkeypatch.setattr(markers, "_FETCHED_ONE_BY_ONE", fetched_one_by_one)
    for version in range(3):
        table.append(orders("a"), "nightly", version)
    assert Table(spark, table.path).commits() == table.commits()

    sorted(Path(table.markers.folder).glob("*.json"))[1].unlink()
    with pytest.raises(DamagedTableError):
        Table(spark, table.path).append(orders("a"), "nightly", 1)


def test_table_path_can_contain_glob_characters(spark, tmp_path, orders):
    table = Table(spark, tmp_path / "day=1" / "orders [*] {é} 100%")
    table.append(orders("a"), "nightly", 0)
    assert (
        Table(spark, table.path).append(orders("a"), "nightly", 0).outcome == "skipped"
    )
    assert order_ids(table.read()) == ["a"]


def test_link_reads_data_in_place_and_is_idempotent(table, orders, tmp_path):
    external_dir = tmp_path / "old"
    orders("a", "b").write.partitionBy("customer").parquet(str(external_dir))
    files_before = sorted(external_dir.rglob("*"))

    assert table.link(external_dir, ORDER_SCHEMA).row_count == 2
    assert table.link(external_dir, ORDER_SCHEMA).outcome == "skipped"
    table.append(orders("c"))
    assert_rows(table.read(), [order("a"), order("b"), order("c")])
    assert sorted(external_dir.rglob("*")) == files_before


def test_compaction_preserves_rows_version_and_idempotency(table, orders, tmp_path):
    for version in range(3):
        table.append(orders(f"o-{version}"), "nightly", version)
    table.append(orders("o-0"))

    compacted = compact(table, tmp_path / "compacted")
    assert len(compacted.commits()) == 1
    assert compacted.version() == table.version() == 3
    assert (
        order_ids(compacted.read())
        == order_ids(table.read())
        == ["o-0", "o-0", "o-1", "o-2"]
    )
    assert compacted.append(orders("again"), "nightly", 2).outcome == "skipped"
    assert compacted.append(orders("o-3"), "nightly", 3).table_version == 4
    with pytest.raises(FileExistsError):
        compact(table, compacted.path)
