"""Tests that the writer gives each micro-batch task a transaction ID that is stable on replay."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landonce import ConcurrentWriteError, IdempotentWriter, Table, run_available
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.inputs import stream_parquet
from landonce.tables.inspection import identity_history
from landonce.tables.writer import OUTCOMES
from tests.support import assert_rows, order_ids


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "orders", ORDER_SCHEMA)


def order_id_prefix():
    return F.substring("order_id", 1, 1)


def test_replayed_batch_appends_only_uncommitted_tasks(spark, table, orders, tmp_path):
    orders("north", "south").write.parquet(str(tmp_path / "input"))
    stream_df = stream_parquet(spark, tmp_path / "input", ORDER_SCHEMA)
    writer = IdempotentWriter("regions")
    outcomes = []
    unreachable_regions = {"south"}

    def process_batch(batch_df, batch_id):
        for region in ("north", "south"):
            if region in unreachable_regions:
                raise ConnectionError(f"{region} is down")
            region_df = batch_df.filter(F.col("order_id") == region)
            outcomes.append(
                writer.append(region_df, table.path, batch_id, task=region).outcome
            )

    failed = run_available(stream_df, process_batch, tmp_path / "checkpoint")
    assert (failed.status, failed.reason) == (
        "failed",
        "ConnectionError: south is down",
    )
    with pytest.raises(ConnectionError):
        failed.check()

    unreachable_regions.clear()
    replayed = run_available(stream_df, process_batch, tmp_path / "checkpoint")
    assert (replayed.status, replayed.batch_ids) == ("completed", failed.batch_ids)
    assert replayed.query_id == failed.query_id
    assert outcomes == ["appended", "skipped", "appended"]
    assert_rows(
        identity_history(table),
        [(0, "regions/north", 0, 1), (1, "regions/south", 0, 1)],
    )


@pytest.mark.parametrize("once, outcome", [(False, "appended"), (True, "skipped")])
def test_task_in_later_batch_is_skipped_only_if_once_is_set(
    table, orders, once, outcome
):
    writer = IdempotentWriter("app", once)
    writer.append(orders("a1"), table, 3, "a")
    assert writer.append(orders("a2"), table, 4, "a").outcome == outcome
    assert (
        writer.append_tasks(orders("a3"), table, 5, order_id_prefix()).outcome
        == outcome
    )


@pytest.mark.parametrize("large", [False, True])
def test_multiple_tasks_share_one_commit(request, table, orders, large):
    if large:
        request.getfixturevalue("as_if_large")
    writer = IdempotentWriter("app")
    a_ids = [f"a{n:02}" for n in range(30)]
    first = writer.append_tasks(orders(*a_ids, "b1"), table, 0, order_id_prefix())
    replay = writer.append_tasks(
        orders(*a_ids, "c1").repartition(5), table, 0, order_id_prefix()
    )
    assert (first.write_count, first.row_count, first.table_version) == (2, 31, 1)
    assert (replay.write_count, replay.row_count, replay.table_version) == (1, 1, 2)
    assert order_ids(table.read()) == [*a_ids, "b1", "c1"]
    assert_rows(
        table.read_dataset(OUTCOMES).filter("outcome = 'skipped'").select("txn_app_id"),
        [("app/a",)],
    )

    assert (
        writer.append_tasks(orders("b2", "c2"), table, 0, order_id_prefix()).outcome
        == "skipped"
    )
    assert writer.append(orders("b2"), table, 0, "b").outcome == "skipped"
    assert len(table.commits()) == 2


def test_task_committed_by_concurrent_writer_is_not_duplicated(
    table, orders, monkeypatch
):
    writer = IdempotentWriter("app")
    original_publish = table.publish

    def publish_after_concurrent_write(commit):
        IdempotentWriter("app").append(orders("b-fast"), table.path, 0, "b")
        return original_publish(commit)

    monkeypatch.setattr(table, "publish", publish_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError, match="app/b"):
        writer.append_tasks(orders("a", "b-slow"), table, 0, order_id_prefix())
    writer.append_tasks(orders("a", "b-slow"), table, 0, order_id_prefix())
    assert order_ids(table.read()) == ["a", "b-fast"]


def test_write_with_null_task_is_rejected(table, orders):
    writer = IdempotentWriter("app")
    with pytest.raises(ValueError, match="task"):
        writer.append(orders("a"), table, 0, None)
    with pytest.raises((PySparkException, Py4JJavaError), match="no task"):
        writer.append_tasks(orders("a", None), table, 0, "order_id")
    assert table.version() == -1
