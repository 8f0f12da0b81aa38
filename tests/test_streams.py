"""Tests for exactly-once copy and multi-write streams across micro-batches and restarts."""

import math
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from landonce import (
    SchemaMismatchError,
    Table,
    TableGroup,
    compact,
    copy_stream,
    copy_table,
)
from landonce.plans import streams_sql
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.inputs import read_input, stream_input, stream_parquet
from landonce.streaming.copies import copy_distinct, copy_logged_rows, copy_progress
from landonce.streaming.fan_out import FanOut
from landonce.streaming.multi_write import (
    append_with_totals,
    read_current_totals,
    serve_requests,
)
from landonce.tables.faults import CrashInjector, InjectedCrashError
from landonce.tables.inspection import identity_history
from landonce.tables.late_arrivals import LATE
from landonce.tables.table import RETRACTED
from tests import awkward_data
from tests import ingest_model as model
from tests.support import assert_matches_sql, assert_rows, order_ids


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to the input directory and returns a stream over it."""

    def append_input(df):
        df.write.parquet(str(tmp_path / "input"), mode="append")
        return stream_parquet(spark, tmp_path / "input", df.schema)

    return append_input


def stream_in_three_batches(spark, data_dir, table_name, rows):
    """Write `rows` to an input table in three chunks, yielding its stream after each write."""
    chunk_size = math.ceil(len(rows) / 3)
    for part in range(3):
        chunk = rows[part * chunk_size : (part + 1) * chunk_size]
        awkward_data.write_part(
            data_dir / f"{table_name}.parquet", table_name, part, chunk
        )
        yield stream_input(spark, data_dir, table_name)


def test_copy_records_query_id_and_batch_id_automatically(spark, orders, tmp_path):
    source = Table(spark, tmp_path / "source")
    target = Table(spark, tmp_path / "copy", ORDER_SCHEMA)
    run = partial(copy_table, source, target, tmp_path / "checkpoint")
    assert run().check().batch_ids == ()

    source.append(orders("a"), "nightly", 0)
    source.append(orders("a"))
    first_run = run().check()
    source.append(orders("b"), "nightly", 1)
    second_run = run().check()

    assert order_ids(target.read()) == ["a", "a", "b"]
    assert_rows(
        identity_history(target),
        [(0, first_run.query_id, 0, 2), (1, first_run.query_id, 1, 1)],
    )
    assert_rows(copy_progress(target, second_run), [(1, 3, 1, first_run.query_id)])
    assert_rows(copy_progress(target, run().check()), [(0, 3, 1, first_run.query_id)])


def test_copy_ignores_uncommitted_source_data(spark, orders, tmp_path):
    source = CrashInjector(after_commit=False).open_table(spark, tmp_path / "source")
    with pytest.raises(InjectedCrashError):
        source.append(orders("uncommitted"))
    source.append(orders("a"))

    target = CrashInjector(after_commit=True).open_table(spark, tmp_path / "copy")
    assert copy_table(source, target, tmp_path / "checkpoint").status == "failed"
    assert copy_table(source, target, tmp_path / "checkpoint").check().batch_ids == (0,)
    assert order_ids(target.read()) == ["a"]


def test_copy_resumes_across_source_compactions(spark, orders, tmp_path):
    source = Table(spark, tmp_path / "source")
    target = Table(spark, tmp_path / "copy")
    source.append(orders("a"))
    copy_table(source, target, tmp_path / "checkpoint").check()

    source.append(orders("b"))
    assert copy_table(
        source, CrashInjector(after_commit=True).arm(target), tmp_path / "checkpoint"
    ).error
    for order_id in "cd":
        source.append(orders(order_id))
        source = compact(source, tmp_path / f"up to {order_id}")
    source.append(orders("e"))
    copy_table(source, target, tmp_path / "checkpoint").check()
    assert order_ids(target.read()) == list("abcde")

    source = compact(source, tmp_path / "up to e")
    (tmp_path / "up to d").rename(tmp_path / "retired")
    new_target = Table(spark, tmp_path / "newcomer")
    copy_table(source, target, tmp_path / "checkpoint").check()
    copy_table(source, new_target, tmp_path / "new checkpoint").check()
    assert order_ids(target.read()) == order_ids(new_target.read()) == list("abcde")


def test_lagging_copy_fails_if_pre_compaction_source_is_missing(
    spark, orders, tmp_path
):
    source = Table(spark, tmp_path / "source")
    target = Table(spark, tmp_path / "copy")
    source.append(orders("a"))
    copy_table(source, target, tmp_path / "checkpoint").check()
    source.append(orders("b"))
    compacted = compact(source, tmp_path / "compacted")
    (tmp_path / "source").rename(tmp_path / "retired")
    with pytest.raises(ValueError, match="cannot continue"):
        copy_table(compacted, target, tmp_path / "checkpoint").check()
    assert order_ids(target.read()) == ["a"]


def test_copy_rejects_source_with_retractions(spark, orders, tmp_path):
    source = Table(spark, tmp_path / "source")
    source.append(orders("a"))
    txn = source.begin()
    txn.stage({RETRACTED: orders("a").select("order_id")})
    txn.commit()
    with pytest.raises(ValueError, match="replaces rows"):
        copy_table(
            source, Table(spark, tmp_path / "copy"), tmp_path / "checkpoint"
        ).check()


def test_new_checkpoint_starts_new_query_and_reprocesses_input(
    spark, orders, arrive, tmp_path
):
    stream = arrive(orders("a"))
    target = Table(spark, tmp_path / "copy")
    for checkpoint in ("old", "old", "new"):
        copy_stream(stream, target, tmp_path / checkpoint).check()
    assert order_ids(target.read()) == ["a", "a"]


def test_processes_input_file_with_old_modification_time(
    spark, orders, arrive, tmp_path
):
    target = Table(spark, tmp_path / "copy")
    copy_stream(arrive(orders("a")), target, tmp_path / "checkpoint").check()
    processed_files = set((tmp_path / "input").iterdir())
    stream = arrive(orders("restored"))
    for path in set((tmp_path / "input").iterdir()) - processed_files:
        os.utime(path, (1_000_000, 1_000_000))
    copy_stream(stream, target, tmp_path / "checkpoint").check()
    assert order_ids(target.read()) == ["a", "restored"]


@pytest.mark.parametrize("large", [False, True])
def test_copy_distinct_deduplicates_across_batches(
    request, spark, awkward_dir, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
    target = Table(spark, tmp_path / "copy")
    rows = model.table(awkward_dir, "stored_orders")
    for stream in stream_in_three_batches(spark, tmp_path, "stored_orders", rows):
        copy_distinct(stream, target, tmp_path / "checkpoint").check()
    copy_distinct(stream, target, tmp_path / "new checkpoint").check()
    assert_matches_sql(target.read(), streams_sql.DISTINCT_ORDERS, awkward_dir)


def test_copy_logged_rows_handles_out_of_order_commits(spark, awkward_dir, tmp_path):
    target = Table(spark, tmp_path / "rows")
    unordered_logs = model.table(awkward_dir, "log_files")
    read_data_files = partial(read_input, spark, awkward_dir, "data_files")
    for stream in stream_in_three_batches(spark, tmp_path, "log_files", unordered_logs):
        copy_logged_rows(
            stream, read_data_files, target, tmp_path / "checkpoint"
        ).check()
    assert_matches_sql(target.read(), streams_sql.ROWS_PER_COMMIT, awkward_dir)


def test_txn_versions_persist_across_restarts(spark, awkward_dir, tmp_path):
    requests = sorted(
        model.table(awkward_dir, "write_requests"), key=lambda request: request[0]
    )
    read_rows = partial(read_input, spark, awkward_dir, "write_rows")
    for stream in stream_in_three_batches(spark, tmp_path, "write_requests", requests):
        tables = TableGroup(spark, tmp_path / "tables")
        serve_requests(stream, read_rows, tables, tmp_path / "checkpoint").check()
    assert_matches_sql(
        tables.identity_states(), streams_sql.IDENTITY_STATES, awkward_dir
    )


def test_requests_are_applied_in_id_order_across_files(spark, awkward_dir, tmp_path):
    requests = sorted(
        model.table(awkward_dir, "write_requests"), key=lambda request: -request[0]
    )
    write_part = partial(
        awkward_data.write_part, tmp_path / "write_requests.parquet", "write_requests"
    )
    for part in range(3):
        write_part(part, requests[part::3])
    tables = TableGroup(spark, tmp_path / "tables")
    read_rows = partial(read_input, spark, awkward_dir, "write_rows")
    stream = stream_input(spark, tmp_path, "write_requests")
    run = partial(serve_requests, stream, read_rows, tables, tmp_path / "checkpoint")
    CrashInjector(after_commit=True).arm(tables.store)

    assert isinstance(run(len(requests) // 3 + 1).error, InjectedCrashError)
    run().check()
    assert len(tables.store.commits()) == 3 and not tables.store.holds(LATE)
    assert_matches_sql(
        tables.identity_states(), streams_sql.IDENTITY_STATES, awkward_dir
    )

    _, *request_fields = next(
        request for request in requests if None not in request[:5]
    )
    write_part(3, [(-(10**9), *request_fields)])
    run().check()
    assert_rows(tables.store.read_dataset(LATE).select("request_id"), [(-(10**9),)])


def test_totals_match_detail_when_every_batch_crashes(spark, orders, arrive, tmp_path):
    totals = Table(spark, tmp_path / "totals")
    for ids in (["a", "a", "b"], ["a", None]):
        detail = CrashInjector(after_commit=True).open_table(spark, tmp_path / "detail")
        run = partial(
            append_with_totals,
            arrive(orders(*ids)),
            detail,
            totals,
            tmp_path / "checkpoint",
            "app",
        )
        assert isinstance(run("order_id", "amount").error, InjectedCrashError)
        assert totals.version() == detail.version() - 1
        run("order_id", "amount").check()
    assert detail.read().count() == 5
    assert_rows(
        read_current_totals(totals, "order_id"),
        [("a", 3, 4.5), ("b", 1, 1.5), (None, 1, 1.5)],
    )


def test_fan_out_recovers_partially_committed_batch(spark, orders, arrive, tmp_path):
    crashing_fan_out = FanOut(
        spark, tmp_path / "tables", "app", CrashInjector(after_commit=True).open_table
    )
    run_args = F.col("order_id"), tmp_path / "checkpoint"
    stream = arrive(orders("a", "b", "b"))
    assert isinstance(crashing_fan_out.run(stream, *run_args).error, InjectedCrashError)
    assert sorted(table.version() for table in crashing_fan_out.tables().values()) == [
        -1,
        0,
    ]

    fan_out = FanOut(spark, tmp_path / "tables", "app")
    assert fan_out.run(arrive(orders("b", "c")), *run_args).check().batch_ids == (0, 1)
    tables = fan_out.tables()
    assert {key: order_ids(table.read()) for key, table in tables.items()} == {
        "a": ["a"],
        "b": ["b", "b", "b"],
        "c": ["c"],
    }
    assert_rows(identity_history(tables["b"]), [(0, "app/b", 0, 2), (1, "app/b", 1, 1)])


def test_fan_out_scales_to_1000_targets_and_opens_only_affected_tables(
    spark, arrive, tmp_path
):
    root = tmp_path / "tables"
    run_args = (F.expr("'t' || id % 1000"), tmp_path / "checkpoint")
    stream = arrive(spark.range(0, 3000, 1, 3))
    opened_paths = []
    crashing_fan_out = FanOut(
        spark, root, "app", CrashInjector(after_commit=True).open_table
    )
    assert isinstance(crashing_fan_out.run(stream, *run_args).error, InjectedCrashError)
    crashing_fan_out.run(stream, *run_args).check()
    routed_df = crashing_fan_out.read("id BIGINT")
    assert len(routed_df.inputFiles()) == 1000
    assert_rows(routed_df, [(n,) for n in range(3000)])

    def open_table(session, path):
        opened_paths.append(path)
        return Table(session, path)

    FanOut(spark, root, "app", open_table).run(
        arrive(spark.range(7, 8)), *run_args
    ).check()
    assert opened_paths == [f"{root}/_target=t7"]


def test_fan_out_enforces_target_schema(spark, orders, arrive, tmp_path):
    stream = arrive(orders("a"))
    target_col = F.col("order_id")
    FanOut(spark, tmp_path / "tables", "old").run(
        stream, target_col, tmp_path / "old"
    ).check()
    extra_column_stream = stream.withColumn("extra", F.lit(1))
    with pytest.raises(SchemaMismatchError):
        FanOut(spark, tmp_path / "tables", "new").run(
            extra_column_stream, target_col, tmp_path / "new"
        ).check()
