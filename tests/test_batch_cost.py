"""Test that small batches and hot keys avoid large shuffles and tasks, even without broadcasts."""

import pytest

from landonce import Table, TableGroup
from landonce.cluster.scratch import materialize
from landonce.operators.deliveries import find_redelivered_archives
from landonce.operators.lineage import resolve_copy_lineage
from landonce.operators.requests import find_lost_rows, resolve_requests
from landonce.operators.snapshots import verify_copies
from landonce.plans.ingest import zip_ingest_checkpoint_loss
from landonce.settings import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from landonce.sources.inputs import input_path, stream_parquet
from landonce.streaming.copies import copy_distinct, copy_logged_rows
from landonce.streaming.multi_write import serve_requests
from tests.event_log import watch_shuffles

LARGE_ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def no_help_from_the_optimizer(settings):
    settings(BROADCAST_BYTES_KEY, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def watch(spark, tmp_path_factory):
    return lambda: watch_shuffles(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture
def large(spark):
    """Return a factory that materializes `LARGE_ROW_COUNT` rows from SQL expressions over `id`."""
    return lambda *exprs: materialize(
        spark.range(0, LARGE_ROW_COUNT, 1, 8).selectExpr(*exprs)
    )


@pytest.fixture
def small_batch(spark, tmp_path):
    """Return a function that appends rows for the given IDs to an input folder and streams it."""

    def append_batch(ids, *exprs):
        batch_df = spark.createDataFrame(ids, "long").toDF("id").selectExpr(*exprs)
        batch_df.write.parquet(str(tmp_path / "input"), mode="append")
        return stream_parquet(spark, tmp_path / "input", batch_df.schema)

    return append_batch


def count_second_run_shuffle_rows(watch, run_batch):
    run_batch([1, 2]).check()
    with watch() as metrics:
        run_batch([0, LARGE_ROW_COUNT // 2, LARGE_ROW_COUNT - 1]).check()
    return metrics.rows_written


def test_copy_distinct_shuffles_few_rows_for_small_batch(
    spark, watch, large, small_batch, tmp_path
):
    target_table = Table(spark, tmp_path / "copy")
    target_table.append(large("id + 1 AS value"))

    def run_batch(ids):
        return copy_distinct(
            small_batch(ids, "id AS value"), target_table, tmp_path / "checkpoint"
        )

    assert count_second_run_shuffle_rows(watch, run_batch) < 200
    assert target_table.read().count() == LARGE_ROW_COUNT + 1


def test_copy_logged_rows_shuffles_few_rows_for_small_batch(
    spark, watch, large, small_batch, tmp_path
):
    data_files_df = large(
        "'t' AS table_name", "'f' || id AS file_name", "array(struct(id)) AS records"
    )
    commit_expr = """format_string('{"add": {"path": "f%d", "dataChange": true}}', id) AS content"""
    target_table = Table(spark, tmp_path / "rows")

    def run_batch(ids):
        log_stream = small_batch(
            ids,
            "'t' AS table_name",
            "format_string('%020d.json', id) AS file_name",
            commit_expr,
        )
        return copy_logged_rows(
            log_stream, lambda: data_files_df, target_table, tmp_path / "checkpoint"
        )

    assert count_second_run_shuffle_rows(watch, run_batch) < 200
    assert target_table.read().count() == 5


def test_serve_requests_shuffles_few_rows_for_small_batch(
    spark, watch, large, small_batch, tmp_path
):
    orders_df = large(
        "id AS request_id",
        "string(id) AS order_id",
        "'x' AS customer",
        "1.0D AS amount",
    )
    request_exprs = (
        "id AS request_id",
        "'t' AS table_name",
        "'a' AS app_id",
        "string(id) AS task",
        "0L AS txn_version",
    )
    tables = TableGroup(spark, tmp_path / "tables")

    def run_batch(ids):
        return serve_requests(
            small_batch(ids, *request_exprs),
            lambda: orders_df,
            tables,
            tmp_path / "checkpoint",
        )

    assert count_second_run_shuffle_rows(watch, run_batch) < 200
    assert tables.read().count() == 5


def test_archive_bytes_are_shuffled_at_most_once(spark, watch, tmp_path, monkeypatch):
    """Use synthetic, incompressible archive content, with one path in ten delivered twice."""
    # Disable repartitioning to simulate a large input. Only inputs too small to use every core
    # are repartitioned.
    monkeypatch.setattr("landonce.sources.blobs.spread", lambda df: df)
    content_expr = "unhex(array_join(transform(sequence(1, 1000), n -> sha2(id || '/' || n, 256)), ''))"
    deliveries_df = spark.range(110).selectExpr(
        "id AS delivery_id",
        "(id % 100) || '.zip' AS path",
        f"{content_expr} AS content",
    )
    deliveries_df.write.parquet(input_path(tmp_path, "landing_files"))
    total_bytes = 110 * 32_000

    with watch() as metrics:
        zip_ingest_checkpoint_loss(spark, str(tmp_path)).collect()
    assert metrics.bytes_written < 1.1 * total_bytes
    with watch() as metrics:
        redelivered_df = find_redelivered_archives(
            spark.read.parquet(input_path(tmp_path, "landing_files"))
        )
        assert len(redelivered_df.collect()) == 20
    assert metrics.bytes_written < 0.25 * total_bytes


def redeliveries(large):
    return find_redelivered_archives(
        large("id AS delivery_id", "if(id % 3 = 0, 0, id) || '.zip' AS path")
    )


def copy_verification(large):
    tables_df = large("string(id) AS table_name", "string(id + 1) AS copy_of")
    return verify_copies(
        tables_df, large("string(if(id % 3 = 0, 0, id)) AS table_name", "id")
    )


def lineage(large):
    return resolve_copy_lineage(
        large("string(id) AS table_name", "if(id % 3 = 1, '0', NULL) AS copy_of")
    )


def losses(large):
    requests_df = large(
        "id AS request_id",
        "'t' AS table_name",
        "string(id DIV 2) AS app_id",
        "'x' AS task",
        "0L AS txn_version",
    )
    return find_lost_rows(
        resolve_requests(requests_df),
        large("if(id % 3 = 0, 1, id) AS request_id", "id"),
    )


@pytest.mark.parametrize("job", [redeliveries, copy_verification, lineage, losses])
def test_hot_key_is_split_across_tasks(watch, settings, large, job):
    settings(BLOCK_ROWS_KEY, "2000")
    settings("spark.sql.files.minPartitionNum", "8")
    settings("spark.sql.shuffle.partitions", "24")
    with watch() as metrics:
        job(large).write.format("noop").mode("append").save()
    assert 0 < metrics.most_rows_read < LARGE_ROW_COUNT / 4
