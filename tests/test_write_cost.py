"""Tests that a write scans its input once and still records an exact row count."""

import pytest

from landonce import Table, compact, copy_table
from landonce.schemas import ORDER_SCHEMA
from tests.event_log import watch_shuffles
from tests.support import assert_rows, to_tuples

# Synthetic edge cases: all-null rows, duplicate rows, empty strings and NaN.
EDGE_CASE_ORDERS = (
    [(None, None, None)] * 2 + [("1", "a", 1.5)] * 2 + [("", "b", float("nan"))]
)

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def generate_orders(spark, num_rows, num_partitions):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "string(id) AS order_id", "md5(string(id)) AS customer", "double(id) AS amount"
    )


def test_copy_scans_each_new_row_once(spark, tmp_path, tmp_path_factory):
    source, target = (Table(spark, tmp_path / name) for name in ("source", "copy"))
    source.append(generate_orders(spark, 1000, 4))
    with watch_shuffles(spark, tmp_path_factory.mktemp("events")) as metrics:
        copy_table(source, target, tmp_path / "checkpoint").check()
    assert metrics.rows_scanned == 1000 + len(source.commits())
    assert metrics.rows_written == 0
    assert [commit.row_count for commit in target.commits()] == [1000]


def test_ledger_totals_are_computed_without_rescan(spark, tmp_path, tmp_path_factory):
    ledger_df = spark.sql(
        "VALUES ('a', 0L, 2L), ('b', 0L, NULL), (NULL, NULL, 3L)"
    ).toDF("txn_app_id", "txn_version", "row_count")
    txn = Table(spark, tmp_path).begin()
    with watch_shuffles(spark, tmp_path_factory.mktemp("events")) as metrics:
        txn.stage_writes(ledger_df, None)
    result = txn.commit()
    assert (result.write_count, result.row_count, metrics.rows_scanned) == (3, 5, 0)


@pytest.mark.parametrize(
    "partition_by", [[], ["customer"]], ids=["plain", "partitioned"]
)
def test_row_count_handles_edge_cases_and_empty_input(spark, tmp_path, partition_by):
    table = Table(spark, tmp_path, ORDER_SCHEMA, partition_by)
    orders_df = spark.createDataFrame(EDGE_CASE_ORDERS, ORDER_SCHEMA)
    empty_df = orders_df.filter("order_id = 'absent'")
    input_dfs = orders_df, orders_df.limit(0), empty_df, empty_df.distinct()
    assert [table.append(df).row_count for df in input_dfs] == [5, 0, 0, 0]
    assert table.version() == 3
    assert_rows(table.read(), EDGE_CASE_ORDERS)


def test_compaction_merges_large_files_without_shuffle(
    spark, settings, tmp_path, tmp_path_factory
):
    settings(ADVISORY_PARTITION_SIZE_KEY, "64k")
    table = Table(spark, tmp_path / "orders")
    table.append(generate_orders(spark, 20_000, 8))
    table.append(spark.createDataFrame(EDGE_CASE_ORDERS, ORDER_SCHEMA))
    with watch_shuffles(spark, tmp_path_factory.mktemp("events")) as metrics:
        compacted = compact(table, tmp_path / "compacted")
    assert metrics.rows_written <= table.ledger().count()
    assert len(compacted.read().inputFiles()) < len(table.read().inputFiles())
    assert_rows(compacted.read(), to_tuples(table.read().toArrow()))


@pytest.mark.parametrize("linked", [False, True], ids=["appended", "linked"])
def test_compaction_merges_small_files_into_one(spark, tmp_path, linked):
    table = Table(spark, tmp_path / "orders")
    orders_df = generate_orders(spark, 100, 20)
    if linked:
        orders_df.write.parquet(str(tmp_path / "old"))
        table.link(tmp_path / "old", ORDER_SCHEMA)
    else:
        table.append(orders_df)
    compacted_df = compact(table, tmp_path / "compacted").read()
    assert (len(compacted_df.inputFiles()), compacted_df.count()) == (1, 100)


def test_compaction_writes_one_file_per_table_partition(spark, settings, tmp_path):
    settings(ADVISORY_PARTITION_SIZE_KEY, "64k")
    table = Table(spark, tmp_path / "orders", ORDER_SCHEMA, ["customer"])
    orders_df = generate_orders(spark, 20_000, 2)
    table.append(
        orders_df.selectExpr("order_id", "right(order_id, 1) AS customer", "amount")
    )
    compacted_df = compact(table, tmp_path / "compacted").read()
    assert (len(compacted_df.inputFiles()), compacted_df.count()) == (10, 20_000)
