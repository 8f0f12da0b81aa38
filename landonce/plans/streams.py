"""Streaming jobs run as recovery drills: each injects a worst-case crash and then restarts.

Results are read back from storage, so they show whether recovery preserved exactly-once semantics.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.scratch import new_scratch_path
from landonce.plans.drills import run_and_restart
from landonce.schemas import (
    DETAILED_ORDER_SCHEMA,
    INPUT_TABLES,
    ORDER_SCHEMA,
    ORDER_COLUMNS,
)
from landonce.sources.inputs import read_input, stream_input
from landonce.streaming.copies import copy_distinct, copy_logged_rows, copy_stream
from landonce.streaming.document_ingest import document_table, ingest_documents
from landonce.streaming.fan_out import FanOut
from landonce.streaming.multi_write import (
    append_stream,
    append_with_totals,
    read_current_totals,
    serve_requests,
)
from landonce.tables.faults import CrashInjector
from landonce.tables.table import Table
from landonce.tables.table_group import TableGroup


def table_copy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored orders as a stream, replaying a batch written but not checkpointed."""
    scratch_dir = new_scratch_path(spark, "table-copy")
    orders = stream_input(spark, data_dir, "stored_orders")
    target_table = CrashInjector(after_commit=True).open_table(
        spark, f"{scratch_dir}/copy", orders.schema
    )
    run_and_restart(
        lambda: copy_stream(orders, target_table, f"{scratch_dir}/checkpoint")
    )
    return target_table.read()


def distinct_copy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored orders into a deduplicated copy."""
    scratch_dir = new_scratch_path(spark, "distinct-copy")
    orders = stream_input(spark, data_dir, "stored_orders")
    target_table = CrashInjector(after_commit=True).open_table(
        spark, f"{scratch_dir}/copy", orders.schema
    )
    run_and_restart(
        lambda: copy_distinct(orders, target_table, f"{scratch_dir}/checkpoint")
    )
    return target_table.read()


def committed_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the commit logs and return the rows appended by each commit."""
    scratch_dir = new_scratch_path(spark, "committed-rows")
    log_files = stream_input(spark, data_dir, "log_files")
    schema = StructType(
        [*StructType.fromDDL("table_name STRING, table_version BIGINT"), *ORDER_SCHEMA]
    )
    target_table = CrashInjector(after_commit=True).open_table(
        spark, f"{scratch_dir}/rows", schema
    )
    read_data_files = partial(read_input, spark, data_dir, "data_files")
    run_and_restart(
        lambda: copy_logged_rows(
            log_files, read_data_files, target_table, f"{scratch_dir}/checkpoint"
        )
    )
    return target_table.read()


def multi_table_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events to one table per type, recovering from a crash after the first table write."""
    scratch_dir = new_scratch_path(spark, "fan-out")
    events = stream_input(spark, data_dir, "events")
    target_expr = F.expr("coalesce('type_' || event_type, 'untyped')")
    fan_out = FanOut(
        spark,
        f"{scratch_dir}/tables",
        "fan-out",
        CrashInjector(after_commit=True).open_table,
    )
    run_and_restart(
        lambda: fan_out.run(events, target_expr, f"{scratch_dir}/checkpoint")
    )
    return fan_out.read(f"target_table STRING, {INPUT_TABLES['events']}")


def shared_table_two_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to one table from two concurrent applications with the same task and batch IDs."""
    scratch_dir = new_scratch_path(spark, "shared-table")
    schema = StructType([*StructType.fromDDL("app_id STRING"), *ORDER_SCHEMA])

    def run_writer(app_id: str, input_name: str) -> None:
        orders = stream_input(spark, data_dir, input_name)
        orders = orders.select(F.lit(app_id).alias("app_id"), *ORDER_COLUMNS)
        table = CrashInjector(after_commit=True).open_table(
            spark, f"{scratch_dir}/orders", schema
        )
        checkpoint = f"{scratch_dir}/checkpoint-{app_id}"
        run_and_restart(
            lambda: append_stream(orders, table, checkpoint, app_id, "orders")
        )

    run_concurrently(
        spark,
        partial(run_writer, "history", "stored_orders"),
        partial(run_writer, "direct", "write_rows"),
    )
    return Table(spark, f"{scratch_dir}/orders", schema).read()


def customer_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer totals, recovering from a crash between the detail and totals writes."""
    scratch_dir = new_scratch_path(spark, "customer-totals")
    orders = stream_input(spark, data_dir, "stored_orders")
    detail_table = CrashInjector(after_commit=True).open_table(
        spark, f"{scratch_dir}/detail"
    )
    schema = StructType.fromDDL(
        "customer STRING, row_count BIGINT, total_amount DOUBLE"
    )
    totals_table = Table(spark, f"{scratch_dir}/totals", schema)
    run_and_restart(
        lambda: append_with_totals(
            orders,
            detail_table,
            totals_table,
            f"{scratch_dir}/checkpoint",
            "totals",
            "customer",
            "amount",
        )
    )
    return read_current_totals(totals_table, "customer").withColumnRenamed(
        "row_count", "order_rows"
    )


def task_writer_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process write requests as a stream and return each transaction identity's final state."""
    scratch_dir = new_scratch_path(spark, "task-writer")
    requests = stream_input(spark, data_dir, "write_requests")
    read_rows = partial(read_input, spark, data_dir, "write_rows")
    tables = TableGroup(spark, f"{scratch_dir}/tables")
    CrashInjector(after_commit=True).arm(tables.store)
    run_and_restart(
        lambda: serve_requests(requests, read_rows, tables, f"{scratch_dir}/checkpoint")
    )
    return tables.identity_states()


def declared_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first JSON document per file name that matches the declared nested schema."""
    scratch_dir = new_scratch_path(spark, "declared-schema")
    documents = stream_input(spark, data_dir, "order_documents")
    table = CrashInjector(after_commit=True).arm(
        document_table(spark, f"{scratch_dir}/orders", DETAILED_ORDER_SCHEMA)
    )
    run_and_restart(
        lambda: ingest_documents(
            documents, table, f"{scratch_dir}/checkpoint", DETAILED_ORDER_SCHEMA
        )
    )
    return table.read().selectExpr(
        "* EXCEPT (shipping)",
        "shipping.amount AS shipping_amount",
        "shipping.zone AS shipping_zone",
    )
