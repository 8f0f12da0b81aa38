"""Streams that make several writes per micro-batch, each with its own transaction identity.

If a batch fails between two writes, its replay skips the committed writes and applies the rest.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.functions.numbers import finite_or_zero
from landonce.streaming.id_order import run_in_id_order
from landonce.streaming.runner import RunResult, run_available
from landonce.tables.table import Table
from landonce.tables.table_group import TableGroup
from landonce.tables.writer import IdempotentWriter


def append_stream(
    stream: DataFrame, table: Table, checkpoint: str, app_id: str, task: str
) -> RunResult:
    """Append a stream under the given identity. Streams from different apps can share a table."""
    writer = IdempotentWriter(app_id)
    return run_available(
        stream,
        lambda batch, batch_id: writer.append(batch, table, batch_id, task),
        checkpoint,
    )


def append_with_totals(
    stream: DataFrame,
    detail: Table,
    totals: Table,
    checkpoint: str,
    app_id: str,
    key: str,
    amount: str,
) -> RunResult:
    """Append each batch to `detail`, then its per-`key` aggregates to `totals`.

    The aggregates are the row count and the sum of finite `amount` values. They are stored as
    partial totals per batch, so no batch rewrites the output of earlier ones.
    """
    writer = IdempotentWriter(app_id)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        writer.append(batch, detail, batch_id, "detail")
        batch_totals = batch.groupBy(key).agg(
            F.count("*").alias("row_count"),
            F.sum(finite_or_zero(amount)).alias("total_amount"),
        )
        writer.append(batch_totals, totals, batch_id, "totals")

    return run_available(stream, append_batch, checkpoint)


def read_current_totals(totals: Table, key: str) -> DataFrame:
    """Sum the partial totals written by `append_with_totals` for each key."""
    return (
        totals.read()
        .groupBy(key)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(total_amount) AS total_amount"),
        )
    )


def serve_requests(
    requests: DataFrame,
    rows: Callable[[], DataFrame],
    tables: TableGroup,
    checkpoint: str,
    max_requests_per_commit: int | None = None,
) -> RunResult:
    """Apply a stream of write requests from any number of applications and tasks, in id order.

    Requests with an incomplete identity are rejected. `rows` returns the input rows and is called
    for each commit, because a file listing taken before a request arrived may miss its rows.
    """

    def apply_batch(batch: DataFrame, query_id: str, batch_id: int) -> None:
        tables.apply_micro_batch(batch, rows(), query_id, batch_id)

    requests = requests.select(
        "request_id", "table_name", "app_id", "task", "txn_version"
    )
    return run_in_id_order(
        requests, "request_id", apply_batch, checkpoint, max_requests_per_commit
    )
