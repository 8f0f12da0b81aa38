"""Reports on the runs and checkpoints of streaming queries.

`stream_runs` has one record per run, from start to stop, and may contain exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landonce.functions.errors import failure_reason
from landonce.operators.log_audit import get_committed_identities
from landonce.operators.running import with_preceding_aggregates

_STATUS_EXPR = """CASE WHEN error_text IS NOT NULL THEN 'failed'
                  WHEN ended_at IS NOT NULL THEN 'completed'
                  ELSE 'unfinished' END AS status"""


def get_run_statuses(stream_runs: DataFrame) -> DataFrame:
    """Return each run's status and one-line failure reason, without shuffling the full error text."""
    reason = failure_reason(F.col("error_text")).alias("reason")
    return stream_runs.select(
        "run_id", "query_id", F.expr(_STATUS_EXPR), reason
    ).distinct()


def find_outages(stream_runs: DataFrame) -> DataFrame:
    """Find each sequence of consecutive failed runs per query, and the completed run that ended it.

    Grouping by the number of preceding completed runs pairs each outage with its recovery run.
    Unfinished runs are excluded.
    """
    runs_df = (
        stream_runs.selectExpr(
            "query_id", "run_id", "started_at", "ended_at", _STATUS_EXPR
        )
        .filter("status != 'unfinished'")
        .distinct()
    )
    running_counts_df = with_preceding_aggregates(
        runs_df,
        ["query_id"],
        ["started_at", "run_id"],
        costly=True,
        completed_before=("sum", F.expr("int(status = 'completed')")),
    )
    failed_filter = "FILTER (WHERE status = 'failed')"
    completed_filter = "FILTER (WHERE status = 'completed')"
    return (
        running_counts_df.groupBy("query_id", F.zeroifnull("completed_before"))
        .agg(
            F.expr(f"min(struct(started_at, run_id)) {failed_filter} AS first_run"),
            F.expr(f"count(*) {failed_filter} AS failed_runs"),
            F.expr(f"max(run_id) {completed_filter} AS recovery_run_id"),
            F.expr(f"max(ended_at) {completed_filter} AS recovered_at"),
        )
        .filter("failed_runs > 0")
        .selectExpr(
            "first_run.run_id AS first_run_id",
            "query_id",
            "failed_runs",
            "first_run.started_at AS began_at",
            "recovery_run_id",
            "recovered_at",
        )
    )


def find_checkpoint_resets(stream_runs: DataFrame) -> DataFrame:
    """Find queries that took over a table from another query, e.g. after checkpoint loss.

    A sink detects replays by query ID, so it cannot tell when a new query reprocesses old data.
    """
    queries_df = stream_runs.groupBy("table_name", "query_id").agg(
        F.expr("min(started_at) AS first_started_at"),
        F.expr("count(DISTINCT run_id) AS run_count"),
        F.expr("max(started_at) AS last_started_at"),
    )
    order_cols = ["first_started_at", "query_id"]
    # Equivalent to lag(): the maximum of the preceding rows in sort order is the previous row.
    lagged_df = with_preceding_aggregates(
        queries_df,
        ["table_name"],
        order_cols,
        costly=True,
        previous=("max", F.struct(*order_cols, "last_started_at")),
    )
    return lagged_df.filter("previous IS NOT NULL").selectExpr(
        "* EXCEPT (last_started_at, previous)",
        "previous.query_id AS previous_query_id",
        "previous.last_started_at >= first_started_at AS overlapping",
    )


def forecast_restarts(checkpoint_files: DataFrame, log_files: DataFrame) -> DataFrame:
    """Predict each query's restart behavior from its checkpoint and its table's commit log.

    'drops_data' means the table is ahead of the checkpoint, e.g. after restoring a backup: new
    batches would reuse committed batch IDs and be skipped. Otherwise the query either 'continues'
    or replays an unfinished batch, which is already committed to the table ('replay_skipped') or
    still has to be written ('replay_runs').
    """
    checkpoints_df = checkpoint_files.groupBy("query_id", "table_name").agg(
        _latest_batch_id("offsets").alias("planned_batch"),
        _latest_batch_id("commits").alias("finished_batch"),
    )
    committed_df = (
        get_committed_identities(log_files)
        .groupBy(F.col("txn_app_id").alias("query_id"), "table_name")
        .agg(F.max("txn_version").alias("recorded_batch"))
    )
    return (
        checkpoints_df.join(committed_df, ["query_id", "table_name"], "left")
        .fillna(-1)
        .selectExpr(
            "*",
            """CASE WHEN recorded_batch > greatest(planned_batch, finished_batch) THEN 'drops_data'
                    WHEN planned_batch <= finished_batch THEN 'continues'
                    WHEN recorded_batch = planned_batch THEN 'replay_skipped'
                    ELSE 'replay_runs' END AS verdict""",
        )
    )


def _latest_batch_id(subdir: str) -> Column:
    batch_id = F.regexp_extract("file_name", rf"\A{subdir}/([0-9]{{1,18}})\z", 1)
    return F.max(batch_id.try_cast("long"))
