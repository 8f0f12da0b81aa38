"""Jobs that apply or analyze a history of batch appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster.scratch import new_scratch_path
from landonce.operators import requests as history
from landonce.reporting import log
from landonce.sources.inputs import read_input
from landonce.tables import native
from landonce.tables.faults import CrashInjector, InjectedCrashError
from landonce.tables.inspection import identity_history
from landonce.tables.table import Table
from landonce.tables.table_group import TableGroup
from landonce.tables.writer import IdempotentWriter


def versioned_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests, skipping replayed and stale versions, and return the tables' rows."""
    tables = _create_table_group(spark)
    tables.apply(*_read_requests_and_rows(spark, data_dir))
    return tables.read()


def append_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome with the resulting table version and row count."""
    tables = _create_table_group(spark)
    tables.apply(*_read_requests_and_rows(spark, data_dir))
    return tables.history().select(
        "request_id",
        "table_name",
        "txn_version",
        "outcome",
        "table_version",
        "table_rows",
    )


def schema_checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome, rejecting those that declare an incompatible schema."""
    outcomes_df = _create_table_group(spark).apply(
        *_read_requests_and_rows(spark, data_dir), check_schema=True
    )
    return outcomes_df.select("request_id", "table_name", "outcome", "rows_appended")


def append_resume_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume tables from their existing commit logs and return each request's outcome.

    Requests already recorded in the logs are marked 'in_log'.
    """
    tables = _create_table_group(spark)
    tables.adopt(read_input(spark, data_dir, "log_files"))
    outcomes_df = tables.apply(*_read_requests_and_rows(spark, data_dir))
    return tables.history(outcomes_df).selectExpr(
        "request_id",
        "table_name",
        "if(recorded_version >= txn_version, 'in_log', outcome) AS outcome",
        "if(outcome = 'appended', table_version, NULL) AS table_version",
        "rows_appended",
    )


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's state after compaction and whether it still skips every replay."""
    requests_df, rows_df = _read_requests_and_rows(spark, data_dir)
    tables = _create_table_group(spark)
    tables.apply(requests_df, rows_df)
    compacted_tables = tables.compact(new_scratch_path(spark, "compacted-tables"))
    idempotent_requests_df = requests_df.filter(
        "app_id IS NOT NULL AND txn_version IS NOT NULL"
    )
    replay_counts_df = (
        compacted_tables.apply(idempotent_requests_df, rows_df)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(outcome = 'skipped') AS replays_skipped"),
            F.expr("count_if(outcome = 'appended') AS replays_appended"),
        )
    )
    states_df = compacted_tables.table_states().withColumnsRenamed(
        {"write_count": "writes_merged", "identity_entries": "identities_kept"}
    )
    return states_df.join(replay_counts_df, "table_name", "left").fillna(0)


def append_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visible table state after a pre-commit crash, a post-commit crash and a clean run."""
    path = new_scratch_path(spark, "crash-recovery")
    orders_df = read_input(spark, data_dir, "stored_orders")

    def attempt_append(attempt_no: int, writer_table: Table) -> DataFrame:
        reader_table = Table(spark, path, orders_df.schema)
        version_before = reader_table.version()
        try:
            outcome = writer_table.append(orders_df, "initial-load", 0).outcome
        except InjectedCrashError:
            outcome = (
                "appended" if reader_table.version() > version_before else "uncommitted"
            )
        return reader_table.read().agg(
            F.lit(attempt_no).alias("attempt_no"),
            F.lit(outcome).alias("outcome"),
            F.lit(reader_table.version()).cast("long").alias("table_version"),
            F.expr("count(*) AS visible_rows"),
            F.expr("count(DISTINCT source) AS visible_sources"),
        )

    return (
        attempt_append(1, CrashInjector(after_commit=False).open_table(spark, path))
        .union(
            attempt_append(2, CrashInjector(after_commit=True).open_table(spark, path))
        )
        .union(attempt_append(3, Table(spark, path)))
    )


def source_task_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with one task per source file, replay the load and return the write identities.

    The load uses one write and one commit regardless of file count. The replay is a no-op.
    """
    table = Table(spark, new_scratch_path(spark, "by-source"))
    orders_df = read_input(spark, data_dir, "stored_orders")
    task_expr = F.expr("coalesce('file/' || source, 'manual')")
    for _ in ("load", "replay"):
        IdempotentWriter("reload").append_tasks(
            orders_df, table, batch_id=0, task=task_expr
        )
    return identity_history(table)


def native_format_append(
    spark: SparkSession,
    data_dir: str,
    table_format: str = native.DEFAULT_FORMAT,
    root: str | None = None,
) -> DataFrame:
    """Return each request's outcome and the `table_format` that stores its write identity.

    Tables are written in the given transactional format, under `root` or a new directory. Writes
    fall back to this library's own tables only if the format is unavailable on the cluster.
    """
    requests_df, rows_df = _read_requests_and_rows(spark, data_dir)
    if native.is_format_available(spark, table_format):
        root = root or new_scratch_path(spark, "native-tables")
        outcomes_df = native.apply_native_requests(
            requests_df, rows_df, root, table_format
        )
        return outcomes_df.withColumn("table_format", F.lit(table_format))
    log.warning(
        "there is no %s format here; identities go to a Parquet ledger", table_format
    )
    outcomes_df = _create_table_group(spark).apply(requests_df, rows_df)
    return outcomes_df.selectExpr(
        "request_id",
        "table_name",
        "txn_app_id",
        "txn_version",
        "outcome",
        "rows_appended AS rows_written",
        "'parquet' AS table_format",
    )


def write_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which requests would be appended and which are replays or stale, without writing."""
    return _read_resolved_requests(spark, data_dir).select(
        "request_id", "table_name", "txn_app_id", "high_mark", "outcome"
    )


def skipped_write_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows lost because the table had already reached their transaction version."""
    return history.find_lost_rows(
        _read_resolved_requests(spark, data_dir),
        read_input(spark, data_dir, "write_rows"),
    )


def unstable_identity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries that appended duplicates because their write identity was missing or changed."""
    rows_df = read_input(spark, data_dir, "write_rows")
    return history.find_unstable_identities(
        _read_resolved_requests(spark, data_dir), rows_df
    )


def identity_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app/task pairs whose concatenated names collide, and the writes skipped as a result."""
    return history.find_identity_collisions(
        read_input(spark, data_dir, "write_requests")
    )


def version_reset_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request ranges in which a writer's version regressed and its writes were dropped."""
    rows_df = read_input(spark, data_dir, "write_rows")
    return history.find_version_resets(
        _read_resolved_requests(spark, data_dir), rows_df
    )


def _read_requests_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "write_requests"), read_input(
        spark, data_dir, "write_rows"
    )


def _read_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.resolve_requests(read_input(spark, data_dir, "write_requests"))


def _create_table_group(spark: SparkSession) -> TableGroup:
    return TableGroup(spark, new_scratch_path(spark, "tables"))
