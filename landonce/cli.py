"""Command-line interface. See `python -m landonce --help`.

Each command runs once and exits, so a scheduler can invoke it repeatedly. A failed stream exits
with status 1, and the next invocation replays its last micro-batch.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landonce.operators import log_audit
from landonce.operators.duplicates import duplicate_rows
from landonce.plans import appends, ingest, landing, logs, orders, runs, streams
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.commit_log import read_log_folders
from landonce.sources.landing_folder import LandingFolder
from landonce.streaming import ingest_reports as reports
from landonce.streaming.archive_ingest import (
    DEFAULT_APP_ID,
    IngestPolicy,
    OnBadMember,
    ingest_archives,
    ingest_table,
)
from landonce.streaming.copies import copy_table
from landonce.streaming.folder_ingest import ingest_folder
from landonce.streaming.runner import RunResult
from landonce.tables import inspection
from landonce.tables.compaction import compact
from landonce.tables.late_arrivals import LATE
from landonce.tables.native import NativeTable
from landonce.tables.open_table import PARQUET, OpenTable
from landonce.tables.table import NoSuchDatasetError, Table

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (ingest, landing, appends, streams, logs, orders, runs)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_FORMAT_HELP = (
    "write for other engines to read: parquet, or a transactional format such as delta"
)

_TABLE_REPORTS: dict[str, Callable[[Table], DataFrame]] = {
    "rows": Table.read,
    "duplicates": lambda table: duplicate_rows(table.read()),
    "commits": inspection.commit_history,
    "identities": inspection.identity_history,
    "latest-versions": lambda table: inspection.get_latest_versions(table.ledger()),
    "deliveries": lambda table: reports.read_report(table, reports.DELIVERIES),
    "outcomes": lambda table: reports.read_report(table, reports.OUTCOMES),
    "quarantine": lambda table: reports.read_report(table, reports.QUARANTINE),
    "late": lambda table: table.read_dataset(LATE),
    "withdrawn": reports.withdrawn_archives,
}

_LOG_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "identities": log_audit.identity_history,
    "latest-versions": log_audit.latest_identity_versions,
    "table-versions": log_audit.table_versions,
    "timeline": log_audit.timeline,
    "integrity": log_audit.integrity,
    "violations": log_audit.version_violations,
    "unprotected": log_audit.unprotected_commits,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("landonce").getOrCreate()
    try:
        return options.run(spark, options)
    except (
        AnalysisException,
        FileExistsError,
        NoSuchDatasetError,
        ValueError,
    ) as error:
        parser.exit(1, f"landonce: {error}\n")


def _ingest_folder(spark: SparkSession, options: argparse.Namespace) -> int:
    folder = LandingFolder(options.landing, options.max_bytes_per_batch)
    settings = _build_ingest_settings(spark, options, reopen_completed=True)
    return _report_run(ingest_folder(spark, folder, **settings))


def _ingest_deliveries(spark: SparkSession, options: argparse.Namespace) -> int:
    result = ingest_archives(
        spark,
        options.deliveries,
        max_deliveries_per_commit=options.max_deliveries_per_commit,
        **_build_ingest_settings(spark, options, options.reopen_completed),
    )
    return _report_run(result)


def _append(spark: SparkSession, options: argparse.Namespace) -> int:
    input_df = spark.read.parquet(options.input)
    result = Table(spark, options.table).append(
        input_df, options.app_id, options.version
    )
    print(
        f"{result.outcome}: {result.row_count} rows, table version {result.table_version}"
    )
    return 0


def _copy(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.format is None:
        target = Table(spark, options.target)
    elif options.format == PARQUET:
        target = OpenTable(spark, options.target)
    else:
        target = NativeTable(spark, options.target, options.format)
    return _report_run(
        copy_table(Table(spark, options.source), target, options.checkpoint)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    compacted = compact(Table(spark, options.table), options.destination)
    print(f"compacted: table version {compacted.version()}")
    return 0


def _show_table(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(
        _TABLE_REPORTS[options.view](Table(spark, options.table)), options
    )


def _show_logs(spark: SparkSession, options: argparse.Namespace) -> int:
    log_files_df = read_log_folders(spark, options.lake, options.tables)
    return _output_result(_LOG_REPORTS[options.view](log_files_df), options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(JOBS[options.name](spark, options.data_dir), options)


def _build_ingest_settings(
    spark: SparkSession, options: argparse.Namespace, reopen_completed: bool
) -> dict:
    on_bad_member = OnBadMember(options.on_bad_member)
    record_schema = (
        StructType.fromDDL(options.schema) if options.schema else ORDER_SCHEMA
    )
    return {
        "table": ingest_table(spark, options.table, record_schema, options.format),
        "checkpoint": options.checkpoint,
        "policy": IngestPolicy(on_bad_member, reopen_completed, options.use_identities),
        "app_id": options.app_id,
        "record_schema": record_schema,
        "member_glob": options.members,
    }


def _report_run(result: RunResult) -> int:
    print(
        f"{result.status}: query {result.query_id}, micro-batches {list(result.batch_ids)}"
    )
    if result.error is None:
        return 0
    print(result.reason)
    return 1


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.order_by:
        df = df.orderBy(*options.order_by)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landonce",
        description="Exactly-once table writes from at-least-once deliveries.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    summary = "load the new zip files of a landing folder"
    ingest_cmd = add_command(
        "ingest", _ingest_folder, summary, "landing", "table", "checkpoint"
    )
    _add_ingest_options(ingest_cmd)
    ingest_cmd.add_argument("--max-bytes-per-batch", type=int)

    summary = "load the new zip files of a Parquet table of deliveries"
    deliveries_cmd = add_command(
        "ingest-deliveries",
        _ingest_deliveries,
        summary,
        "deliveries",
        "table",
        "checkpoint",
    )
    _add_ingest_options(deliveries_cmd)
    deliveries_cmd.add_argument("--max-deliveries-per-commit", type=int)
    deliveries_cmd.add_argument(
        "--reopen-completed",
        action="store_true",
        help="also try deliveries to completed paths",
    )

    append_cmd = add_command(
        "append", _append, "append Parquet data, once per version", "input", "table"
    )
    append_cmd.add_argument(
        "--app-id", help="the write's identity; without one it always lands"
    )
    append_cmd.add_argument("--version", type=int)

    summary = "bring a copy of a table up to date"
    copy_cmd = add_command("copy", _copy, summary, "source", "target", "checkpoint")
    copy_cmd.add_argument("--format", help=_FORMAT_HELP)

    add_command(
        "compact", _compact, "rewrite a table as one commit", "table", "destination"
    )

    show_cmd = add_command(
        "show", _show_table, "print a table or one of its reports", "table"
    )
    show_cmd.add_argument("view", nargs="?", choices=_TABLE_REPORTS, default="rows")
    _add_output_options(show_cmd)

    log_cmd = add_command(
        "log", _show_logs, "audit the commit logs of the tables in a folder", "lake"
    )
    log_cmd.add_argument("view", nargs="?", choices=_LOG_REPORTS, default="identities")
    log_cmd.add_argument(
        "--tables", default="*", help="a glob pattern for the tables' folder names"
    )
    _add_output_options(log_cmd)

    job_cmd = add_command(
        "job", _run_job, "run a ready-made job on a folder of input tables"
    )
    job_cmd.add_argument("name", choices=JOBS, metavar="name", help=", ".join(JOBS))
    job_cmd.add_argument("data_dir")
    _add_output_options(job_cmd)
    return parser


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--on-bad-member", choices=list(map(str, OnBadMember)), default="stop"
    )
    parser.add_argument(
        "--without-identities",
        dest="use_identities",
        action="store_false",
        help="append at least once: a retried archive repeats its earlier files",
    )
    parser.add_argument("--app-id", default=DEFAULT_APP_ID)
    parser.add_argument("--format", help=_FORMAT_HELP)
    parser.add_argument(
        "--schema", help="the records' fields as DDL; orders by default"
    )
    parser.add_argument(
        "--members", default="*", help="a glob pattern for the files to load"
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--order-by", nargs="+", metavar="COLUMN")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
