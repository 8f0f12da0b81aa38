"""One-off batch loads of archives into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landonce.cluster.scratch import materialize, materialized
from landonce.functions.paths import folder_name, source_name
from landonce.operators.joins import join_lookup, join_salted
from landonce.reporting import log_findings
from landonce.schemas import ORDER_SCHEMA, with_source
from landonce.sources.archives import (
    IS_VALID_MEMBER,
    HAS_RECORDS,
    MEMBER_KEYS,
    find_bad_files,
    explode_member_records,
)
from landonce.tables.table import PendingWrite, Table, WriteResult
from landonce.tables.writer import IdempotentWriter

FAILED_BATCHES = "failed_batches"
SKIPPED = "passed_over"


def folder_batch_table(
    spark: SparkSession, path: str, record_schema: StructType = ORDER_SCHEMA
) -> Table:
    """Return the target table for `load_in_strict_order`, which has an extra `folder` column."""
    fields = [StructField("folder", StringType()), *with_source(record_schema)]
    return Table(spark, path, StructType(fields))


def load_in_strict_order(entries: DataFrame, table: Table, app_id: str) -> WriteResult:
    """Load each folder's archives as one batch that stops permanently at its first bad file.

    Files are ordered by path, then member name; `entries` must hold one delivery per path. Members
    before the bad file are written exactly once. Stopped batches go to the `failed_batches` report.
    """
    write = table.begin()
    entries = entries.withColumn("folder", folder_name())
    first_failures = (
        entries.filter("problem IS NOT NULL")
        .groupBy("folder")
        .agg(
            F.expr(
                "min(struct(path, member_no, member_name, problem AS reason)) AS stop"
            )
        )
    )
    failed_batches = materialize(first_failures.select("folder", "stop.*"))
    _report_new_findings(write, FAILED_BATCHES, failed_batches, "batches failed")
    stop_positions = failed_batches.selectExpr(
        "folder", "struct(path, member_no) AS stop"
    )
    candidates = (
        join_lookup(entries.filter(IS_VALID_MEMBER), stop_positions, ["folder"])
        .filter("stop IS NULL OR struct(path, member_no) < stop")
        .selectExpr("delivery_id", *MEMBER_KEYS, "record_count AS row_count")
    )

    def get_member_rows(accepted: DataFrame) -> DataFrame:
        return explode_member_records(
            entries.join(accepted, MEMBER_KEYS, "left_semi"), "folder"
        )

    writer = IdempotentWriter(app_id, once=True)
    if not table.commits() or writer.any_lands(
        candidates, table, batch_id=0, task=MEMBER_KEYS
    ):
        writer.stage_tasks(
            candidates, get_member_rows, write, batch_id=0, task=MEMBER_KEYS
        )
    return write.commit()


def backfill_missing_sources(entries: DataFrame, table: Table) -> WriteResult:
    """Append valid members whose source is missing from the table. Reruns are idempotent.

    Intended for tables loaded without transaction identities, where only `source` records which
    files were ingested. Invalid members and unreadable archives go to the `passed_over` report.
    """
    write = table.begin()
    members = entries.filter(HAS_RECORDS).withColumn("source", source_name())
    row_counts = members.groupBy("source").agg(
        F.sum("record_count").alias("source_rows")
    )
    existing_sources = table.read().select("source").distinct()
    with materialized(
        row_counts.join(existing_sources, "source", "left_anti")
    ) as missing:
        if not missing.isEmpty():
            new_members = join_salted(
                members, missing, ["source"], "source_rows", "left_semi"
            )
            write.stage_rows(explode_member_records(new_members))
    _report_new_findings(
        write, SKIPPED, find_bad_files(entries), "files were passed over"
    )
    # Backfills share an identity, so the slower of two concurrent runs is rejected.
    return write.commit("backfill", len(table.commits()))


def _report_new_findings(
    write: PendingWrite, report: str, findings: DataFrame, label: str
) -> None:
    """Stage and log findings not already in the report, so reruns leave it unchanged."""
    if write.table.holds(report):
        existing_findings = write.table.read_dataset(report)
        findings = join_lookup(
            findings, existing_findings, findings.columns, "left_anti"
        )
        if findings.isEmpty():
            return
    write.stage({report: findings})
    log_findings(write.staged(report), label, write.folder(report))
