"""Readers for the audit reports that an archive ingest commits together with its rows.

deliveries  one row per delivery: status, first invalid member, reason and counts
outcomes    one row per attempted write: 'appended' or 'skipped'
quarantine  one row per invalid member or unreadable archive, except under the STOP policy
absent      one row per landing folder file that was empty or missing when its batch was read
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landonce.functions.paths import source_name
from landonce.operators.joins import hint_shuffle_join, join_lookup
from landonce.sources.archives import DELIVERY_KEYS, MEMBER_KEYS
from landonce.tables.table import LEDGER, Table
from landonce.tables.writer import OUTCOMES

DELIVERIES = "deliveries"
QUARANTINE = "quarantine"
ABSENT = "absent"

_SCHEMAS = {
    DELIVERIES: """
        delivery_id BIGINT, path STRING, app_id STRING, batch_id BIGINT, status STRING,
        first_bad_member STRING, reason STRING, good_members BIGINT, bad_members BIGINT,
        record_count BIGINT""",
    OUTCOMES: """
        delivery_id BIGINT, path STRING, member_name STRING, row_count BIGINT, txn_app_id STRING,
        txn_version BIGINT, outcome STRING""",
    QUARANTINE: "delivery_id BIGINT, path STRING, member_name STRING, reason STRING, detail STRING",
    ABSENT: "delivery_id BIGINT, path STRING, awaited BOOLEAN, withdrawn_delivery_id BIGINT",
    LEDGER: """
        txn_app_id STRING, path STRING, member_name STRING, txn_version BIGINT, row_count BIGINT""",
}


def read_report(table: Table, report_name: str) -> DataFrame:
    """Reads a report by name. Returns an empty DataFrame if it has not been written yet."""
    return table.read_dataset(report_name, _SCHEMAS[report_name])


def get_report_columns(report_name: str) -> list[str]:
    """Returns the column names in a report's schema."""
    return StructType.fromDDL(_SCHEMAS[report_name]).names


def write_outcomes(table: Table) -> DataFrame:
    """Returns every attempted member write and its outcome."""
    return read_report(table, OUTCOMES).select(
        "delivery_id",
        "member_name",
        source_name().alias("source"),
        F.col("row_count").alias("record_count"),
        "outcome",
    )


def read_recorded_identities(table: Table) -> DataFrame:
    """Returns each member's recorded write identity and the micro-batch that wrote it."""
    return read_report(table, LEDGER).selectExpr(
        *MEMBER_KEYS, "txn_app_id", "row_count AS record_count", "txn_version"
    )


def member_dispositions(table: Table) -> DataFrame:
    """Returns each member's outcome under a quarantine policy: appended, skipped or quarantined."""
    outcomes = read_report(table, OUTCOMES).selectExpr(
        "delivery_id",
        "member_name",
        "outcome",
        "CAST(NULL AS STRING) AS reason",
        "if(outcome = 'appended', row_count, 0) AS rows_appended",
    )
    quarantined = read_report(table, QUARANTINE).selectExpr(
        "delivery_id",
        "member_name",
        "'quarantined' AS outcome",
        "reason",
        "0L AS rows_appended",
    )
    return outcomes.unionByName(quarantined)


def read_folder_attempts(table: Table) -> DataFrame:
    """Returns per-archive write counts and the overall status of each folder ingest attempt."""
    deliveries = read_report(table, DELIVERIES)
    attempts = deliveries.groupBy("delivery_id").agg(
        F.expr("if(max(status = 'failed'), 'failed', 'completed') AS run_status")
    )
    write_counts = (
        read_report(table, OUTCOMES)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.expr("count_if(outcome = 'appended') AS members_appended"),
            F.expr("count_if(outcome = 'skipped') AS members_skipped"),
            F.expr(
                "sum(row_count) FILTER (WHERE outcome = 'appended') AS rows_appended"
            ),
        )
    )
    archives = deliveries.join(hint_shuffle_join(write_counts), DELIVERY_KEYS, "left")
    return join_lookup(archives, attempts, ["delivery_id"]).selectExpr(
        "CAST(delivery_id AS INT) AS run_no",
        "path",
        "batch_id",
        "run_status",
        "zeroifnull(members_appended) AS members_appended",
        "zeroifnull(members_skipped) AS members_skipped",
        "zeroifnull(rows_appended) AS rows_appended",
    )


def withdrawn_archives(table: Table) -> DataFrame:
    """Returns ingested and lost counts for failed archives that were removed without a repair.

    For an unreadable archive, the ingested counts are zero and the other counts are unknown.
    """
    withdrawn = hint_shuffle_join(
        read_report(table, ABSENT).selectExpr(
            "withdrawn_delivery_id AS delivery_id", "path"
        )
    )
    write_counts = (
        read_report(table, OUTCOMES)
        .join(withdrawn, DELIVERY_KEYS, "left_semi")
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.expr("count(*) AS members_landed"),
            F.expr("sum(row_count) AS rows_landed"),
        )
    )
    return (
        read_report(table, DELIVERIES)
        .join(withdrawn, DELIVERY_KEYS, "left_semi")
        .join(hint_shuffle_join(write_counts), DELIVERY_KEYS, "left")
        .fillna(0, ["members_landed", "rows_landed"])
        .selectExpr(
            "path",
            "members_landed",
            "rows_landed",
            "bad_members",
            "good_members - members_landed AS members_lost",
            "record_count - rows_landed AS rows_lost",
        )
    )
