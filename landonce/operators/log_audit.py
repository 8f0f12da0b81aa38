"""Audit reports on commit logs: versions, identities and faults that allow duplicate writes.

`log_files` has one row per file in a table's log folder; see `landonce.sources.commit_log` for how
they are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.tasks import spread
from landonce.operators.running import with_preceding_aggregates, with_row_number
from landonce.sources.commit_log import (
    malformed_line_count,
    get_commit_files,
    commit_version,
    parse_log_actions,
)

COMMIT_KEYS = ["table_name", "table_version"]
_HAS_IDENTITY = "txn.app_id IS NOT NULL AND txn.version IS NOT NULL"


def table_versions(log_files: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each table's latest version, or -1 if it has no commits. File content is not read.

    Tables that appear only in `catalog` are also included.
    """
    versions = log_files.select("table_name", commit_version().alias("table_version"))
    if catalog is not None:
        versions = versions.unionByName(
            catalog.select("table_name"), allowMissingColumns=True
        )
    return versions.groupBy("table_name").agg(
        F.expr("coalesce(max(table_version), -1) AS latest_version"),
        F.expr("count(table_version) AS commit_count"),
    )


def identity_history(log_files: DataFrame) -> DataFrame:
    """Return the txn actions from all JSON log files, numbered per table in file and line order."""
    json_files = log_files.filter("endswith(file_name, '.json')")
    actions = (
        parse_log_actions(
            json_files.select("table_name", "file_name", "content"), "txn"
        )
        .filter("txn IS NOT NULL")
        .selectExpr(
            "table_name",
            "file_name",
            "line_no",
            "txn.app_id AS txn_app_id",
            "txn.version AS txn_version",
            "txn.last_updated_ms",
        )
    )
    numbered = with_row_number(
        actions, ["table_name"], ["file_name", "line_no"], "action_no", costly=True
    )
    return numbered.select(*actions.columns[:3], "action_no", *actions.columns[3:])


def get_committed_identities(log_files: DataFrame) -> DataFrame:
    """Return the committed txn actions that have both an identity and a version."""
    return (
        parse_log_actions(get_commit_files(log_files), "txn")
        .filter(_HAS_IDENTITY)
        .selectExpr(
            *COMMIT_KEYS,
            "line_no",
            "txn.app_id AS txn_app_id",
            "txn.version AS txn_version",
        )
    )


def latest_identity_versions(log_files: DataFrame) -> DataFrame:
    """Return the highest txn version per table and identity, and the commit that set it.

    A new write must exceed this version.
    """
    return (
        get_committed_identities(log_files)
        .groupBy("table_name", "txn_app_id")
        .agg(
            F.expr("max(txn_version) AS txn_version"),
            F.expr(
                "max_by(table_version, struct(txn_version, -table_version)) AS table_version"
            ),
            F.expr("count(*) AS action_count"),
        )
    )


def version_violations(log_files: DataFrame) -> DataFrame:
    """Return the txn actions committed at or below their identity's high-water mark."""
    actions = with_preceding_aggregates(
        get_committed_identities(log_files),
        ["table_name", "txn_app_id"],
        ["table_version", "line_no"],
        costly=True,
        high_mark=("max", F.col("txn_version")),
    )
    return actions.filter("txn_version <= high_mark").selectExpr(
        "*", "if(txn_version = high_mark, 'repeated', 'lowered') AS kind"
    )


def timeline(log_files: DataFrame) -> DataFrame:
    """Summarize each commit, with a running total of appended rows. Compactions append no rows."""
    commits = (
        parse_log_actions(get_commit_files(log_files), "txn", "add", "remove")
        .selectExpr("*", "if(add.data_change, add.record_count, NULL) AS new_rows")
        .groupBy(*COMMIT_KEYS)
        .agg(
            F.expr("count(txn) AS txn_count"),
            F.expr("count(add) AS files_added"),
            F.expr("count(remove) AS files_removed"),
            F.expr("zeroifnull(sum(new_rows)) AS rows_appended"),
            F.expr("count_if(add.data_change) - count(new_rows) AS uncounted_files"),
        )
    )
    running_totals = with_preceding_aggregates(
        commits,
        ["table_name"],
        ["table_version"],
        costly=True,
        earlier_rows=("sum", F.col("rows_appended")),
    )
    return running_totals.selectExpr(
        *commits.columns, "zeroifnull(earlier_rows) + rows_appended AS total_appended"
    )


def unprotected_commits(log_files: DataFrame) -> DataFrame:
    """Count the commits per table that appended rows without a transaction identity."""
    commits = (
        parse_log_actions(get_commit_files(log_files), "txn", "add")
        .groupBy(*COMMIT_KEYS)
        .agg(
            F.expr("max(add.data_change) AS appends"),
            F.expr(f"NOT max({_HAS_IDENTITY}) AS unprotected"),
        )
    )
    last_unprotected_expr = "max(table_version) FILTER (WHERE unprotected)"
    return (
        commits.filter("appends")
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS appending_commits"),
            F.expr("count_if(unprotected) AS unprotected_commits"),
            F.expr("count_if(unprotected) / count(*) AS unprotected_share"),
            F.expr(f"{last_unprotected_expr} AS last_unprotected_version"),
            F.expr(
                f"{last_unprotected_expr} <=> max(table_version) AS still_unprotected"
            ),
        )
    )


def integrity(log_files: DataFrame) -> DataFrame:
    """Report missing log versions and malformed commit lines for each table."""
    versioned = log_files.withColumn("table_version", commit_version())
    malformed_count = F.when(
        F.isnotnull("table_version"), malformed_line_count()
    ).otherwise(0)
    totals = (
        spread(versioned)
        .groupBy("table_name")
        .agg(
            F.expr("count(table_version) AS commit_count"),
            F.expr("count(*) - count(table_version) AS side_files"),
            F.expr(
                "zeroifnull(max(table_version) - count(table_version) + 1) AS missing_versions"
            ),
            F.sum(malformed_count).alias("broken_lines"),
        )
    )
    # Commit v emits a candidate gap after v and fills the one after v - 1. A candidate after -1
    # covers version 0. The lowest unfilled candidate locates the first missing version.
    gap_candidates = versioned.filter("table_version IS NOT NULL").selectExpr(
        "table_name",
        "stack(3, table_version, false, table_version - 1, true, -1L, false) AS (after, filled)",
    )
    first_gaps = (
        gap_candidates.groupBy("table_name", "after")
        .agg(F.expr("max(filled) AS filled"))
        .filter("NOT filled")
        .groupBy("table_name")
        .agg(F.expr("min(after) AS gap_after"))
    )
    return totals.join(first_gaps, "table_name", "left").selectExpr(
        "table_name",
        "commit_count",
        "side_files",
        "missing_versions",
        "if(missing_versions > 0, gap_after + 1, NULL) AS first_missing",
        "broken_lines",
        "missing_versions = 0 AND broken_lines = 0 AS intact",
    )
