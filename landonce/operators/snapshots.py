"""Table snapshots, file audits and row lineage, built by joining commit logs to data files.

`data_files` has one row per file in a table's data directory, committed or not: table_name,
file_name, length, and its rows as the array `records`. A file is live if the latest commit that
references it adds it. Within a commit, add takes precedence over remove.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.operators.joins import (
    join_lookup,
    join_salted,
    semi_join_unselective,
    prefilter_with_bounds,
)
from landonce.operators.log_audit import COMMIT_KEYS
from landonce.sources.commit_log import get_commit_files, parse_log_actions

FILE_KEYS = ["table_name", "file_name"]


def get_file_states(log_files: DataFrame) -> DataFrame:
    """Return every data file referenced by a commit, with a `live` flag."""
    file_actions_df = parse_log_actions(
        get_commit_files(log_files), "add", "remove"
    ).selectExpr(
        *COMMIT_KEYS,
        "stack(2, add.path, true, remove.path, false) AS (file_name, added)"
    )
    return (
        file_actions_df.filter("file_name IS NOT NULL")
        .groupBy(*FILE_KEYS)
        .agg(
            F.expr(
                "max(table_version) FILTER (WHERE added) <=> max(table_version) AS live"
            )
        )
    )


def get_current_rows(log_files: DataFrame, data_files: DataFrame) -> DataFrame:
    """Return each table's current snapshot: the records in its live files."""
    live_files_df = semi_join_unselective(
        data_files, get_file_states(log_files).filter("live"), FILE_KEYS
    )
    return live_files_df.select("table_name", F.inline("records"))


def get_appended_rows(log_files: DataFrame, data_files: DataFrame) -> DataFrame:
    """Return the rows appended by each commit, ignoring compactions and removals.

    Only the data files referenced by these commits are shuffled, regardless of the total file count.
    """
    added_files_df = materialize(
        _get_appended_files(parse_log_actions(get_commit_files(log_files), "add"))
    )
    return _get_file_records(
        added_files_df,
        prefilter_with_bounds(data_files, added_files_df.select(*FILE_KEYS)),
    )


def audit_data_files(log_files: DataFrame, data_files: DataFrame) -> DataFrame:
    """Find files never committed ('orphan'), no longer live ('superseded') or live but 'missing'."""
    stored_files_df = data_files.selectExpr(
        *FILE_KEYS,
        "length",
        "bigint(array_size(records)) AS record_count",
        "true AS is_stored"
    )
    finding_expr = """CASE WHEN live IS NULL THEN 'orphan'
                      WHEN live AND is_stored IS NULL THEN 'missing'
                      WHEN NOT live AND is_stored THEN 'superseded' END AS finding"""
    return (
        stored_files_df.join(get_file_states(log_files), FILE_KEYS, "full")
        .selectExpr(*FILE_KEYS, finding_expr, "length", "record_count")
        .filter("finding IS NOT NULL")
    )


def find_commits_with_duplicates(
    log_files: DataFrame, data_files: DataFrame
) -> DataFrame:
    """Find commits that duplicate rows appended by an earlier commit to the same table."""
    actions_df = parse_log_actions(
        get_commit_files(log_files), "txn", "add"
    ).selectExpr(
        *COMMIT_KEYS,
        "txn IS NOT NULL AS has_txn",
        "struct(add.path, add.data_change) AS add"
    )
    actions_df = materialize(actions_df.filter("has_txn OR add.data_change"))
    rows_df = _get_file_records(_get_appended_files(actions_df), data_files)
    row_keys = [name for name in rows_df.columns if name != "table_version"]
    duplicates_df = (
        rows_df.groupBy(*row_keys)
        .agg(
            F.expr("min(table_version) AS first_version"),
            F.expr("max(table_version) AS last"),
        )
        .filter("first_version < last")
    )
    commits_df = (
        join_lookup(rows_df, duplicates_df, row_keys)
        .groupBy(*COMMIT_KEYS)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(first_version < table_version) AS repeated_rows"),
            F.expr("min(first_version) AS earliest_version"),
        )
        .filter("repeated_rows > 0")
    )
    txn_flags_df = actions_df.groupBy(*COMMIT_KEYS).agg(
        F.max("has_txn").alias("has_txn")
    )
    return commits_df.join(txn_flags_df, COMMIT_KEYS, "left")


def verify_copies(tables_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Count the missing and extra rows in each table that is a `copy_of` another.

    `rows_df` is the output of `get_current_rows`. Each copy's rows are looked up in its source,
    which avoids join fan-out when a source has many copies.
    """
    row_counts_df = materialize(
        rows_df.groupBy(*rows_df.columns).agg(F.count("*").alias("copies"))
    )
    pairs_df = tables_df.filter("copy_of IS NOT NULL").select("table_name", "copy_of")
    table_sizes_df = row_counts_df.groupBy("table_name").agg(
        F.count("*").alias("distinct_rows")
    )
    sized_pairs_df = materialize(pairs_df.join(table_sizes_df, "table_name"))
    copy_counts_df = join_salted(
        row_counts_df, sized_pairs_df, ["table_name"], "distinct_rows"
    )
    source_counts_df = row_counts_df.withColumnsRenamed(
        {"table_name": "copy_of", "copies": "source_copies"}
    )
    copy_totals_df = (
        join_lookup(copy_counts_df, source_counts_df, source_counts_df.columns[:-1])
        .groupBy("table_name")
        .agg(
            F.expr("sum(copies) AS copy_rows"),
            F.expr("sum(least(copies, zeroifnull(source_copies))) AS shared_rows"),
        )
    )
    source_totals_df = source_counts_df.groupBy("copy_of").agg(
        F.sum("source_copies").alias("source_rows")
    )
    return (
        join_lookup(
            pairs_df.join(copy_totals_df, "table_name", "left"),
            source_totals_df,
            ["copy_of"],
        )
        .fillna(0)
        .selectExpr(
            "table_name",
            "copy_of",
            "source_rows",
            "copy_rows",
            "source_rows - shared_rows AS missing_rows",
            "copy_rows - shared_rows AS extra_rows",
        )
    )


def _get_appended_files(actions_df: DataFrame) -> DataFrame:
    return (
        actions_df.filter("add.data_change")
        .selectExpr(*COMMIT_KEYS, "add.path AS file_name")
        .distinct()
    )


def _get_file_records(added_files_df: DataFrame, data_files: DataFrame) -> DataFrame:
    return data_files.join(added_files_df, FILE_KEYS).select(
        *COMMIT_KEYS, F.inline("records")
    )
