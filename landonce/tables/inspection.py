"""Inspect a table's write history from its commit markers and ledger, without scanning its data."""

from dataclasses import asdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.tables.table import WRITE_ID, Table

# All other columns of a ledger entry make up its identity.
_MEASURES = ("txn_version", "write_count", "row_count", WRITE_ID)

_HISTORY_SCHEMA = pa.schema(
    {
        "commit_no": pa.int64(),
        "committed_at": pa.timestamp("ms", "UTC"),
        "write_id": pa.string(),
        "txn_app_id": pa.string(),
        "txn_version": pa.int64(),
        "write_count": pa.int64(),
        "row_count": pa.int64(),
        "table_version": pa.int64(),
        "total_appended": pa.int64(),
    }
)


def commit_history(table: Table) -> DataFrame:
    """Return one row per commit, oldest first, with table version and cumulative rows appended."""
    commits = table.commits()
    cumulative_writes = accumulate(commit.write_count for commit in commits)
    cumulative_rows = accumulate(commit.row_count for commit in commits)
    history = [
        {
            **asdict(commit),
            "committed_at": commit.committed_at_ms,
            "table_version": total_writes - 1,
            "total_appended": total_rows,
        }
        for commit, total_writes, total_rows in zip(
            commits, cumulative_writes, cumulative_rows
        )
    ]
    return table.spark.createDataFrame(pa.Table.from_pylist(history, _HISTORY_SCHEMA))


def identity_history(table: Table) -> DataFrame:
    """Return every recorded transaction identity and version with its commit number."""
    entries = table.ledger().filter("txn_app_id IS NOT NULL")
    commits = commit_history(table).select(
        F.col("write_id").alias(WRITE_ID), "commit_no"
    )
    return entries.join(commits, WRITE_ID).select(
        "commit_no", "txn_app_id", "txn_version", "row_count"
    )


def get_latest_versions(ledger: DataFrame) -> DataFrame:
    """Return the highest version and total write and row counts for each identity in a ledger.

    A new write must exceed that version. Writes with no identity are grouped under a null
    `txn_app_id`.
    """
    return ledger.groupBy(
        *(name for name in ledger.columns if name not in _MEASURES)
    ).agg(
        F.max("txn_version").alias("txn_version"),
        F.sum("write_count").alias("write_count"),
        F.sum("row_count").alias("row_count"),
    )


def list_uncommitted_folders(table: Table) -> list[str]:
    """List folders from crashed or in-progress writes that no commit marker references.

    They are invisible to readers and can be deleted when the table has no active writers.
    """
    write_folders = [
        f"{table.path}/{dataset}/{name}"
        for dataset in files.list_names(table.spark, table.path)
        for name in files.list_names(table.spark, f"{table.path}/{dataset}")
        if name.startswith(f"{WRITE_ID}=")
    ]
    committed = {
        table.folder(name, c.write_id) for c in table.commits() for name in c.schemas
    }
    return [folder for folder in write_folders if folder not in committed]
