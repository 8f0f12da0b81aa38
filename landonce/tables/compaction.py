"""Compact a table's many small commits into a single commit."""

from functools import partial

from pyspark.sql import DataFrame

from landonce.cluster import files
from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.tasks import estimate_input_bytes
from landonce.settings import get_advisory_partition_bytes
from landonce.tables.inspection import get_latest_versions
from landonce.tables.table import LEDGER, RETRACTED, ROWS, Table


def compact(table: Table, destination: str) -> Table:
    """Copy a table to a new folder with fewer, larger files and one ledger entry per identity.

    Rows, reports, the table version and each identity's highest version are preserved, so the copy
    skips the same replays. The source table is not modified. Stop its writers first, then point
    them at the copy. Streaming readers can also switch to the copy and keep their checkpoints, but
    a lagging stream still needs the old folder to catch up.
    """
    commits = table.commits()
    schema, partition_by = table.layout()
    compacted = Table(table.spark, destination, schema, partition_by)
    write = compacted.begin()
    if compacted.commits():
        raise FileExistsError(f"{destination} holds a table already")

    datasets = {name for commit in commits for name in commit.schemas}
    reports = {
        name: table.read_dataset(name, commits=commits).hint("rebalance")
        for name in datasets - {ROWS, LEDGER, RETRACTED}
    }
    rows = table.read(commits) if ROWS in datasets else None
    is_single_scan = RETRACTED not in datasets and not any(
        commit.linked_path for commit in commits
    )
    if rows is not None and (
        partition_by or not is_single_scan or not _is_scan_well_packed(rows)
    ):
        rows = rows.hint("rebalance", *partition_by)
    ledger = get_latest_versions(table.ledger(commits))
    run_concurrently(
        table.spark,
        partial(write.stage, reports),
        partial(write.stage_writes, ledger, rows),
    )
    if commits:
        old_path = files.qualify_path(table.spark, table.path)
        write.commit(replaces={"path": old_path, "last_write_id": commits[-1].write_id})
    return compacted


def _is_scan_well_packed(scan: DataFrame) -> bool:
    """Return whether the scan's partitions are large enough that rebalancing would gain little.

    Each task writes one file. An average of half the advisory partition size is enough, since rows
    are smaller in Parquet than in a shuffle. Does not trigger a Spark job.
    """
    min_average_bytes = get_advisory_partition_bytes(scan.sparkSession) / 2
    return estimate_input_bytes(scan) >= min_average_bytes * scan.rdd.getNumPartitions()
