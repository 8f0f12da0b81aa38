"""Streams into a table without requiring the caller to supply write identities.

Each micro-batch is appended with the query id as its identity and the batch id as its version. Both
come from the checkpoint, so replays are skipped. A new checkpoint starts a new query and copies
everything again.
"""

from collections.abc import Callable
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.scratch import materialized
from landonce.operators.joins import join_lookup, prefilter
from landonce.operators.snapshots import get_appended_rows
from landonce.streaming.runner import RunResult, get_query_id, run_available
from landonce.tables.markers import Commit
from landonce.tables.native import NativeTable
from landonce.tables.table import RETRACTED, ROWS, Table


def copy_stream(
    stream: DataFrame,
    target: Table | NativeTable,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> RunResult:
    """Appends a stream's new rows to `target` exactly once, then stops."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        target.append(
            transform(batch), get_query_id(target.spark, checkpoint), batch_id
        )

    return run_available(stream, append_batch, checkpoint)


def follow_table(
    source: Table,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    max_commits_per_batch: int = 10_000,
) -> RunResult:
    """Calls `process_batch(rows, batch_id)` with the rows of a table's new commits, then stops.

    The stream reads commit markers, so it sees only complete commits and ignores orphaned files
    from crashed writes.

    After a compaction, pass the compacted table with the same checkpoint. No rows are duplicated:
    the stream records its last processed commit and reads any missed commits from the old folder.
    It fails if that folder is needed but missing, or if `source` is an unrelated table.
    """
    spark = source.spark

    def process_markers(markers: DataFrame, batch_id: int) -> None:
        new_markers = sorted(markers.collect())
        if not new_markers:
            raise ValueError(f"the commits of micro-batch {batch_id} are gone")
        previous_write_id = files.read_text(
            spark, f"{checkpoint}/followed/{batch_id - 1}"
        )
        if previous_write_id is None and batch_id > 0:
            previous_write_id = _find_previous_write_id(
                source, new_markers[0].commit_no
            )
        pending = _commits_between(source, previous_write_id, new_markers[-1].write_id)
        latest_write_id = pending[-1][1].write_id if pending else previous_write_id
        files.create_file_if_absent(
            spark, f"{checkpoint}/followed/{batch_id}", latest_write_id
        )
        if any(RETRACTED in commit.schemas for _, commit in pending):
            raise ValueError(
                f"{source.path} replaces rows, which a stream of appends cannot show"
            )
        by_table = groupby(
            (pair for pair in pending if ROWS in pair[1].schemas), itemgetter(0)
        )
        if dfs := [
            table.read([commit for _, commit in group]) for table, group in by_table
        ]:
            process_batch(reduce(DataFrame.unionByName, dfs), batch_id)

    markers = (
        spark.readStream.schema("commit_no BIGINT, write_id STRING")
        .options(maxFilesPerTrigger=max_commits_per_batch, mode="FAILFAST")
        .json(f"{files.escape_glob(source.markers.folder)}/[0-9]*.json")
    )
    return run_available(markers, process_markers, checkpoint)


def copy_table(
    source: Table, target: Table | NativeTable, checkpoint: str
) -> RunResult:
    """Incrementally copies `source` to `target` exactly once, then stops."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        target.append(batch, get_query_id(target.spark, checkpoint), batch_id)

    return follow_table(source, append_batch, checkpoint)


def copy_progress(target: Table, run: RunResult) -> DataFrame:
    """Returns a summary row: rows copied by `run`, current total rows and the recorded identity."""
    commits = target.commits()
    run_commits = [
        c
        for c in commits
        if c.txn_app_id == run.query_id and c.txn_version in run.batch_ids
    ]
    ledger_entries = target.ledger(commits).filter(F.col("txn_app_id") == run.query_id)
    return (
        ledger_entries.select("txn_version")
        .unionByName(
            target.read(run_commits).selectExpr("1 AS copied"), allowMissingColumns=True
        )
        .unionByName(
            target.read(commits).selectExpr("1 AS stored"), allowMissingColumns=True
        )
        .agg(
            F.expr("count(copied) AS rows_copied"),
            F.expr("count(stored) AS copy_rows"),
            F.expr("coalesce(max(txn_version), -1) AS txn_version"),
            F.lit(run.query_id).alias("txn_app_id"),
        )
    )


def copy_distinct(stream: DataFrame, target: Table, checkpoint: str) -> RunResult:
    """Like `copy_stream`, but deduplicates rows within each batch and against `target`.

    The target table serves as the deduplication state. A state store would have to keep a second
    copy of every row indefinitely, and would be lost with the checkpoint.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        identity = get_query_id(target.spark, checkpoint), batch_id
        if not target.holds(ROWS):
            target.append(batch.distinct(), *identity)
        elif not target.has_reached(*identity):
            with materialized(batch.distinct()) as incoming:
                # The target is the larger side. For a small batch it is scanned but not shuffled.
                existing = prefilter(target.read(), incoming)
                target.append(
                    join_lookup(incoming, existing, incoming.columns, "left_anti"),
                    *identity,
                )

    return run_available(stream, append_batch, checkpoint)


def copy_logged_rows(
    log_files: DataFrame,
    data_files: Callable[[], DataFrame],
    target: Table,
    checkpoint: str,
) -> RunResult:
    """Reads a stream of log files and appends each commit's new rows to `target` exactly once.

    Commits are independent, so they may arrive in any order. `data_files` is called for each
    micro-batch, because a listing made before a commit arrived may not include that commit's files.
    """
    commits = log_files.select("table_name", "file_name", "content")
    return copy_stream(
        commits,
        target,
        checkpoint,
        lambda batch: get_appended_rows(batch, data_files()),
    )


def _find_previous_write_id(source: Table, commit_no: int) -> str:
    """Returns the write id preceding `commit_no`, for checkpoints with no recorded position.

    Such a stream cannot switch to a different table folder.
    """
    if commit_no == 0:
        raise ValueError(
            f"this stream did not start on {source.path}, so it cannot continue"
        )
    return source.commits()[commit_no - 1].write_id


def _commits_between(
    source: Table, after_write_id: str | None, end_write_id: str
) -> list[tuple[Table, Commit]]:
    """Returns the (table, commit) pairs after `after_write_id`, up to and including `end_write_id`.

    Traverses the history backwards from the latest commit. A compaction commit is only used if the
    stream has processed nothing yet. Otherwise, traversal continues through the commits that the
    compaction replaced.
    """
    pending = []
    table = source
    commits = source.commits()
    in_range = False
    while commits and commits[-1].write_id != after_write_id:
        commit = commits.pop()
        in_range |= commit.write_id == end_write_id
        if commit.replaces is None or (in_range and after_write_id is None):
            pending += [(table, commit)] * in_range
        elif commit.replaces["last_write_id"] == after_write_id:
            return pending[::-1]
        else:
            table = Table(source.spark, commit.replaces["path"])
            commits = table.commits()
            while commits and commits[-1].write_id != commit.replaces["last_write_id"]:
                commits.pop()
    if not commits and (after_write_id is not None or not in_range):
        raise ValueError(
            f"this stream's last commit is not in {table.path}, so it cannot continue"
        )
    return pending[::-1]
