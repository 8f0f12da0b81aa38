"""A Parquet table with atomic appends, made idempotent by a transaction identity.

    <table>/_dataset=rows/_write_id=<id>/      the rows of one write
    <table>/_dataset=ledger/_write_id=<id>/    its identities, when it batches many logical writes
    <table>/_dataset=<report>/_write_id=<id>/  reports that must be consistent with the rows
    <table>/commits/<number>.json              a small commit marker that makes one write visible

Spark writes these datasets under a new write id; the marker is created last. Readers scan only
the folders that a marker references, so a crash at any point never exposes a partial write.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landonce.cluster import files
from landonce.cluster.concurrency import run_concurrently
from landonce.tables.markers import Commit, CommitMarkers
from landonce.tables.schema_check import conform_to_schema, require_compatible_schema

# Reserved dataset names. All other datasets are reports.
ROWS = "rows"
LEDGER = "ledger"
RETRACTED = "retracted"

# Partition columns encoded in the folder names.
DATASET = "_dataset"
WRITE_ID = "_write_id"

_MARKER_ENTRY_SCHEMA = pa.schema(
    {
        "txn_app_id": pa.string(),
        "txn_version": pa.int64(),
        "write_count": pa.int64(),
        "row_count": pa.int64(),
        WRITE_ID: pa.string(),
    }
)


class ConcurrentWriteError(RuntimeError):
    """A concurrent commit used the same identity or a different layout. Safe to retry."""


class NoSuchDatasetError(LookupError):
    """The dataset being read has no commits, so its schema is unknown."""


@dataclass(frozen=True)
class WriteResult:
    """The write and row counts of an append, and the resulting table version."""

    write_count: int
    row_count: int
    table_version: int

    @property
    def outcome(self) -> str:
        """Either 'appended' or, if no write was committed, 'skipped'."""
        return "appended" if self.write_count else "skipped"


def new_write_id() -> str:
    """Generate a write id. The letter prefix stops Spark inferring a numeric partition value."""
    return f"w{uuid.uuid4().hex}"


class Table:
    """A table stored in a folder and created by its first commit.

    `schema` and `partition_by` apply only until rows are first committed; after that, the recorded
    layout is used. A `Table` instance caches the commit markers it reads, so reuse it.

    Multiple applications may write concurrently if the file system rejects renames onto an existing
    file, as HDFS does. Otherwise all concurrent writers of a table must share one application.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.markers = CommitMarkers(spark, f"{self.path}/commits")
        self._declared_layout = schema, list(partition_by)

    def append(
        self, rows: DataFrame, app_id: str | None = None, version: int | None = None
    ) -> WriteResult:
        """Append the rows, unless the table has already reached `version` for `app_id`.

        Row contents are never compared. Without an identity every call appends. With one, an equal
        or lower version is skipped before `rows` is evaluated, even if the rows are new. Raises
        `SchemaMismatchError` if the rows are incompatible with the table schema.
        """
        if (app_id is None) != (version is None):
            raise ValueError("give both app_id and version, or neither")
        write = self.begin()
        if app_id is None or not self.has_reached(app_id, version):
            write.stage_rows(rows)
        return write.commit(app_id, version)

    def link(self, parquet_path: str, schema: StructType) -> WriteResult:
        """Register existing Parquet data in the table without copying it, once per path.

        Use this to add idempotent appends to an externally loaded table, or to shallow-clone it.
        The linked files are only read, and must not be modified.
        """
        location = files.qualify_path(self.spark, parquet_path)
        identity = f"link/{location}", 0
        write = self.begin()
        if not self.has_reached(*identity):
            rows = self.spark.read.schema(schema).parquet(files.escape_glob(location))
            write.claim_rows(schema, rows.count(), linked_path=location)
        return write.commit(*identity)

    def begin(self, write_id: str | None = None) -> PendingWrite:
        """Start a write. Read any table state it depends on after this call, not before."""
        return PendingWrite(self, write_id or new_write_id())

    def publish(self, commit: Commit) -> bool:
        """Create the commit marker. Return False if another writer took the commit number."""
        return self.markers.create(commit)

    def commits(self) -> list[Commit]:
        """Return all current commits, oldest first."""
        return self.markers.read()

    def version(self) -> int:
        """Return the number of committed logical writes minus one (-1 before the first)."""
        return _version_after(self.commits())

    def layout(self) -> tuple[StructType | None, list[str]]:
        """Return the schema and partition columns that appended rows must have."""
        for commit in self.commits():
            if ROWS in commit.schemas:
                return StructType.fromJson(commit.schemas[ROWS]), commit.partition_by
        return self._declared_layout

    def holds(self, dataset: str) -> bool:
        """Return whether any commit has written to the dataset."""
        return _any_commit_has_dataset(self.commits(), dataset)

    def has_reached(self, app_id: str, version: int) -> bool:
        """Return whether the table has recorded `version`, or a higher one, for `app_id`.

        No Spark job runs unless a ledger was committed after the latest marker for `app_id`.
        """
        ledger_commits = []
        for commit in reversed(self.commits()):
            if commit.txn_app_id == app_id:
                if commit.txn_version >= version:
                    return True
                break
            if LEDGER in commit.schemas:
                ledger_commits.append(commit)
        if not ledger_commits:
            return False
        is_reached = (F.col("txn_app_id") == app_id) & (F.col("txn_version") >= version)
        return (
            not self._scan_committed(LEDGER, ledger_commits)
            .filter(is_reached)
            .isEmpty()
        )

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current table snapshot, or only the rows of the given commits."""
        commits = self.commits() if commits is None else commits
        managed_commits = [commit for commit in commits if commit.linked_path is None]
        rows = self.read_dataset(ROWS, self.layout()[0], managed_commits)
        for commit in commits:
            if commit.linked_path is not None:
                escaped_path = files.escape_glob(commit.linked_path)
                rows = rows.unionByName(
                    self.spark.read.schema(rows.schema).parquet(escaped_path)
                )
        if _any_commit_has_dataset(commits, RETRACTED):
            retracted = self.read_dataset(RETRACTED, commits=commits)
            rows = rows.join(retracted, retracted.columns, "left_anti").to(rows.schema)
        return rows

    def read_dataset(
        self,
        dataset: str,
        fallback_schema: StructType | str | None = None,
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Return a dataset's committed rows, or an empty DataFrame with `fallback_schema`."""
        commits = self.commits() if commits is None else commits
        if _any_commit_has_dataset(commits, dataset):
            return self._scan_committed(dataset, commits).drop(WRITE_ID)
        if fallback_schema is None:
            raise NoSuchDatasetError(f"{self.path} has no committed {dataset}")
        # The limit tells the optimizer that there are no rows, so it prunes downstream joins.
        return self.spark.createDataFrame([], fallback_schema).limit(0)

    def ledger(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return the transaction ledger, with one entry per logical write.

        The columns are txn_app_id, txn_version, write_count, row_count and _write_id. Writes
        without an identity have a null txn_app_id. Writers may add columns that scope the identity.
        When a commit batches many writes, the entry for its own identity has a write_count of 0.
        """
        commits = self.commits() if commits is None else commits
        entries = [
            entry for commit in commits if (entry := _marker_ledger_entry(commit))
        ]
        markers_df = self.spark.createDataFrame(
            pa.Table.from_pylist(entries, _MARKER_ENTRY_SCHEMA)
        )
        if not _any_commit_has_dataset(commits, LEDGER):
            return markers_df
        ledger_df = self._scan_committed(LEDGER, commits)
        return markers_df.unionByName(ledger_df, allowMissingColumns=True)

    def folder(self, dataset: str, write_id: str) -> str:
        """Return the partition path for a dataset and write id."""
        return f"{self._dataset_folder(dataset)}/{WRITE_ID}={write_id}"

    def scan(
        self, dataset: str, write_ids: Iterable[str], schema: StructType
    ) -> DataFrame:
        """Read a dataset for the given writes, committed or not, including `_write_id`."""
        schema = StructType([*schema.toNullable(), StructField(WRITE_ID, StringType())])
        folders = [
            files.escape_glob(self.folder(dataset, write_id)) for write_id in write_ids
        ]
        reader = self.spark.read.schema(schema).option(
            "basePath", self._dataset_folder(dataset)
        )
        return reader.parquet(*folders).to(schema)

    def _dataset_folder(self, dataset: str) -> str:
        return f"{self.path}/{DATASET}={dataset}"

    def _scan_committed(self, dataset: str, commits: Sequence[Commit]) -> DataFrame:
        schemas = {
            c.write_id: c.schemas[dataset] for c in commits if dataset in c.schemas
        }
        fields = {
            field["name"]: field
            for schema in schemas.values()
            for field in schema["fields"]
        }
        return self.scan(
            dataset, schemas, StructType.fromJson({"fields": list(fields.values())})
        )


class PendingWrite:
    """Datasets staged under one write id. `commit` publishes them atomically."""

    def __init__(self, table: Table, write_id: str):
        self.table = table
        self.write_id = write_id
        self._commits_seen = len(table.commits())
        self._row_schema, self._partition_by = table.layout()
        self._staged: dict[str, StructType] = {}
        self._linked_path: str | None = None
        self._write_count = self._row_count = 0

    def stage(self, datasets: Mapping[str, DataFrame]) -> None:
        """Stage reports, or any other datasets, concurrently."""
        write_jobs = (partial(self._store, name, df) for name, df in datasets.items())
        run_concurrently(self.table.spark, *write_jobs)

    def folder(self, dataset: str) -> str:
        """Return this write's partition path for a dataset."""
        return self.table.folder(dataset, self.write_id)

    def staged(self, dataset: str) -> DataFrame:
        """Read back a dataset staged by this write."""
        return self.table.scan(dataset, [self.write_id], self._staged[dataset]).drop(
            WRITE_ID
        )

    def stage_rows(self, rows: DataFrame) -> None:
        """Stage the rows of a single logical write."""
        metrics = self._store_totalled(
            ROWS, conform_to_schema(rows, self._row_schema), "count(*) AS rows"
        )
        self._write_count, self._row_count = 1, metrics["rows"]

    def claim_rows(
        self, schema: StructType, row_count: int, linked_path: str | None = None
    ) -> None:
        """Like `stage_rows`, for rows already stored in this write's folder or at `linked_path`."""
        if self._partition_by:
            raise ValueError(
                f"{self.table.path} is partitioned and must write its rows itself"
            )
        require_compatible_schema(schema, self._row_schema)
        self._staged[ROWS] = (self._row_schema or schema).toNullable()
        self._write_count, self._row_count, self._linked_path = (
            1,
            row_count,
            linked_path,
        )

    def stage_writes(
        self,
        entries: DataFrame,
        rows: DataFrame | None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Stage a batch of logical writes: their ledger entries, their rows, and any reports.

        An entry has txn_app_id, txn_version and row_count, and counts as one write unless it has
        a write_count. If there are no entries, nothing is staged.
        """
        datasets = dict(reports or {})
        if rows is not None:
            datasets[ROWS] = conform_to_schema(rows, self._row_schema)
        if entries.isEmpty():
            return
        if "write_count" not in entries.columns:
            entries = entries.selectExpr("*", "1L AS write_count")

        def stage_ledger() -> None:
            sums = (
                "zeroifnull(sum(write_count)) AS writes",
                "zeroifnull(sum(row_count)) AS rows",
            )
            metrics = self._store_totalled(LEDGER, entries, *sums)
            self._write_count, self._row_count = metrics["writes"], metrics["rows"]

        run_concurrently(self.table.spark, stage_ledger, partial(self.stage, datasets))

    def commit(
        self,
        app_id: str | None = None,
        version: int | None = None,
        replaces: dict | None = None,
    ) -> WriteResult:
        """Publish the staged datasets, if any, under an optional commit-level identity."""
        while self._staged:
            commits = self.table.commits()
            self._refuse_conflicts(commits[self._commits_seen :], app_id)
            self._commits_seen = len(commits)
            commit = Commit(
                commit_no=len(commits),
                committed_at_ms=time.time_ns() // 1_000_000,
                write_id=self.write_id,
                txn_app_id=app_id,
                txn_version=version,
                write_count=self._write_count,
                row_count=self._row_count,
                schemas={
                    dataset: schema.jsonValue()
                    for dataset, schema in self._staged.items()
                },
                partition_by=self._partition_by,
                linked_path=self._linked_path,
                replaces=replaces,
            )
            if self.table.publish(commit):
                self._staged = {}
                table_version = _version_after([*commits, commit])
                return WriteResult(commit.write_count, commit.row_count, table_version)
        return WriteResult(0, 0, self.table.version())

    def _store(self, dataset: str, df: DataFrame) -> None:
        partition_by = self._partition_by if dataset == ROWS else []
        df.write.partitionBy(*partition_by).parquet(self.folder(dataset))
        self._staged[dataset] = df.schema.toNullable()

    def _store_totalled(
        self, dataset: str, df: DataFrame, *agg_exprs: str
    ) -> dict[str, int]:
        """Stage a dataset and observe the named aggregates during the write to avoid a rescan.

        The metrics come from the write tasks, where Spark counts one successful attempt per task.
        """
        observation = Observation()
        self._store(dataset, df.observe(observation, *map(F.expr, agg_exprs)))
        return observation.get

    def _refuse_conflicts(self, new_commits: list[Commit], app_id: str | None) -> None:
        """Raise if a concurrent commit shares an identity with this write or differs in layout."""
        both_have_rows = ROWS in self._staged and _any_commit_has_dataset(
            new_commits, ROWS
        )
        if both_have_rows and self.table.layout() != (
            self._staged[ROWS],
            self._partition_by,
        ):
            raise ConcurrentWriteError(
                f"{self.table.path} was created with another schema"
            )
        if (
            new_commits
            and (conflict_id := self._shared_identity(new_commits, app_id)) is not None
        ):
            raise ConcurrentWriteError(
                f"{conflict_id!r} was committed to {self.table.path} by another writer"
            )

    def _shared_identity(
        self, new_commits: list[Commit], app_id: str | None
    ) -> str | None:
        if LEDGER not in self._staged and not _any_commit_has_dataset(
            new_commits, LEDGER
        ):
            return (
                app_id
                if any(commit.txn_app_id == app_id for commit in new_commits)
                else None
            )
        new_ids = self.table.ledger(new_commits).select("txn_app_id")
        conflicts = new_ids.filter(F.col("txn_app_id") == app_id)
        if LEDGER in self._staged:
            conflicts = conflicts.union(
                new_ids.join(self.staged(LEDGER), "txn_app_id", "left_semi")
            )
        conflict = conflicts.first()
        return None if conflict is None else conflict.txn_app_id


def _any_commit_has_dataset(commits: Sequence[Commit], dataset: str) -> bool:
    return any(dataset in commit.schemas for commit in commits)


def _version_after(commits: Sequence[Commit]) -> int:
    return sum(commit.write_count for commit in commits) - 1


def _marker_ledger_entry(commit: Commit) -> dict | None:
    """Return the ledger entry for the commit marker itself, or None if it contributes none."""
    counts = (
        (0, 0) if LEDGER in commit.schemas else (commit.write_count, commit.row_count)
    )
    if commit.txn_app_id is None and counts[0] == 0:
        return None
    values = commit.txn_app_id, commit.txn_version, *counts, commit.write_id
    return dict(zip(_MARKER_ENTRY_SCHEMA.names, values))
