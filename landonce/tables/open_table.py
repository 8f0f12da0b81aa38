"""A table that other engines can read without depending on this library."""

import threading
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landonce.cluster import files
from landonce.tables.markers import Commit
from landonce.tables.native import NativeTable
from landonce.tables.table import RETRACTED, ROWS, WRITE_ID, Table

PARQUET = "parquet"


class OpenTable(Table):
    """A `Table` that also exposes its committed rows only as a standard table in `<path>/data`.

    With Parquet, that folder has one `commit=<number>` partition per commit. A commit's files are
    moved there in one step once its marker exists, so no data is written twice. With a
    transactional format, rows are appended using the commit number as the transaction version.

    If a writer crashes between the marker and that step, the next client to open the table
    completes it. Retractions are not supported, and all writers must use the same format.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        table_format: str = PARQUET,
    ):
        super().__init__(spark, path, schema)
        self.table_format = table_format
        self.data_path = files.qualify_path(spark, f"{self.path}/data")
        self._native = NativeTable(spark, self.data_path, table_format)
        self._commits_shown = 0
        self._lock = threading.Lock()

    def publish(self, commit: Commit) -> bool:
        if RETRACTED in commit.schemas or commit.linked_path is not None:
            raise ValueError(
                f"{self.path} is open to other engines and takes plain appends only"
            )
        if ROWS in commit.schemas and self.table_format == PARQUET:
            commit = replace(
                commit, linked_path=f"{self.data_path}/commit={commit.commit_no}"
            )
        published = super().publish(replace(commit, open_format=self.table_format))
        self.commits()
        return published

    def commits(self) -> list[Commit]:
        """Return all commits, first making the latest one visible to other engines.

        Every writer calls this before writing, so all earlier commits are already visible.
        """
        with self._lock:
            commits = super().commits()
            if new_commits := commits[self._commits_shown :]:
                if any(
                    commit.open_format != self.table_format for commit in new_commits
                ):
                    raise ValueError(
                        f"{self.path} was not written as {self.table_format}"
                    )
                if ROWS in new_commits[-1].schemas:
                    self._show(
                        new_commits[-1], identity=f"landonce/{commits[0].write_id}"
                    )
                self._commits_shown = len(commits)
            return commits

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        commits = self.commits() if commits is None else commits
        if folders := [
            files.escape_glob(commit.linked_path)
            for commit in commits
            if commit.linked_path
        ]:
            return self.spark.read.schema(self.layout()[0]).parquet(*folders)
        return super().read(commits)

    def public_version(self) -> int:
        """Return the latest version visible to other engines, or -1 if there is none."""
        if self.table_format != PARQUET:
            return self._native.version()
        partition_names = files.list_names(self.spark, self.data_path)
        return max(
            (int(name.removeprefix("commit=")) for name in partition_names), default=-1
        )

    def _show(self, commit: Commit, identity: str) -> None:
        if self.table_format != PARQUET:
            rows = self.scan(
                ROWS, [commit.write_id], StructType.fromJson(commit.schemas[ROWS])
            )
            self._native.offer(rows.drop(WRITE_ID), identity, commit.commit_no)
            return
        try:
            files.move(
                self.spark, self.folder(ROWS, commit.write_id), commit.linked_path
            )
        except OSError:
            if not files.exists(self.spark, commit.linked_path):
                raise
