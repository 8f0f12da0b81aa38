"""A table's commit markers: one small JSON file per commit, numbered from 0 without gaps.

A commit usually covers a whole micro-batch, so there are far fewer markers than data files.
Metadata that grows with the data, such as one identity per ingested file, is stored in Parquet.
"""

import json
import threading
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from landonce.cluster import files

# Above this threshold, markers are read in parallel by a Spark job.
_FETCHED_ONE_BY_ONE = 64


class DamagedTableError(RuntimeError):
    """Raised when a commit marker is missing, leaving the table's write history incomplete."""


@dataclass(frozen=True)
class Commit:
    """The contents of one commit marker.

    `write_count` is the number of logical writes the commit makes visible, or 0 if it contains
    only reports. `schemas` maps each dataset stored under `write_id` to its schema. If
    `linked_path` is set, the rows are stored there instead. For a compaction, `replaces` holds the
    source table's `path` and the `last_write_id` covered. `OpenTable` sets `open_format`.
    """

    commit_no: int
    committed_at_ms: int
    write_id: str
    txn_app_id: str | None
    txn_version: int | None
    write_count: int
    row_count: int
    schemas: dict[str, dict]
    partition_by: list[str]
    linked_path: str | None = None
    replaces: dict[str, str] | None = None
    open_format: str | None = None


class CommitMarkers:
    """The commit markers in one folder. They are immutable, so each is read once and cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: list[Commit] | None = None
        self._lock = threading.Lock()

    def read(self) -> list[Commit]:
        """Return all commits, oldest first, including those added by other writers."""
        with self._lock:
            self._known = (
                self._fetch_all() if self._known is None else self._extend(self._known)
            )
            return list(self._known)

    def create(self, commit: Commit) -> bool:
        """Publish a commit. Return False if another writer already used its commit number."""
        text = json.dumps(asdict(commit))
        return files.create_file_if_absent(
            self.spark, self._path(commit.commit_no), text
        )

    def _fetch_all(self) -> list[Commit]:
        marker_count = files.count_glob_matches(self.spark, self.folder, "[0-9]*.json")
        commits = []
        if marker_count > _FETCHED_ONE_BY_ONE:
            lines = self.spark.read.text(files.escape_glob(self.folder)).collect()
            by_number = {
                c.commit_no: c for c in (_parse_commit(line.value) for line in lines)
            }
            while len(commits) in by_number:
                commits.append(by_number[len(commits)])
        commits = self._extend(commits)
        if len(commits) < marker_count:
            raise DamagedTableError(f"{self._path(len(commits))} is missing")
        return commits

    def _extend(self, commits: list[Commit]) -> list[Commit]:
        while (
            text := files.read_text(self.spark, self._path(len(commits)))
        ) is not None:
            commits.append(_parse_commit(text))
        return commits

    def _path(self, commit_no: int) -> str:
        return f"{self.folder}/{commit_no:020d}.json"


def _parse_commit(text: str) -> Commit:
    return Commit(**json.loads(text))
