"""Routes one stream to multiple tables, each of which commits under its own write identity.

A batch can fail after only some targets have committed. A replay skips those and writes the rest.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landonce.cluster import files
from landonce.cluster.concurrency import run_concurrently
from landonce.functions.paths import storage_key
from landonce.streaming.runner import RunResult, run_available
from landonce.tables.table import DATASET, ROWS, WRITE_ID, Table, new_write_id
from landonce.tables.writer import IdempotentWriter

_TARGET_COLUMN = "_target"


class FanOut:
    """Writes one `Table` per target, stored at `<root>/_target=<storage key of its name>`.

    The table folders are partitions of `root`, so a single partitioned write stages a micro-batch
    in any number of tables. Only the targets present in the batch are opened, and their commits
    run concurrently. Only one stream may write to a given root at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        app_id: str,
        open_table: Callable[[SparkSession, str], Table] = Table,
    ):
        self.spark = spark
        self.root = str(root)
        self._writer = IdempotentWriter(app_id)
        self._open_table = open_table
        self._tables: dict[str, Table] = {}

    def run(self, stream: DataFrame, target: Column, checkpoint: str) -> RunResult:
        """Appends each row to the table named by `target`, adding a `target_table` column."""
        target_name = F.coalesce(target, F.raise_error("a row has no target table"))
        routed = stream.select(target_name.alias("target_table"), "*")
        return run_available(routed, self._append, checkpoint)

    def tables(self) -> dict[str, Table]:
        """Returns all target tables by storage key."""
        partitions = (
            name.partition("=") for name in files.list_names(self.spark, self.root)
        )
        return {
            key: self._table(key)
            for column, _, key in partitions
            if column == _TARGET_COLUMN
        }

    def read(self, schema: StructType | str) -> DataFrame:
        """Reads the committed rows of all targets in a single scan."""
        tables = self.tables().values()
        commits = run_concurrently(self.spark, *(table.commits for table in tables))
        folders = [
            files.escape_glob(table.folder(ROWS, commit.write_id))
            for table, table_commits in zip(tables, commits)
            for commit in table_commits
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    def _table(self, key: str) -> Table:
        if key not in self._tables:
            self._tables[key] = self._open_table(
                self.spark, f"{self.root}/{_TARGET_COLUMN}={key}"
            )
        return self._tables[key]

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn(_TARGET_COLUMN, storage_key(F.col("target_table")))
        write_id = new_write_id()
        row_counts = dict(keyed.groupBy(_TARGET_COLUMN).count().collect())
        schema = batch.schema

        def is_committed(key: str) -> bool:
            return self._table(key).has_reached(self._writer.identity(key), batch_id)

        def commit_target(key: str) -> None:
            write = self._table(key).begin(write_id)
            write.claim_rows(schema, row_counts[key])
            write.commit(self._writer.identity(key), batch_id)

        committed_flags = run_concurrently(
            self.spark, *(partial(is_committed, key) for key in row_counts)
        )
        pending_keys = sorted(
            key for key, committed in zip(row_counts, committed_flags) if not committed
        )
        if not pending_keys:
            return
        if any(committed_flags):
            keyed = keyed.join(
                self.spark.createDataFrame(pa.table({_TARGET_COLUMN: pending_keys})),
                _TARGET_COLUMN,
                "left_semi",
            )
        # Rebalancing writes one file for a small target and splits a large one across many tasks.
        rebalanced = keyed.hint("rebalance", _TARGET_COLUMN).withColumns(
            {DATASET: F.lit(ROWS), WRITE_ID: F.lit(write_id)}
        )
        rebalanced.write.partitionBy(_TARGET_COLUMN, DATASET, WRITE_ID).parquet(
            self.root, mode="append"
        )

        # Commit one target before starting the thread pool, to fail fast on errors that affect all
        # targets, such as a schema mismatch.
        commit_target(pending_keys[0])
        run_concurrently(
            self.spark, *(partial(commit_target, key) for key in pending_keys[1:])
        )
