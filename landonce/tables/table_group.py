"""A group of tables that share a schema and process append requests in batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landonce.cluster.scratch import materialize
from landonce.functions.paths import storage_key
from landonce.operators.joins import join_lookup, join_salted, prefilter_with_bounds
from landonce.operators.log_audit import latest_identity_versions
from landonce.operators.requests import (
    IDENTITY_KEYS,
    IS_ACCEPTED,
    resolve_requests,
    with_row_count,
)
from landonce.operators.running import with_preceding_aggregates
from landonce.reporting import log_findings
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.commit_log import get_commit_files
from landonce.tables.compaction import compact
from landonce.tables.late_arrivals import report_late_arrivals
from landonce.tables.schema_check import (
    is_declared_schema_compatible,
    undeclared_columns,
)
from landonce.tables.table import LEDGER, Table
from landonce.tables.writer import IS_APPENDED, OUTCOMES, with_recorded_version

_ADOPTED = "adopted"

_OUTCOMES_SCHEMA = """
    request_id BIGINT, table_name STRING, txn_app_id STRING, txn_version BIGINT,
    recorded_version BIGINT, outcome STRING, rows_appended BIGINT, undeclared ARRAY<STRING>,
    writes_before BIGINT"""
_ADOPTED_SCHEMA = "table_name STRING, adopted_version BIGINT"


class TableGroup:
    """Named tables that share a folder and commit log; each table is stored as one partition.

    A batch of requests for any number of tables and identities is resolved with joins and written
    in one commit. Each appended request still increments the version of its own table.

    `requests` has request_id (the arrival order), table_name, app_id, task and txn_version; the
    last three may be null. `rows` has request_id and the columns of the schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = ORDER_SCHEMA
    ):
        self.schema = schema
        metadata_schema = StructType.fromDDL("table_name STRING, request_id BIGINT")
        storage_schema = StructType([*metadata_schema, *schema]).add(
            "table_key", "string"
        )
        self.store = Table(spark, path, storage_schema, partition_by=["table_key"])

    def apply(
        self, requests: DataFrame, rows: DataFrame, check_schema: bool = False
    ) -> DataFrame:
        """Append the rows of every request whose version its table has not reached.

        Returns one row per request with its `outcome` and `rows_appended`. If none is appended,
        nothing is committed. With `check_schema`, a request with incompatible `declared_columns`
        is 'rejected' without consuming a version, and undeclared columns are stored as null.
        """
        write = self.store.begin()
        is_valid = None
        if check_schema:
            declared = F.col("declared_columns")
            requests = requests.withColumn(
                "undeclared", undeclared_columns(declared, self.schema)
            )
            is_valid = is_declared_schema_compatible(declared, self.schema)
        outcomes = materialize(self._decide(requests, rows, is_valid))
        write.stage_writes(
            *self._entries_and_rows(outcomes, rows), {OUTCOMES: outcomes}
        )
        write.commit()
        return outcomes

    def apply_micro_batch(
        self, requests: DataFrame, rows: DataFrame, query_id: str, batch_id: int
    ) -> None:
        """Like `apply`, for a micro-batch that may be replayed; outcomes are recorded exactly once.

        A request without an app_id, a task or a version cannot be retried safely, so it is
        'rejected' with a warning. A request that arrives after a higher request_id for the same
        identity is processed on arrival and listed in the `late` report. `rows` is prefiltered so
        that only this batch's rows are shuffled.
        """
        write = self.store.begin()
        if self.store.has_reached(query_id, batch_id):
            return
        rows = prefilter_with_bounds(rows, requests.select("request_id"))
        has_identity = F.expr(
            "app_id IS NOT NULL AND task IS NOT NULL AND txn_version IS NOT NULL"
        )
        write.stage({OUTCOMES: self._decide(requests, rows, has_identity)})
        outcomes = write.staged(OUTCOMES)
        write.stage_writes(*self._entries_and_rows(outcomes, rows))
        rejected = outcomes.filter("outcome = 'rejected'").select(
            "request_id", "table_name"
        )
        log_findings(rejected, "requests lack a full identity", write.folder(OUTCOMES))
        if self.store.holds(OUTCOMES):
            accepted = outcomes.filter("outcome != 'rejected'")
            report_late_arrivals(
                write, accepted, self.outcomes(), IDENTITY_KEYS, "request_id"
            )
        write.commit(query_id, batch_id)

    def adopt(self, log_files: DataFrame) -> None:
        """Import the identities and table versions recorded in existing commit logs.

        Later requests are skipped as the original writer would skip them. The logs are only read.
        """
        write = self.store.begin()
        if self.store.commits():
            raise FileExistsError(f"{self.store.path} is in use already")
        high_water_marks = latest_identity_versions(log_files).selectExpr(
            *IDENTITY_KEYS, "txn_version", "0L AS write_count", "0L AS row_count"
        )
        commits = get_commit_files(log_files).groupBy("table_name")
        versions = commits.agg(F.max("table_version").alias("adopted_version"))
        write.stage({LEDGER: high_water_marks, _ADOPTED: versions})
        write.commit()

    def read(self, table_name: str | None = None) -> DataFrame:
        """Read the rows of one table or all tables, each with its source request_id."""
        rows = self.store.read()
        if table_name is not None:
            rows = rows.filter(F.col("table_key") == storage_key(F.lit(table_name)))
        return rows.drop("table_key")

    def outcomes(self) -> DataFrame:
        """Return the outcome of every request in a committed batch."""
        return self.store.read_dataset(OUTCOMES, _OUTCOMES_SCHEMA)

    def history(self, outcomes: DataFrame | None = None) -> DataFrame:
        """Return each outcome with its table's resulting `table_version` and `table_rows`."""
        running_totals = with_preceding_aggregates(
            self.outcomes() if outcomes is None else outcomes,
            ["table_name"],
            ["writes_before", "request_id"],
            earlier_writes=("sum", F.expr("int(outcome = 'appended')")),
            earlier_rows=("sum", F.col("rows_appended")),
        )
        adopted_versions = self.store.read_dataset(_ADOPTED, _ADOPTED_SCHEMA)
        return join_lookup(running_totals, adopted_versions, ["table_name"]).selectExpr(
            "* EXCEPT (undeclared, writes_before, earlier_writes, earlier_rows, adopted_version)",
            """coalesce(adopted_version, -1) + zeroifnull(earlier_writes)
               + int(outcome = 'appended') AS table_version""",
            "zeroifnull(earlier_rows) + rows_appended AS table_rows",
        )

    def identity_states(self) -> DataFrame:
        """Return the recorded version and the write, skip and row counts per table and identity."""
        entries = self.store.ledger()
        skipped = (
            self.outcomes()
            .filter("outcome = 'skipped'")
            .selectExpr(*IDENTITY_KEYS, "1 AS skip")
        )
        return (
            entries.unionByName(skipped, allowMissingColumns=True)
            .filter("table_name IS NOT NULL AND txn_app_id IS NOT NULL")
            .groupBy(*IDENTITY_KEYS)
            .agg(
                F.expr("max(txn_version) AS txn_version"),
                F.expr("sum(write_count) AS appended_writes"),
                F.expr("count(skip) AS skipped_writes"),
                F.expr("sum(row_count) AS row_count"),
            )
        )

    def table_states(self) -> DataFrame:
        """Count each table's writes, ledger entries with an identity, and rows from storage."""
        entries = self.store.ledger()
        rows = self.read().selectExpr("table_name", "1 AS stored_row")
        return (
            entries.unionByName(rows, allowMissingColumns=True)
            .filter("table_name IS NOT NULL")
            .groupBy("table_name")
            .agg(
                F.expr("sum(write_count) AS write_count"),
                F.expr("count(txn_app_id) AS identity_entries"),
                F.expr("count(stored_row) AS table_rows"),
            )
        )

    def compact(self, destination: str) -> TableGroup:
        """Write a compacted copy of all tables to a new folder and return it."""
        compact(self.store, destination)
        return TableGroup(self.store.spark, destination, self.schema)

    def _decide(
        self, requests: DataFrame, rows: DataFrame, is_valid: Column | None
    ) -> DataFrame:
        """Classify each request as 'appended', 'skipped' or, if `is_valid` is false, 'rejected'."""
        if "undeclared" not in requests.columns:
            requests = requests.selectExpr(
                "*", "CAST(NULL AS ARRAY<STRING>) AS undeclared"
            )
        base_columns = ["request_id", "table_name", "txn_version"]
        candidates = requests if is_valid is None else requests.filter(is_valid)
        resolved = resolve_requests(
            candidates.select(*base_columns, "app_id", "task", "undeclared")
        )
        with_versions = with_recorded_version(resolved, self.store, ["table_name"])
        can_append = f"{IS_ACCEPTED} AND (recorded_version IS NULL OR recorded_version < txn_version)"
        outcomes = with_row_count(with_versions, rows).selectExpr(
            *base_columns,
            "txn_app_id",
            "recorded_version",
            f"if({can_append}, 'appended', 'skipped') AS outcome",
            f"if({can_append}, row_count, 0) AS rows_appended",
            "undeclared",
        )
        if is_valid is not None:
            rejected = requests.filter(~is_valid).selectExpr(
                *base_columns, "'rejected' AS outcome", "0L AS rows_appended"
            )
            outcomes = outcomes.unionByName(rejected, allowMissingColumns=True)
        return outcomes.selectExpr("*", f"{self.store.version() + 1}L AS writes_before")

    def _entries_and_rows(
        self, outcomes: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ledger entries and rows of the appended requests, in their storage schemas."""
        appended = outcomes.filter(IS_APPENDED)
        targets = appended.select(
            "request_id",
            "table_name",
            "undeclared",
            "rows_appended",
            storage_key(F.col("table_name")).alias("table_key"),
        )
        data_columns = (
            F.when(F.array_contains("undeclared", name.lower()), None)
            .otherwise(F.col(name))
            .alias(name)
            for name in self.schema.names
        )
        routed_rows = join_salted(rows, targets, ["request_id"], "rows_appended")
        return (
            appended.selectExpr(
                *IDENTITY_KEYS, "txn_version", "rows_appended AS row_count"
            ),
            routed_rows.select("table_name", "request_id", *data_columns, "table_key"),
        )
