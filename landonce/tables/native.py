"""Delegate idempotent writes to a transactional table format, on clusters that have one.

The format tracks transaction identities itself, so its guarantees extend to every other reader and
writer of the table. It accepts one identity per commit, so each write is a separate Spark job; for
many small writes `TableGroup` is far cheaper.
"""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.scratch import materialize, materialized, temporary_folder
from landonce.functions.paths import storage_key
from landonce.operators.joins import join_lookup, join_salted
from landonce.operators.log_audit import get_committed_identities
from landonce.operators.requests import (
    IDENTITY_KEYS,
    IS_ACCEPTED,
    resolve_requests,
    with_row_count,
)
from landonce.sources.commit_log import (
    LOG_FOLDER,
    get_commit_files,
    parse_log_actions,
    read_checkpoint_identities,
    read_log_folders,
)
from landonce.tables.table import WriteResult

DEFAULT_FORMAT = "delta"

# Writer options that pass the transaction identity and version to the format.
APP_ID_OPTION = "txnAppId"
VERSION_OPTION = "txnVersion"

# Spark's built-in file formats, which would ignore those options.
_PLAIN_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text", "xml")


def is_format_available(
    spark: SparkSession, table_format: str = DEFAULT_FORMAT
) -> bool:
    """Check whether this cluster supports the format by attempting an empty write."""
    with temporary_folder(spark, "format-trial") as folder:
        try:
            spark.range(0).write.format(table_format).mode("append").save(folder)
        except (Py4JJavaError, PySparkException) as error:
            if "DATA_SOURCE_NOT_FOUND" not in str(error):
                raise
            return False
    return True


class NativeTable:
    """A table in a transactional format, with an append interface like that of `Table`."""

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.table_format = table_format

    def append(
        self, rows: DataFrame, app_id: str | None = None, version: int | None = None
    ) -> WriteResult:
        """Append the rows unless `app_id` has already committed `version` or higher.

        The result comes from the transaction log, and the row count from its statistics. Without
        an identity, the count includes rows committed by concurrent writers.
        """
        old_version = self.version()
        if (
            app_id is not None
            and version is not None
            and self.has_reached(app_id, version)
        ):
            return WriteResult(0, 0, old_version)
        self.offer(rows, app_id, version)
        if (log := self._log()) is None:
            return WriteResult(1, 0, -1)
        actions = parse_log_actions(
            get_commit_files(log).filter(F.col("table_version") > old_version),
            "txn",
            "add",
        )
        is_own_commit = F.lit(app_id is None) | F.max(
            F.col("txn.app_id") == F.lit(app_id)
        )
        commits = actions.groupBy("table_version").agg(
            is_own_commit.alias("own"), F.expr("sum(add.record_count) n")
        )
        totals = (
            "least(count_if(own), 1)",
            "zeroifnull(sum(if(own, n, 0)))",
            "max(table_version)",
        )
        write_count, row_count, latest = commits.selectExpr(*totals).first()
        return WriteResult(
            write_count, row_count, old_version if latest is None else latest
        )

    def offer(self, rows: DataFrame, app_id: str | None, version: int | None) -> None:
        """Append without reading the transaction log. The format silently skips replays."""
        if (app_id is None) != (version is None):
            raise ValueError("give both app_id and version, or neither")
        if app_id is not None and self.table_format in _PLAIN_FORMATS:
            raise ValueError(
                f"{self.table_format} keeps no identities, so a replay would land again"
            )
        txn_options = (
            {} if app_id is None else {APP_ID_OPTION: app_id, VERSION_OPTION: version}
        )
        rows.write.save(self.path, self.table_format, "append", **txn_options)

    def version(self) -> int:
        """Return the latest table version in the transaction log, or -1 if there is none."""
        if (log := self._log()) is None:
            return -1
        return (
            get_commit_files(log)
            .selectExpr("coalesce(max(table_version), -1)")
            .first()[0]
        )

    def has_reached(self, app_id: str, version: int) -> bool:
        """Return whether the transaction log records `version` or higher for `app_id`."""
        reached = (F.col("txn_app_id") == app_id) & (
            F.col("recorded_version") >= version
        )
        return (
            not read_recorded_versions(self.spark, *self._place())
            .filter(reached)
            .isEmpty()
        )

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        return self.spark.read.load(self.path, self.table_format)

    def read_stream(self) -> DataFrame:
        """Read the table's appends as a stream, for example as input to `copy_stream`."""
        return self.spark.readStream.load(self.path, self.table_format)

    def _place(self) -> tuple[str, str]:
        """Return the table's parent folder and a glob pattern that matches only this table."""
        root, _, name = files.qualify_path(self.spark, self.path).rpartition("/")
        return root, files.escape_glob(name)

    def _log(self) -> DataFrame | None:
        if not files.exists(self.spark, f"{self.path}/{LOG_FOLDER}"):
            return None
        return read_log_folders(self.spark, *self._place())


def read_recorded_versions(
    spark: SparkSession, root: str, table_glob: str = "*"
) -> DataFrame:
    """Return the highest `recorded_version` per `table_key` (a `root` subfolder) and app id."""
    if not files.count_glob_matches(spark, root, f"{table_glob}/{LOG_FOLDER}"):
        return spark.createDataFrame(
            [], "table_key STRING, txn_app_id STRING, recorded_version BIGINT"
        )
    identities = get_committed_identities(read_log_folders(spark, root, table_glob))
    if (
        checkpointed := read_checkpoint_identities(spark, root, table_glob)
    ) is not None:
        identities = identities.unionByName(
            checkpointed.dropna(), allowMissingColumns=True
        )
    latest = identities.groupBy(*IDENTITY_KEYS).agg(
        F.max("txn_version").alias("recorded_version")
    )
    return latest.withColumnRenamed("table_name", "table_key")


def apply_native_requests(
    requests: DataFrame, rows: DataFrame, root: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Apply write requests to native tables under `root` and return each request's `outcome`.

    A single join against the versions in the transaction logs determines which requests to accept.
    Their rows are committed once per table and identity, under its highest version, and once per
    table for requests without an identity. Tables are written concurrently.
    """
    spark = rows.sparkSession
    keys = ["table_key", "txn_app_id"]
    resolved = resolve_requests(requests).withColumn(
        "table_key", storage_key(F.col("table_name"))
    )
    joined = join_lookup(
        with_row_count(resolved, rows), read_recorded_versions(spark, root), keys
    )
    should_write = f"{IS_ACCEPTED} AND (recorded_version IS NULL OR recorded_version < txn_version)"
    outcomes = materialize(
        joined.selectExpr(
            "request_id",
            "table_name",
            *keys,
            "txn_version",
            f"if({should_write}, 'appended', 'skipped') AS outcome",
            f"if({should_write}, row_count, 0) AS rows_written",
        )
    )
    accepted = outcomes.filter("outcome = 'appended'")
    targets = accepted.select("request_id", *keys, "rows_written")
    routed = join_salted(rows, targets, ["request_id"], "rows_written")
    max_version = F.expr("max(if(txn_app_id IS NULL, NULL, txn_version)) AS version")
    # Sort once so that each commit reads only its own rows.
    with (
        materialized(routed.orderBy(*keys, F.spark_partition_id())) as staged,
        materialized(accepted.groupBy(*keys).agg(max_version)) as commits,
    ):

        def write_table(table_key: str) -> None:
            table = NativeTable(spark, f"{root}/{table_key}", table_format)
            in_table = F.col("table_key") == table_key
            for txn in commits.filter(in_table).toLocalIterator():
                txn_rows = staged.filter(
                    in_table & F.col("txn_app_id").eqNullSafe(txn.txn_app_id)
                )
                table.offer(
                    txn_rows.drop(*targets.columns), txn.txn_app_id, txn.version
                )

        tables = commits.select("table_key").distinct().collect()
        run_concurrently(
            spark, *(partial(write_table, table.table_key) for table in tables)
        )
    return outcomes.drop("table_key")
