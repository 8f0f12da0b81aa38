"""Archive ingest with upsert semantics: a redelivered member replaces its previous rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.scratch import materialized
from landonce.functions.identity import build_identity
from landonce.functions.paths import source_name
from landonce.operators.joins import semi_join_unselective
from landonce.reporting import log_findings
from landonce.schemas import ORDER_SCHEMA, with_source
from landonce.sources.archives import (
    IS_VALID_MEMBER,
    HAS_RECORDS,
    MEMBER_KEYS,
    find_bad_files,
    explode_member_records,
)
from landonce.streaming.archive_ingest import DEFAULT_APP_ID
from landonce.streaming.ingest_reports import QUARANTINE
from landonce.tables.table import RETRACTED, PendingWrite, Table
from landonce.tables.writer import build_ledger_entries, with_recorded_version


def corrected_table(
    spark: SparkSession, path: str, record_schema: StructType = ORDER_SCHEMA
) -> Table:
    """Returns the target table of a `CorrectionSink`, which has an extra `delivery_id` column."""
    return Table(spark, path, with_source(record_schema).add("delivery_id", LongType()))


@dataclass(frozen=True)
class CorrectionSink:
    """Keeps the records from the latest valid delivery of each (path, member).

    The delivery id is used as the write version, so arrival order does not matter. Existing rows
    are not rewritten: the commit that adds a correction also retracts the superseded delivery, and
    readers filter out its rows until `compact` removes them permanently.
    """

    table: Table
    app_id: str = DEFAULT_APP_ID

    def has_batch(self, query_id: str, batch_id: int) -> bool:
        return self.table.has_reached(query_id, batch_id)

    def write(self, entries: DataFrame, query_id: str, batch_id: int) -> None:
        write = self.table.begin()
        run_concurrently(
            self.table.spark,
            partial(self._stage_corrections, write, entries),
            partial(write.stage, {QUARANTINE: find_bad_files(entries)}),
        )
        log_findings(
            write.staged(QUARANTINE), "files were passed over", write.folder(QUARANTINE)
        )
        write.commit(query_id, batch_id)

    def _stage_corrections(self, write: PendingWrite, entries: DataFrame) -> None:
        latest_versions = (
            entries.filter(IS_VALID_MEMBER)
            .groupBy(*MEMBER_KEYS)
            .agg(
                F.expr("max(delivery_id) AS delivery_id"),
                F.expr("max_by(record_count, delivery_id) AS row_count"),
            )
            .withColumn("txn_app_id", build_identity(F.lit(self.app_id), *MEMBER_KEYS))
        )
        newer_versions = with_recorded_version(
            latest_versions, self.table, MEMBER_KEYS
        ).filter("recorded_version IS NULL OR recorded_version < delivery_id")
        with materialized(newer_versions) as upserts:
            members = semi_join_unselective(
                entries.filter(HAS_RECORDS), upserts, ["delivery_id", *MEMBER_KEYS]
            )
            superseded = upserts.filter("recorded_version IS NOT NULL").select(
                F.col("recorded_version").alias("delivery_id"),
                source_name().alias("source"),
            )
            write.stage_writes(
                build_ledger_entries(
                    upserts.withColumnRenamed("delivery_id", "txn_version"), MEMBER_KEYS
                ),
                explode_member_records(members, "delivery_id"),
                None if superseded.isEmpty() else {RETRACTED: superseded},
            )
