"""Streams zip archives of JSON files into a table, ingesting each member exactly once.

Each micro-batch is unpacked once on the executors, and joins determine which members to write. Its
rows, write identities and reports (see `ingest_reports`) are then committed atomically.

All state lives in the table, so losing the checkpoint causes reprocessing but no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landonce.cluster import files
from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.scratch import materialize
from landonce.functions.paths import is_archive
from landonce.operators.deliveries import (
    get_delivery_outcomes,
    drop_ignored,
    get_path_completions,
)
from landonce.operators.joins import semi_join_selective, semi_join_unselective
from landonce.reporting import log_findings
from landonce.schemas import INPUT_TABLES, ORDER_SCHEMA, with_source
from landonce.sources.archives import (
    DELIVERY_KEYS,
    IS_VALID_MEMBER,
    HAS_RECORDS,
    IS_LEADING_MEMBER,
    MEMBER_KEYS,
    IS_VALID_ARCHIVE,
    IS_SUMMARY,
    find_bad_files,
    explode_member_records,
    unpack_archives,
)
from landonce.sources.inputs import stream_parquet
from landonce.sources.json_values import build_converter
from landonce.streaming.id_order import run_in_id_order
from landonce.streaming.ingest_reports import (
    DELIVERIES,
    QUARANTINE,
    read_report,
    get_report_columns,
)
from landonce.streaming.runner import RunResult
from landonce.tables.late_arrivals import report_late_arrivals
from landonce.tables.open_table import OpenTable
from landonce.tables.table import LEDGER, PendingWrite, Table
from landonce.tables.writer import IdempotentWriter, stage_without_identities

DEFAULT_APP_ID = "zip-ingest"


class OnBadMember(StrEnum):
    """How to handle an archive that contains an invalid member."""

    STOP = "stop"  # write the members before it; later members wait until the archive is repaired
    REFUSE = "refuse"  # reject the whole archive, which is a single write with a single identity
    QUARANTINE = "quarantine"  # write all valid members


# Per mode: a filter that selects one entry per write, and the key columns that identify a write.
_WRITE_RULES = {
    OnBadMember.STOP: (IS_LEADING_MEMBER, MEMBER_KEYS),
    OnBadMember.REFUSE: (IS_VALID_ARCHIVE, ["path"]),
    OnBadMember.QUARANTINE: (IS_VALID_MEMBER, MEMBER_KEYS),
}


@dataclass(frozen=True)
class IngestPolicy:
    """Error handling and deduplication settings for an ingest.

    With `reopen_completed`, deliveries to a completed path are still processed and may add members.
    Without `use_identities`, the ingest is at-least-once: retrying an archive appends its
    previously written members again.

    REFUSE tracks identities per archive and the other modes per member, so a table cannot switch
    between the two.
    """

    on_bad_member: OnBadMember = OnBadMember.STOP
    reopen_completed: bool = False
    use_identities: bool = True


EXACTLY_ONCE = IngestPolicy()
AT_LEAST_ONCE = IngestPolicy(use_identities=False)
WHOLE_ARCHIVES = IngestPolicy(OnBadMember.REFUSE)
WITH_QUARANTINE = IngestPolicy(OnBadMember.QUARANTINE, reopen_completed=True)
EVERY_DELIVERY = IngestPolicy(reopen_completed=True)


class EntrySink(Protocol):
    """A sink for the entries that `unpack_archives` produces from each micro-batch."""

    def has_batch(self, query_id: str, batch_id: int) -> bool:
        """Returns whether the batch is already committed, so a replay can skip unpacking it."""

    def write(self, entries: DataFrame, query_id: str, batch_id: int) -> None:
        """Commits the batch."""


def ingest_archives(
    spark: SparkSession,
    input_path: str,
    table: Table | str,
    checkpoint: str,
    policy: IngestPolicy = EXACTLY_ONCE,
    app_id: str = DEFAULT_APP_ID,
    record_schema: StructType = ORDER_SCHEMA,
    member_glob: str = "*",
    max_deliveries_per_commit: int | None = None,
) -> RunResult:
    """Ingests new deliveries from a Parquet table with the `landing_files` schema, then stops.

    A failed delivery does not fail the run. It is reported, and its path stays open for redelivery.

    Deliveries are applied in `delivery_id` order, regardless of file layout or how a backlog is
    split. A delivery that arrives after a higher id was committed for its path is processed on
    arrival and listed in the `late` report.
    """
    deliveries = stream_parquet(spark, input_path, INPUT_TABLES["landing_files"])
    sink = ArchiveSink(ingest_table(spark, table, record_schema), policy, app_id)
    if not files.exists(spark, checkpoint):
        deliveries = sink.unhandled(deliveries)
    return stream_archives(
        deliveries,
        checkpoint,
        sink,
        record_schema=record_schema,
        member_glob=member_glob,
        max_deliveries_per_commit=max_deliveries_per_commit,
    )


def stream_archives(
    deliveries: DataFrame,
    checkpoint: str,
    *sinks: EntrySink,
    record_schema: StructType = ORDER_SCHEMA,
    member_glob: str = "*",
    max_deliveries_per_commit: int | None = None,
) -> RunResult:
    """Unpacks a stream of (delivery_id, path, content) once and writes it to every sink."""
    spark = deliveries.sparkSession

    def process_batch(batch: DataFrame, query_id: str, batch_id: int) -> None:
        if pending_sinks := [
            sink for sink in sinks if not sink.has_batch(query_id, batch_id)
        ]:
            entries = materialize(unpack_archives(batch, record_schema, member_glob))
            writes = (
                partial(sink.write, entries, query_id, batch_id)
                for sink in pending_sinks
            )
            run_concurrently(spark, *writes)

    archives = deliveries.filter(is_archive()).select(*DELIVERY_KEYS, "content")
    return run_in_id_order(
        archives, "delivery_id", process_batch, checkpoint, max_deliveries_per_commit
    )


def ingest_table(
    spark: SparkSession,
    table: Table | str,
    record_schema: StructType = ORDER_SCHEMA,
    open_format: str | None = None,
) -> Table:
    """Returns the target table of an ingest, with the record fields plus a `source` column.

    A path is opened as a `Table` or, with `open_format`, as an `OpenTable` that other engines can
    read. Raises if `record_schema` is not supported for parsing documents.
    """
    build_converter(record_schema)
    if isinstance(table, Table):
        return table
    if open_format is not None:
        return OpenTable(spark, table, with_source(record_schema), open_format)
    return Table(spark, table, with_source(record_schema))


@dataclass(frozen=True)
class ArchiveSink:
    """An `EntrySink` that appends to a table according to an `IngestPolicy`.

    Sinks with different app ids can share a table, even if their paths and delivery ids overlap.
    With `paths_repeat=False`, each batch must contain one delivery per path, with an id that is new
    to the table. This avoids the shuffle that finds each member's first delivery and the lookup of
    already processed deliveries.
    """

    table: Table
    policy: IngestPolicy = EXACTLY_ONCE
    app_id: str = DEFAULT_APP_ID
    paths_repeat: bool = True

    def has_batch(self, query_id: str, batch_id: int) -> bool:
        return self.policy.use_identities and self.table.has_reached(query_id, batch_id)

    def write(self, entries: DataFrame, query_id: str, batch_id: int) -> None:
        write = self.table.begin()
        self.stage(write, entries, batch_id)
        self.commit(write, query_id, batch_id)

    def history(self) -> DataFrame:
        """Returns the table's deliveries report, filtered to this sink's app id."""
        return read_report(self.table, DELIVERIES).filter(
            F.col("app_id") == self.app_id
        )

    def unhandled(self, deliveries: DataFrame) -> DataFrame:
        """Returns the deliveries that are not yet in this sink's history.

        A stream with a new checkpoint rereads the entire input. This avoids unpacking it again.
        """
        if not self.table.holds(DELIVERIES):
            return deliveries
        return deliveries.join(self.history(), DELIVERY_KEYS, "left_anti")

    def stage(
        self, write: PendingWrite, entries: DataFrame, batch_id: int
    ) -> list[str]:
        """Stages a batch's rows, identities and reports. Logs and returns its first failures."""
        self._require_same_identities()
        needs_history = self.paths_repeat or not self.policy.reopen_completed
        if not (needs_history and self.table.holds(DELIVERIES)):
            return self._stage_new(write, entries, None, batch_id)
        paths = materialize(entries.filter(IS_SUMMARY).select("path").distinct())
        prior_deliveries = materialize(
            semi_join_selective(self.history().select(*DELIVERY_KEYS, "status"), paths)
        )
        # A new checkpoint replays deliveries that have already been processed.
        new_entries = entries.join(prior_deliveries, DELIVERY_KEYS, "left_anti")
        if self.paths_repeat:
            report_late_arrivals(
                write,
                new_entries.filter(IS_SUMMARY),
                prior_deliveries,
                ["path"],
                "delivery_id",
            )
        return self._stage_new(
            write,
            new_entries,
            prior_deliveries.filter("status = 'completed'"),
            batch_id,
        )

    def commit(self, write: PendingWrite, query_id: str, batch_id: int) -> None:
        """Commits a staged batch, recording it as complete if the policy uses identities."""
        if self.policy.use_identities:
            write.commit(query_id, batch_id)
        else:
            write.commit()

    def _require_same_identities(self) -> None:
        """Rejects a switch between member and archive identities, which would duplicate rows."""
        ingest_commits = [
            c for c in self.table.commits() if {DELIVERIES, LEDGER} <= c.schemas.keys()
        ]
        if ingest_commits:
            keyed_by_member = (
                "member_name"
                in StructType.fromJson(ingest_commits[-1].schemas[LEDGER]).names
            )
            if keyed_by_member == (self.policy.on_bad_member == OnBadMember.REFUSE):
                granularity = "members" if keyed_by_member else "whole archives"
                raise ValueError(
                    f"{self.table.path} identifies {granularity}, and this policy does not"
                )

    def _stage_new(
        self,
        write: PendingWrite,
        entries: DataFrame,
        completed_paths: DataFrame | None,
        batch_id: int,
    ) -> list[str]:
        reopen_completed = self.policy.reopen_completed
        completions = (
            None if reopen_completed else get_path_completions(entries, completed_paths)
        )
        _, failures = run_concurrently(
            self.table.spark,
            partial(self._stage_writes, write, entries, completions, batch_id),
            partial(self._stage_reports, write, entries, completions, batch_id),
        )
        return failures

    def _stage_writes(
        self,
        write: PendingWrite,
        entries: DataFrame,
        completions: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Selects the writes to stage using only names and counts, then reads the records once."""
        write_filter, key_columns = _WRITE_RULES[self.policy.on_bad_member]
        candidates = entries.filter(write_filter).selectExpr(
            *DELIVERY_KEYS,
            "member_name",
            "coalesce(record_count, summary.record_count) AS row_count",
        )
        exclude_ignored = partial(drop_ignored, completions=completions)

        def get_rows(accepted: DataFrame) -> DataFrame:
            members = entries.filter(HAS_RECORDS)
            return explode_member_records(
                semi_join_unselective(members, accepted, ["delivery_id", *key_columns])
            )

        if self.policy.use_identities:
            writer = IdempotentWriter(self.app_id, once=True)
            attempt_column = "delivery_id" if self.paths_repeat else None
            # Ignored deliveries sort after all attempts for their path and never supersede a write,
            # so they can be filtered out last. This lets the two lookups run concurrently.
            writer.stage_tasks(
                candidates,
                get_rows,
                write,
                batch_id,
                key_columns,
                attempt_column,
                screen=exclude_ignored,
            )
        else:
            stage_without_identities(
                exclude_ignored(candidates), get_rows, write, key_columns
            )

    def _stage_reports(
        self,
        write: PendingWrite,
        entries: DataFrame,
        completions: DataFrame | None,
        batch_id: int,
    ) -> list[str]:
        deliveries = get_delivery_outcomes(entries, completions).withColumns(
            {"app_id": F.lit(self.app_id), "batch_id": F.lit(batch_id).cast("long")}
        )
        write.stage(
            {DELIVERIES: deliveries.selectExpr(*get_report_columns(DELIVERIES))}
        )
        if self.policy.on_bad_member != OnBadMember.STOP:
            write.stage(
                {QUARANTINE: drop_ignored(find_bad_files(entries), completions)}
            )
        failed = write.staged(DELIVERIES).filter("status = 'failed'")
        reasons = failed.select("path", "first_bad_member", "reason")
        return log_findings(reasons, "deliveries failed", write.folder(DELIVERIES))
