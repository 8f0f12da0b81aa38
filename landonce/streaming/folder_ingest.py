"""Ingests a landing folder on a file system, where senders repair an archive by overwriting it.

A checkpointed stream reads each path once, so a batch containing an invalid archive must not be
acknowledged. Instead, it commits what it can and then fails. A restart replays the same batch
against the current files and skips members that were already written. Only archives that failed or
have since changed are unpacked again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.scratch import materialize, scratch_scope
from landonce.operators.joins import hint_shuffle_join, semi_join_selective
from landonce.reporting import log_findings
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.archives import (
    DELIVERY_KEYS,
    IS_VALID_ARCHIVE,
    IS_SUMMARY,
    unpack_archives,
)
from landonce.sources.indexed_folder import open_landing
from landonce.sources.landing_folder import LandingFolder
from landonce.streaming.archive_ingest import (
    DEFAULT_APP_ID,
    EVERY_DELIVERY,
    ArchiveSink,
    IngestPolicy,
    OnBadMember,
    ingest_table,
)
from landonce.streaming.ingest_reports import ABSENT, DELIVERIES, read_report
from landonce.streaming.runner import RunResult, get_query_id, run_available
from landonce.tables.markers import Commit
from landonce.tables.table import PendingWrite, Table

# Dataset of entries from attempts that had failures. Includes file stamps but no records.
_SEEN = "seen"

_EMPTY_OR_MISSING_MESSAGE = "the file is empty or gone"


class BadArchiveError(ValueError):
    """Raised when a micro-batch contains archives that must be repaired or withdrawn."""


def ingest_folder(
    spark: SparkSession,
    landing: LandingFolder | str,
    table: Table | str,
    checkpoint: str,
    policy: IngestPolicy = EVERY_DELIVERY,
    app_id: str = DEFAULT_APP_ID,
    record_schema: StructType = ORDER_SCHEMA,
    member_glob: str = "*",
) -> RunResult:
    """Ingests new archives from a landing folder, then stops.

    An invalid archive fails the run with `BadArchiveError`, unless the policy quarantines it. In
    that case, each run ends by reloading any quarantined archives that have since been overwritten,
    using batch id -1.

    Files have no ids, so `delivery_id` in the reports is the attempt number, starting at 1.
    """
    landing = landing if isinstance(landing, LandingFolder) else LandingFolder(landing)
    sink = ArchiveSink(
        ingest_table(spark, table, record_schema), policy, app_id, paths_repeat=False
    )
    landing = open_landing(spark, landing, checkpoint)
    unpack = partial(
        unpack_archives,
        record_schema=record_schema,
        member_glob=member_glob,
        is_spread=landing.is_spread,
    )
    ingest = _FolderIngest(spark, landing, sink, str(checkpoint), unpack)
    archives = landing.stream(spark).select("path", "stamp", "content")
    run = run_available(archives, ingest.load_batch, checkpoint)
    if run.error is None and ingest.quarantines and sink.table.holds(_SEEN):
        with scratch_scope():
            ingest.load_repairs()
    return run


@dataclass(frozen=True)
class _FolderIngest:
    spark: SparkSession
    landing: LandingFolder
    sink: ArchiveSink
    checkpoint: str
    unpack: Callable[..., DataFrame]

    @property
    def quarantines(self) -> bool:
        return self.sink.policy.on_bad_member == OnBadMember.QUARANTINE

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Runs a single attempt to load a micro-batch."""
        sink = self.sink
        query_id = get_query_id(self.spark, self.checkpoint)
        write = sink.table.begin()
        if sink.has_batch(query_id, batch_id):
            return
        attempt = _next_attempt(sink.table)
        failure_identity = (f"{query_id}/failed", batch_id)
        planned = self.landing.planned_paths(self.spark, self.checkpoint, batch_id)
        failed_attempts = [
            c
            for c in sink.table.commits()
            if (c.txn_app_id, c.txn_version) == failure_identity
        ]
        if failed_attempts and sink.policy.use_identities:
            batch_entries = self._entries_of_replay(
                batch, attempt, planned, failed_attempts[-1]
            )
        else:
            batch_entries = self._entries(batch, attempt)
        planned = planned.withColumn("delivery_id", attempt)
        entries = _report_absent_files(
            write, self.landing, planned, batch_entries, sink.history()
        )
        if failures := sink.stage(write, entries, batch_id):
            self._remember(write, entries)
        if failures and not self.quarantines:
            write.commit(*failure_identity)
            raise BadArchiveError(
                f"micro-batch {batch_id} has bad archives, such as {failures[0]}"
            )
        sink.commit(write, query_id, batch_id)

    def load_repairs(self) -> None:
        """Reloads any archives that were invalid on their last attempt and have since changed."""
        table = self.sink.table
        archives = self.landing.stamps(self.spark)
        write = table.begin()
        summaries = (
            table.read_dataset(_SEEN)
            .filter(F.col("app_id") == self.sink.app_id)
            .filter(IS_SUMMARY)
        )
        latest_state_expr = f"max_by(struct(stamp, ({IS_VALID_ARCHIVE}) IS TRUE AS sound), delivery_id) AS last"
        invalid = (
            summaries.groupBy("path")
            .agg(F.expr(latest_state_expr))
            .filter("NOT last.sound")
        )
        candidates = hint_shuffle_join(archives).join(
            hint_shuffle_join(invalid), "path"
        )
        changed = materialize(
            candidates.filter("NOT stamp <=> last.stamp").select(*archives.columns)
        )
        if changed.isEmpty():
            return
        entries = self._entries(self.landing.read_some(changed), _next_attempt(table))
        self.sink.stage(write, entries, batch_id=-1)
        self._remember(write, entries)
        write.commit()

    def _entries(self, archives: DataFrame, attempt: Column) -> DataFrame:
        return materialize(
            self.unpack(archives.withColumn("delivery_id", attempt), keep=["stamp"])
        )

    def _entries_of_replay(
        self,
        batch: DataFrame,
        attempt: Column,
        planned: DataFrame,
        last_attempt: Commit,
    ) -> DataFrame:
        """Returns the entries of a replayed batch, reusing those of valid, unchanged archives.

        Those archives are already fully written, so they do not need to be unpacked again.
        """
        prior_entries = self.sink.table.read_dataset(
            _SEEN, commits=[last_attempt]
        ).drop("app_id")
        listing = self.landing.stamps(self.spark).select("path", "stamp")
        valid_archives = hint_shuffle_join(prior_entries.filter(IS_VALID_ARCHIVE))
        unchanged = hint_shuffle_join(
            listing.join(valid_archives, listing.columns, "left_semi")
        )
        pending_paths = materialize(
            planned.select("path").join(unchanged, "path", "left_anti")
        )
        reused = prior_entries.join(
            hint_shuffle_join(pending_paths), "path", "left_anti"
        ).withColumn("delivery_id", attempt)
        unpacked, reused = run_concurrently(
            self.spark,
            partial(self._entries, semi_join_selective(batch, pending_paths), attempt),
            partial(materialize, reused),
        )
        return unpacked.unionByName(reused, allowMissingColumns=True)

    def _remember(self, write: PendingWrite, entries: DataFrame) -> None:
        entries_to_save = entries.filter(
            IS_SUMMARY if self.quarantines else "member_no IS NOT NULL"
        )
        write.stage(
            {
                _SEEN: entries_to_save.drop("records").withColumn(
                    "app_id", F.lit(self.sink.app_id)
                )
            }
        )


def _next_attempt(table: Table) -> Column:
    max_delivery_id = None
    if table.holds(DELIVERIES):
        max_delivery_id = (
            read_report(table, DELIVERIES).agg(F.max("delivery_id")).first()[0]
        )
    return F.lit((max_delivery_id or 0) + 1).cast("long")


def _report_absent_files(
    write: PendingWrite,
    landing: LandingFolder,
    planned: DataFrame,
    entries: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Reports planned files that were empty or missing, which Spark silently skips.

    A file that previously failed is treated as withdrawn and logged as a warning. A file that may
    still be uploading is marked `awaited` and added to the returned entries as an unreadable archive.
    """
    unread = planned.join(
        hint_shuffle_join(entries.filter(IS_SUMMARY).select("path")),
        "path",
        "left_anti",
    )
    if unread.isEmpty():
        return entries
    with_history = materialize(
        unread.join(
            hint_shuffle_join(_get_latest_attempts(history, planned)), "path", "left"
        )
    )
    awaited_expr = "last_id IS NULL"
    if not with_history.filter("was_empty").isEmpty():
        # A directory listing is the only way to distinguish a still-empty file from a deleted one.
        listing = landing.locations(write.table.spark).withColumn("listed", F.lit(True))
        with_history = with_history.join(hint_shuffle_join(listing), "location", "left")
        awaited_expr += " OR (was_empty AND listed) IS TRUE"
    report = with_history.selectExpr(
        *DELIVERY_KEYS,
        f"{awaited_expr} AS awaited",
        "if(last_failed AND NOT awaited, last_id, NULL) AS withdrawn_delivery_id",
    )
    write.stage({ABSENT: report})
    absent = write.staged(ABSENT)
    withdrawn = absent.filter("withdrawn_delivery_id IS NOT NULL").select("path")
    log_findings(
        withdrawn, "failed archives are gone, unrepaired", write.folder(ABSENT)
    )
    unreadable = absent.filter("awaited").selectExpr(
        *DELIVERY_KEYS,
        "0L AS member_no",
        "'unreadable_archive' AS problem",
        f"'{_EMPTY_OR_MISSING_MESSAGE}' AS detail",
    )
    return entries.unionByName(unreadable, allowMissingColumns=True)


def _get_latest_attempts(history: DataFrame, planned: DataFrame) -> DataFrame:
    return (
        history.join(hint_shuffle_join(planned), "path", "left_semi")
        .groupBy("path")
        .agg(
            F.expr("max(delivery_id) AS last_id"),
            F.expr("max_by(status = 'failed', delivery_id) AS last_failed"),
            F.expr(
                f"max_by(endswith(reason, '{_EMPTY_OR_MISSING_MESSAGE}'), delivery_id) AS was_empty"
            ),
        )
    )
