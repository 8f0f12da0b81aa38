"""Jobs that load delivered zip archives into order tables.

Streaming jobs inject a crash just after the commit and then restart, which replays the
micro-batch. The result is read afterwards, so it reflects the state after recovery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize, materialized, new_scratch_path
from landonce.operators.deliveries import (
    first_delivery_ids,
    last_delivery_ids,
    select_deliveries,
)
from landonce.operators.joins import semi_join_selective
from landonce.operators.multisets import count_occurrences_per_side
from landonce.plans.drills import run_and_restart
from landonce.schemas import ORDER_SCHEMA, with_source
from landonce.sources.archives import unpack_archives
from landonce.sources.inputs import input_path, read_input, stream_input
from landonce.streaming import archive_ingest as ingest
from landonce.streaming import ingest_reports as reports
from landonce.streaming.corrections import CorrectionSink, corrected_table
from landonce.tables.archive_loads import (
    backfill_missing_sources,
    folder_batch_table,
    load_in_strict_order,
)
from landonce.tables.faults import CrashInjector
from landonce.tables.table import Table


def zip_ingest_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file exactly once, despite failures and redeliveries, and return the orders."""
    return _ingest(spark, data_dir, ingest.EXACTLY_ONCE).read()


def zip_ingest_plain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest without write identities and return the orders. Retries duplicate earlier files."""
    return _ingest(spark, data_dir, ingest.AT_LEAST_ONCE).read()


def zip_ingest_atomic_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically ingest only the first valid delivery of each path and return the orders."""
    return _ingest(spark, data_dir, ingest.WHOLE_ARCHIVES).read()


def zip_ingest_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file write in the exactly-once ingest was appended or skipped."""
    return reports.write_outcomes(_ingest(spark, data_dir, ingest.EXACTLY_ONCE))


def zip_ingest_writer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write identities that the exactly-once ingest records in the table's ledger."""
    return reports.read_recorded_identities(
        _ingest(spark, data_dir, ingest.EXACTLY_ONCE)
    )


def zip_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive member's outcome when invalid files are quarantined and loading continues."""
    return reports.member_dispositions(_ingest(spark, data_dir, ingest.WITH_QUARANTINE))


def zip_ingest_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rows of an at-least-once ingest, alongside their exactly-once counts."""
    scratch_dir = new_scratch_path(spark, "duplicate-check")
    plain_table = ingest.ingest_table(spark, f"{scratch_dir}/plain")
    idempotent_table = ingest.ingest_table(spark, f"{scratch_dir}/guarded")
    ingest.stream_archives(
        stream_input(spark, data_dir, "landing_files"),
        f"{scratch_dir}/checkpoint",
        ingest.ArchiveSink(plain_table, ingest.AT_LEAST_ONCE),
        ingest.ArchiveSink(idempotent_table, ingest.EXACTLY_ONCE),
    ).check()
    counts_df = count_occurrences_per_side(
        plain_table.read(), idempotent_table.read(), "plain_copies", "guarded_copies"
    )
    return counts_df.filter("plain_copies > 1")


def zip_ingest_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders after each redelivered file replaces its previously loaded rows."""
    scratch_dir = new_scratch_path(spark, "corrections")
    table = CrashInjector(after_commit=True).arm(
        corrected_table(spark, f"{scratch_dir}/orders")
    )
    deliveries_df = stream_input(spark, data_dir, "landing_files")
    checkpoint_dir = f"{scratch_dir}/checkpoint"
    run_and_restart(
        lambda: ingest.stream_archives(
            deliveries_df, checkpoint_dir, CorrectionSink(table)
        )
    )
    return table.read()


def zip_ingest_checkpoint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate checkpoint loss between the first and last deliveries and return the orders by run.

    The second stream restarts at batch 0 and relies on the table alone to tell what is committed.
    """
    scratch_dir = new_scratch_path(spark, "checkpoint-loss")
    table = ingest.ingest_table(spark, f"{scratch_dir}/orders")
    sink = ingest.ArchiveSink(table, ingest.EVERY_DELIVERY)
    landing_files = read_input(spark, data_dir, "landing_files")

    def run_ingest(run_no: int, delivery_ids_df: DataFrame) -> DataFrame:
        pending_ids_df = materialize(
            delivery_ids_df.join(sink.history(), "delivery_id", "left_anti")
        )
        deliveries_df = semi_join_selective(
            stream_input(spark, data_dir, "landing_files"), pending_ids_df
        )
        checkpoint_dir = f"{scratch_dir}/checkpoint-{run_no}"
        run_result = ingest.stream_archives(deliveries_df, checkpoint_dir, sink).check()
        commits = [
            commit
            for commit in table.commits()
            if commit.txn_app_id == run_result.query_id
        ]
        return table.read(commits).withColumn("run_no", F.lit(run_no))

    first_run_df = run_ingest(1, first_delivery_ids(landing_files))
    return first_run_df.union(run_ingest(2, last_delivery_ids(landing_files)))


def zip_ingest_failed_batch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each folder's first deliveries up to the first invalid file and return the partial table."""
    landing_files = read_input(spark, data_dir, "landing_files")
    table = folder_batch_table(
        spark, f"{new_scratch_path(spark, 'strict-order')}/orders"
    )
    archives_df = select_deliveries(landing_files, first_delivery_ids(landing_files))
    with materialized(unpack_archives(archives_df)) as entries_df:
        load_in_strict_order(entries_df, table, ingest.DEFAULT_APP_ID)
    return table.read()


def zip_backfill_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a backfill and its rerun add to a shallow clone of the stored orders.

    The clone references the existing data, so it is neither rewritten nor modified.
    """
    table = Table(spark, f"{new_scratch_path(spark, 'backfill')}/orders")
    table.link(input_path(data_dir, "stored_orders"), with_source(ORDER_SCHEMA))
    landing_files = read_input(spark, data_dir, "landing_files")
    archives_df = select_deliveries(landing_files, last_delivery_ids(landing_files))
    with materialized(unpack_archives(archives_df)) as entries_df:
        for _ in ("run", "rerun"):
            backfill_missing_sources(entries_df, table)
    return table.read(table.commits()[1:])


def _ingest(spark: SparkSession, data_dir: str, policy: ingest.IngestPolicy) -> Table:
    scratch_dir = new_scratch_path(spark, "zip-ingest")
    table = ingest.ingest_table(spark, f"{scratch_dir}/orders")
    # Without write identities a replay is not idempotent, so the stream stops without a crash.
    if policy.use_identities:
        CrashInjector(after_commit=True).arm(table)
    landing_dir = input_path(data_dir, "landing_files")
    checkpoint_dir = f"{scratch_dir}/checkpoint"
    run_and_restart(
        lambda: ingest.ingest_archives(
            spark, landing_dir, table, checkpoint_dir, policy
        )
    )
    return table
