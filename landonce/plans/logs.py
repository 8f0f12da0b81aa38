"""Jobs that audit the commit logs, data files and copies of transactional tables."""

from pyspark.sql import DataFrame, SparkSession

from landonce.cluster.scratch import new_scratch_path
from landonce.operators import log_audit, snapshots
from landonce.operators.lineage import resolve_copy_lineage
from landonce.sources.inputs import read_input
from landonce.tables.resync import resync_copies
from landonce.tables.table import Table


def txn_action_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transaction identity recorded in each table's commit log, in log order."""
    return log_audit.identity_history(read_input(spark, data_dir, "log_files"))


def latest_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest committed version, or -1 if it has no commits."""
    catalog = read_input(spark, data_dir, "lake_tables")
    return log_audit.table_versions(read_input(spark, data_dir, "log_files"), catalog)


def latest_txn_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction version that a new write must exceed, per table and identity."""
    return log_audit.latest_identity_versions(read_input(spark, data_dir, "log_files"))


def commit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's growth per commit."""
    return log_audit.timeline(read_input(spark, data_dir, "log_files"))


def log_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log for missing or truncated commits, which let replays write duplicates."""
    return log_audit.integrity(read_input(spark, data_dir, "log_files"))


def txn_version_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes that committed even though their identity had already reached that version."""
    return log_audit.version_violations(read_input(spark, data_dir, "log_files"))


def unprotected_commit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appends committed without a transaction identity, per table."""
    return log_audit.unprotected_commits(read_input(spark, data_dir, "log_files"))


def committed_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each table's current snapshot, ignoring files left by crashes and compactions."""
    return snapshots.get_current_rows(*_read_log_and_data_files(spark, data_dir))


def orphan_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned or superseded data files, and committed files missing from storage."""
    return snapshots.audit_data_files(*_read_log_and_data_files(spark, data_dir))


def duplicate_commit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that appended duplicates of previously committed rows."""
    return snapshots.find_commits_with_duplicates(
        *_read_log_and_data_files(spark, data_dir)
    )


def table_copy_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and extra rows in each streaming copy relative to its source."""
    current_rows = snapshots.get_current_rows(
        *_read_log_and_data_files(spark, data_dir)
    )
    return snapshots.verify_copies(
        read_input(spark, data_dir, "lake_tables"), current_rows
    )


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's origin and how many downstream copies would inherit its duplicates."""
    return resolve_copy_lineage(read_input(spark, data_dir, "lake_tables"))


def table_copy_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each streaming copy from its origin and return the rows whose count changes."""
    catalog = read_input(spark, data_dir, "lake_tables")
    repaired_table = Table(spark, new_scratch_path(spark, "resync"))
    return resync_copies(
        catalog, *_read_log_and_data_files(spark, data_dir), repaired_table
    )


def _read_log_and_data_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "log_files"), read_input(
        spark, data_dir, "data_files"
    )
