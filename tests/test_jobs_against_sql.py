"""Test each job that has a SQL equivalent against its reference query."""

import pytest

from landonce.plans import (
    appends,
    appends_sql,
    landing,
    landing_sql,
    logs,
    logs_sql,
    orders,
    orders_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    landing.landing_folder_scan: landing_sql.CURRENT_ARCHIVES,
    landing.archive_name_collisions: landing_sql.NAME_COLLISIONS,
    appends.versioned_batch_append: appends_sql.APPENDED_ROWS,
    appends.append_progress_report: appends_sql.PROGRESS_PER_REQUEST,
    appends.schema_checked_append: appends_sql.SCHEMA_CHECKED_OUTCOMES,
    appends.append_resume_from_log: appends_sql.OUTCOMES_AFTER_TAKEOVER,
    appends.table_compaction: appends_sql.COMPACTED_TABLES,
    appends.append_crash_recovery: appends_sql.STATES_AFTER_CRASHES,
    appends.source_task_append: appends_sql.IDENTITY_PER_SOURCE,
    appends.native_format_append: appends_sql.OUTCOMES_WITHOUT_NATIVE_FORMAT,
    appends.write_outcome_forecast: appends_sql.FORECAST_OUTCOMES,
    appends.skipped_write_lost_rows: appends_sql.LOST_ROWS,
    appends.unstable_identity_report: appends_sql.DUPLICATE_APPENDS,
    appends.identity_collision_report: appends_sql.COLLIDING_IDENTITIES,
    appends.version_reset_episodes: appends_sql.VERSION_RESETS,
    logs.txn_action_history: logs_sql.IDENTITY_HISTORY,
    logs.latest_table_version: logs_sql.LATEST_VERSIONS,
    logs.latest_txn_per_app: logs_sql.LATEST_IDENTITY_VERSIONS,
    logs.commit_timeline: logs_sql.TIMELINE,
    logs.log_integrity_check: logs_sql.LOG_INTEGRITY,
    logs.txn_version_violations: logs_sql.VERSION_VIOLATIONS,
    logs.unprotected_commit_report: logs_sql.UNPROTECTED_COMMITS,
    logs.committed_snapshot_read: logs_sql.CURRENT_ROWS,
    logs.orphan_file_report: logs_sql.DATA_FILE_AUDIT,
    logs.duplicate_commit_attribution: logs_sql.COMMITS_WITH_DUPLICATES,
    logs.table_copy_verification: logs_sql.COPY_DIFFERENCES,
    logs.copy_lineage: logs_sql.LINEAGE,
    logs.table_copy_resync: logs_sql.RESYNC_CHANGES,
    orders.ordered_table_listing: orders_sql.RANKED_LISTING,
    orders.duplicate_row_report: orders_sql.DUPLICATE_ROWS,
    orders.duplicate_key_report: orders_sql.DUPLICATE_KEYS,
    orders.customer_overcount: orders_sql.CUSTOMER_OVERCOUNT,
    orders.replayed_source_report: orders_sql.REPLAYED_SOURCES,
    orders.replay_duplicate_repair: orders_sql.REPAIRED_ORDERS,
    orders.resent_source_groups: orders_sql.OVERLAPPING_SOURCES,
    runs.stream_run_failure_reasons: runs_sql.RUN_STATUSES,
    runs.stream_outages: runs_sql.OUTAGES,
    runs.checkpoint_reset_report: runs_sql.CHECKPOINT_RESETS,
    runs.restart_forecast: runs_sql.RESTART_VERDICTS,
    streams.table_copy_stream: streams_sql.COPIED_ORDERS,
    streams.distinct_copy_stream: streams_sql.DISTINCT_ORDERS,
    streams.committed_rows_stream: streams_sql.ROWS_PER_COMMIT,
    streams.multi_table_fanout_stream: streams_sql.ROUTED_EVENTS,
    streams.shared_table_two_streams: streams_sql.ORDERS_OF_BOTH_APPLICATIONS,
    streams.customer_totals_stream: streams_sql.CUSTOMER_TOTALS,
    streams.task_writer_stream_append: streams_sql.IDENTITY_STATES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job), EXPECTED_SQL_BY_JOB[job], data_dir)
