"""Test jobs with no SQL equivalent against a sequential reference model or error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from landonce.plans import ingest, landing, orders, streams
from tests import ingest_model as model
from tests.support import assert_rows, run_sql, to_tuples

MODELLED_JOBS = [
    ingest.zip_ingest_exactly_once,
    ingest.zip_ingest_plain_append,
    ingest.zip_ingest_atomic_archives,
    ingest.zip_ingest_write_outcomes,
    ingest.zip_ingest_writer_identities,
    ingest.zip_ingest_quarantine,
    ingest.zip_ingest_duplicate_check,
    ingest.zip_ingest_apply_corrections,
    ingest.zip_ingest_checkpoint_loss,
    ingest.zip_ingest_failed_batch_state,
    ingest.zip_backfill_existing_table,
    landing.zip_member_unpack,
    landing.archive_preflight_check,
    landing.zip_ingest_delivery_status,
    landing.stuck_archive_report,
    landing.resent_member_report,
    landing.lost_correction_report,
    landing.landing_table_reconciliation,
    landing.json_record_parse,
    landing.json_field_drift,
    streams.declared_schema_ingest,
]


@pytest.mark.parametrize("job", MODELLED_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_model(result_of, data_dir, job):
    assert_rows(result_of(job), getattr(model, job.__name__)(data_dir))


def test_document_validation_matches_reference_model(spark, data_dir):
    validation_df = landing.json_document_validation(spark, data_dir)
    records_by_id = {
        row[0]: model.parse_records(row[2])
        for row in model.table(data_dir, "order_documents")
    }
    assert_rows(
        validation_df.selectExpr("document_id", "verdict = 'ok'", "record_count"),
        [
            (doc_id, records is not None, None if records is None else len(records))
            for doc_id, records in records_by_id.items()
        ],
    )


def test_member_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    members = [
        member for archive in model.archives(data_dir) for member in archive.members
    ]
    sizes = sorted(
        len(member.payload) for member in members if member.payload is not None
    )
    rows = landing.member_size_quantiles(spark, data_dir).collect()
    assert [row.percentile for row in rows] == ([50, 90, 99] if sizes else [])
    for row in rows:
        assert (row.member_count, row.largest_bytes) == (len(sizes), sizes[-1])
        min_rank = bisect_left(sizes, row.member_bytes) + 1
        max_rank = bisect_right(sizes, row.member_bytes)
        tolerance = 0.005 * len(sizes) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sizes) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_duplicate_rate_estimates_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """SELECT count(*), count(DISTINCT stored_orders), count(DISTINCT order_id),
                   count(DISTINCT source) FROM stored_orders"""
    [(total_rows, *distinct_counts)] = to_tuples(run_sql(exact_counts_sql, data_dir))
    [row] = orders.duplicate_rate_estimate(spark, data_dir).collect()
    assert row.total_rows == total_rows
    assert list(row[1:4]) == pytest.approx(distinct_counts, rel=0.03, abs=2)
    assert row.surplus_share == (
        1 - row.distinct_rows / total_rows if total_rows else 0
    )
