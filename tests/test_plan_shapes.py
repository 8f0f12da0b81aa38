"""Tests for physical plan properties that drive job cost: pruning and shuffle counts."""

import re

import pytest

from landonce import TableGroup
from landonce.plans import appends, landing, logs, orders, runs
from landonce.sources.inputs import read_input
from tests.support import physical_plan

PRUNED_COLUMNS = {
    landing.landing_folder_scan: "content",
    logs.latest_table_version: "content",
    appends.write_outcome_forecast: "declared_columns",
    appends.version_reset_episodes: "customer",
    runs.checkpoint_reset_report: "error_text",
}

KEYED_SHUFFLE_COUNTS = {
    landing.archive_preflight_check: 0,
    landing.json_document_validation: 0,
    landing.member_size_quantiles: 0,
    orders.duplicate_rate_estimate: 0,
    orders.duplicate_row_report: 1,
    appends.write_outcome_forecast: 1,
    logs.latest_txn_per_app: 1,
    runs.stream_run_failure_reasons: 1,
    orders.duplicate_key_report: 2,
}


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", PRUNED_COLUMNS, ids=name_of)
def test_wide_columns_are_pruned(spark, awkward_dir, job):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", physical_plan(job(spark, awkward_dir))
    )
    assert read_schemas
    assert not any(PRUNED_COLUMNS[job] in schema for schema in read_schemas)


@pytest.mark.parametrize("job", KEYED_SHUFFLE_COUNTS, ids=name_of)
def test_keyed_shuffle_count(spark, awkward_dir, job):
    assert (
        physical_plan(job(spark, awkward_dir)).count("hashpartitioning")
        == KEYED_SHUFFLE_COUNTS[job]
    )


def test_reading_one_table_from_group_prunes_partitions(spark, awkward_dir, tmp_path):
    tables = TableGroup(spark, tmp_path / "tables")
    requests_df = read_input(spark, awkward_dir, "write_requests")
    tables.apply(requests_df, read_input(spark, awkward_dir, "write_rows"))
    assert re.search(
        r"PartitionFilters: .*table_key#\d+ = hot", physical_plan(tables.read("hot"))
    )
