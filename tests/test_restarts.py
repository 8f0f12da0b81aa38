"""Tests that replaying a batch after a pre- or post-commit crash matches a crash-free run."""

from functools import partial

import pytest

from landonce import (
    Table,
    TableGroup,
    document_table,
    ingest_archives,
    ingest_documents,
)
from landonce.cluster.concurrency import run_concurrently
from landonce.schemas import DETAILED_ORDER_SCHEMA
from landonce.settings import BROADCAST_BYTES_KEY
from landonce.sources.inputs import input_path, read_input, stream_input
from landonce.streaming import archive_ingest as ingest
from landonce.streaming.copies import copy_distinct, copy_logged_rows
from landonce.streaming.corrections import CorrectionSink, corrected_table
from landonce.streaming.multi_write import serve_requests
from landonce.tables.faults import CrashInjector, InjectedCrashError
from tests.support import list_scratch_folders


def archives(policy, spark, data_dir, path):
    table = ingest.ingest_table(spark, path)
    landing_path = input_path(data_dir, "landing_files")
    return table, lambda checkpoint: ingest_archives(
        spark, landing_path, table, checkpoint, policy
    )


def corrections(spark, data_dir, path):
    table = corrected_table(spark, path)
    stream = stream_input(spark, data_dir, "landing_files")
    return table, lambda checkpoint: ingest.stream_archives(
        stream, checkpoint, CorrectionSink(table)
    )


def documents(spark, data_dir, path):
    table = document_table(spark, path, DETAILED_ORDER_SCHEMA)
    stream = stream_input(spark, data_dir, "order_documents")
    return table, partial(
        ingest_documents, stream, table, record_schema=DETAILED_ORDER_SCHEMA
    )


def requests(spark, data_dir, path):
    tables = TableGroup(spark, path)
    read_rows = partial(read_input, spark, data_dir, "write_rows")
    stream = stream_input(spark, data_dir, "write_requests")
    return tables.store, partial(serve_requests, stream, read_rows, tables)


def distinct_copy(spark, data_dir, path):
    table = Table(spark, path)
    return table, partial(
        copy_distinct, stream_input(spark, data_dir, "stored_orders"), table
    )


def logged_rows(spark, data_dir, path):
    table = Table(spark, path)
    read_data_files = partial(read_input, spark, data_dir, "data_files")
    stream = stream_input(spark, data_dir, "log_files")
    return table, partial(copy_logged_rows, stream, read_data_files, table)


STREAMS = {
    "exactly once": partial(archives, ingest.EXACTLY_ONCE),
    "at least once": partial(archives, ingest.AT_LEAST_ONCE),
    "whole archives": partial(archives, ingest.WHOLE_ARCHIVES),
    "quarantine": partial(archives, ingest.WITH_QUARANTINE),
    "corrections": corrections,
    "documents": documents,
    "requests": requests,
    "distinct copy": distinct_copy,
    "logged rows": logged_rows,
}


@pytest.mark.parametrize("build", STREAMS.values(), ids=STREAMS)
def test_replay_is_idempotent_and_cleans_up_scratch(
    spark, settings, awkward_dir, tmp_path, build
):
    def run_and_collect_datasets(name, *injectors):
        table, run = build(spark, awkward_dir, tmp_path / name)
        checkpoint = tmp_path / f"{name}-checkpoint"
        for injector in injectors:
            injector.arm(table)
            failed_run = run(checkpoint)
            assert isinstance(
                failed_run.error, InjectedCrashError
            ) and failed_run.batch_ids == (0,)
        assert run(checkpoint).check().batch_ids == (0,)
        datasets = {dataset for commit in table.commits() for dataset in commit.schemas}
        return {
            dataset: sorted(map(repr, table.read_dataset(dataset).collect()))
            for dataset in datasets
        }

    settings(BROADCAST_BYTES_KEY, "0")
    scratch_before = list_scratch_folders(spark)
    baseline, recovered = run_concurrently(
        spark,
        partial(run_and_collect_datasets, "undisturbed"),
        partial(
            run_and_collect_datasets,
            "crashed",
            CrashInjector(after_commit=False),
            CrashInjector(after_commit=True),
        ),
    )
    assert baseline["rows"] and recovered == baseline
    assert list_scratch_folders(spark) == scratch_before
