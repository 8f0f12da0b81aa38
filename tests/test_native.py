"""Tests that transaction IDs are passed to a transactional table format as writer options.

No such format is installed for the tests. A fake data source writes a Delta-style transaction log,
skips versions that are already committed, and records the order IDs of each commit in that log.
"""

import json
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from landonce import (
    IdempotentWriter,
    NativeTable,
    OpenTable,
    Table,
    WriteResult,
    cli,
    copy_stream,
)
from landonce.cluster.tasks import ship_module_to_executors
from landonce.plans.appends import native_format_append
from landonce.streaming.runner import get_query_id
from landonce.tables.native import is_format_available
from tests import awkward_data
from tests.support import assert_rows


@dataclass
class OrderIdsCommitMessage(WriterCommitMessage):
    order_ids: list


class LoggingWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, rows):
        return OrderIdsCommitMessage([row.order_id for row in rows])

    def commit(self, messages):
        order_ids = sorted(
            order_id for message in messages for order_id in message.order_ids
        )
        commits = commits_of(self.options["path"])
        app_id = self.options.get("txnAppId")
        version = None if app_id is None else int(self.options["txnVersion"])
        if app_id is not None and any(
            app == app_id and txn_version >= version for app, txn_version, *_ in commits
        ):
            return
        actions = [
            {"commitInfo": {"noted": [app_id, version, *order_ids]}},
            {
                "add": {
                    "path": "part",
                    "stats": json.dumps({"numRecords": len(order_ids)}),
                }
            },
            {} if app_id is None else {"txn": {"appId": app_id, "version": version}},
        ]
        log_dir = Path(self.options["path"].removeprefix("file:"), "_delta_log")
        log_dir.mkdir(parents=True, exist_ok=True)
        (log_dir / f"{len(commits):020}.json").write_text(
            "\n".join(map(json.dumps, actions))
        )


class LoggingDataSource(DataSource):
    def writer(self, schema, overwrite):
        assert not overwrite
        return LoggingWriter(self.options)


@pytest.fixture(scope="module")
def stand_in(spark):
    ship_module_to_executors(commits_of)
    spark.dataSource.register(LoggingDataSource)
    return LoggingDataSource.name()


def commits_of(path):
    """Return an (app_id, version, *order_ids) tuple for each commit."""
    commit_files = sorted(
        Path(str(path).removeprefix("file:")).glob("_delta_log/*.json")
    )
    first_actions = (
        json.loads(file.read_text().splitlines()[0]) for file in commit_files
    )
    return [tuple(action["commitInfo"]["noted"]) for action in first_actions]


def test_detects_unavailable_format(spark):
    assert is_format_available(spark, "parquet")
    assert not is_format_available(spark, "no_such_format")


def test_writer_passes_app_id_and_batch_id(stand_in, orders, tmp_path):
    writer = IdempotentWriter("app", table_format=stand_in)
    table_path = tmp_path / "table"
    assert writer.append(
        orders("a", "b"), table_path, 7, task="day.zip/a.json"
    ) == WriteResult(1, 2, 0)
    assert writer.append(
        orders("c"), table_path, 7, task="day.zip/a.json"
    ) == WriteResult(0, 0, 0)
    assert commits_of(table_path) == [("app/day.zip/a.json", 7, "a", "b")]


def test_reads_txn_version_from_log_checkpoint(spark, tmp_path):
    (tmp_path / "_delta_log").mkdir()
    log_checkpoint = pa.table({"txn": [{"appId": "app", "version": 5}, None]})
    pq.write_table(log_checkpoint, tmp_path / f"_delta_log/{10:020}.checkpoint.parquet")
    table = NativeTable(spark, tmp_path)
    assert table.has_reached("app", 5) and not table.has_reached("app", 6)


def test_rejects_format_without_idempotent_writes(spark, orders, tmp_path):
    with pytest.raises(ValueError, match="keeps no identities"):
        NativeTable(spark, tmp_path / "table", "orc").offer(orders("a"), "app", 0)


def test_copy_passes_query_id_and_batch_id(spark, stand_in, orders, tmp_path):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("source", "copy", "checkpoint")
    )
    Table(spark, source).append(orders("a", "b"))
    assert cli.main(["copy", source, target, checkpoint, "--format", stand_in]) == 0
    assert commits_of(target) == [(get_query_id(spark, checkpoint), 0, "a", "b")]


def test_open_table_publishes_each_commit_once(spark, stand_in, orders, tmp_path):
    for order_id in "ab":
        OpenTable(spark, tmp_path, table_format=stand_in).append(orders(order_id))
    assert [commit[1:] for commit in commits_of(tmp_path / "data")] == [
        (0, "a"),
        (1, "b"),
    ]
    assert OpenTable(spark, tmp_path, table_format=stand_in).public_version() == 1


def test_copy_supports_native_table_source(spark, settings, orders, tmp_path):
    settings("spark.sql.streaming.schemaInference", "true")
    source = NativeTable(spark, tmp_path / "source", "parquet")
    source.append(orders("a"))
    target = Table(spark, tmp_path / "copy")
    copy_stream(source.read_stream(), target, tmp_path / "checkpoint").check()
    assert target.read().collect() == source.read().collect()


def test_requests_produce_one_commit_per_table_and_app_id(
    spark, stand_in, orders, tmp_path
):
    expected_outcomes = {
        (4, "t", "app", "x", 3): "appended",
        (0, "t", "app", "x", 1): "skipped",
        (1, "t", "app", "x", 2): "appended",
        (2, "t", "app", "x", 2): "skipped",
        (3, "t", None, "x", 5): "appended",
        (5, "t", "app", "x", None): "appended",
        (6, "u", "app", None, 0): "appended",
    }
    input_tables = {
        "write_requests": [(*request, None, None) for request in expected_outcomes],
        "write_rows": [(n, f"o-{n}", "someone", 1.5) for n in range(6)],
    }
    data_dir = awkward_data.write(tmp_path, input_tables)
    lake_dir = tmp_path / "lake"
    NativeTable(spark, lake_dir / "t", stand_in).offer(orders("old"), "app/x", 1)

    outcomes_df = native_format_append(spark, data_dir, stand_in, str(lake_dir))
    assert_rows(
        outcomes_df.select("request_id", "outcome", "rows_written", "table_format"),
        [
            (n, outcome, int(outcome == "appended" and n < 6), stand_in)
            for (n, *_), outcome in expected_outcomes.items()
        ],
    )
    assert Counter(commits_of(lake_dir / "t")) == Counter(
        [("app/x", 1, "old"), ("app/x", 3, "o-1", "o-4"), (None, None, "o-3", "o-5")]
    )
    assert commits_of(lake_dir / "u") == [("app", 0)]
