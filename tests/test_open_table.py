"""Tests that OpenTable exposes all committed rows, and only those, to other query engines."""

import duckdb
import pytest

from landonce import OpenTable, Table, cli
from landonce.cluster import files
from landonce.tables.faults import CrashInjector, InjectedCrashError
from tests.support import make_document, order_ids, zip_bytes


def read_order_ids_with_duckdb(table_dir):
    paths = [str(path) for path in table_dir.glob("data/**/*.parquet")]
    rows = duckdb.read_parquet(paths).select("order_id").fetchall() if paths else []
    return sorted(order_id for (order_id,) in rows)


def test_uncommitted_and_replayed_writes_are_not_published(spark, orders, tmp_path):
    table = CrashInjector(after_commit=False).arm(OpenTable(spark, tmp_path))
    with pytest.raises(InjectedCrashError):
        table.append(orders("a"), "app", 0)
    assert (read_order_ids_with_duckdb(tmp_path), table.public_version()) == ([], -1)

    for version, order_id in (0, "a"), (0, "a"), (1, "b"):
        table.append(orders(order_id), "app", version)
    assert (read_order_ids_with_duckdb(tmp_path), table.public_version()) == (
        ["a", "b"],
        1,
    )
    assert (
        order_ids(table.read())
        == order_ids(Table(spark, tmp_path).read())
        == ["a", "b"]
    )


def test_retry_publishes_commit_left_unpublished_by_crash(
    spark, orders, tmp_path, monkeypatch
):
    def crash(*_):
        raise InjectedCrashError

    with monkeypatch.context() as patch, pytest.raises(InjectedCrashError):
        patch.setattr(files, "move", crash)
        OpenTable(spark, tmp_path).append(orders("a"), "app", 0)
    assert OpenTable(spark, tmp_path).append(orders("a"), "app", 0).outcome == "skipped"
    assert read_order_ids_with_duckdb(tmp_path) == ["a"]


def test_rejects_existing_table_not_written_in_open_format(spark, orders, tmp_path):
    Table(spark, tmp_path).append(orders("a"))
    with pytest.raises(ValueError, match="not written as parquet"):
        OpenTable(spark, tmp_path).append(orders("b"))


def test_cli_ingests_into_open_table(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/day.zip").write_bytes(
        zip_bytes({"a.json": make_document("a")})
    )
    paths = [str(tmp_path / name) for name in ("landing", "orders", "checkpoint")]
    assert cli.main(["ingest", *paths, "--format", "parquet"]) == 0
    assert read_order_ids_with_duckdb(tmp_path / "orders") == ["a"]
