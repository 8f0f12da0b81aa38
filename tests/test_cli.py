"""Test the CLI commands as a scheduler would invoke them."""

import json

import pytest

from landonce import cli
from landonce.sources.commit_log import LOG_FOLDER
from landonce.sources.inputs import input_path
from tests import ingest_model as model
from tests.support import assert_rows, make_document, order_ids, zip_bytes


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out

    return run_command


def test_ingest_fails_until_archive_is_repaired(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = tmp_path / "orders"
    landing_dir.mkdir()
    ingest_args = "ingest", landing_dir, table_path, tmp_path / "checkpoint"

    # The truncated document is synthetic test data.
    (landing_dir / "day.zip").write_bytes(
        zip_bytes({"a.json": make_document("a"), "b.json": "[{"})
    )
    exit_code, output = run(*ingest_args)
    assert exit_code == 1 and "b.json" in output

    (landing_dir / "day.zip").write_bytes(
        zip_bytes({"a.json": make_document("a"), "b.json": make_document("b")})
    )
    assert run(*ingest_args)[0] == 0
    assert "zip-ingest/day.zip/b.json" in run("show", table_path, "identities")[1]
    assert "skipped" in run("show", table_path, "outcomes")[1]
    views = (
        "duplicates",
        "commits",
        "latest-versions",
        "deliveries",
        "quarantine",
        "withdrawn",
    )
    for view in views:
        assert run("show", table_path, view)[0] == 0

    run(
        "show",
        table_path,
        "--order-by",
        "source",
        "order_id",
        "--output",
        tmp_path / "listing",
    )
    assert order_ids(spark.read.parquet(str(tmp_path / "listing"))) == ["a", "b"]


def test_ingest_deliveries_applies_bad_member_policy(spark, run, awkward_dir, tmp_path):
    paths = (
        input_path(awkward_dir, "landing_files"),
        tmp_path / "orders",
        tmp_path / "checkpoint",
    )
    assert run("ingest-deliveries", *paths, "--on-bad-member", "refuse")[0] == 0
    run("show", tmp_path / "orders", "--output", tmp_path / "rows")
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    assert_rows(stored_df, model.zip_ingest_atomic_archives(awkward_dir))


def test_append_copy_and_compact(run, orders, tmp_path):
    orders("first-order").write.parquet(str(tmp_path / "input"))
    append_args = (
        "append",
        tmp_path / "input",
        tmp_path / "orders",
        "--app-id",
        "app",
        "--version",
        0,
    )
    assert run(*append_args) == (0, "appended: 1 rows, table version 0\n")
    assert run(*append_args) == (0, "skipped: 0 rows, table version 0\n")
    assert (
        run("copy", tmp_path / "orders", tmp_path / "copy", tmp_path / "checkpoint")[0]
        == 0
    )
    assert run("compact", tmp_path / "copy", tmp_path / "compacted")[0] == 0
    assert run("show", tmp_path / "compacted")[1].count("first-order") == 1


def test_missing_table_reports_one_line_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("show", tmp_path / "nothing")
    assert capsys.readouterr().err.endswith("has no committed rows\n")


def test_log_command_reports_version_violations(run, tmp_path):
    log_dir = tmp_path / "orders" / LOG_FOLDER
    log_dir.mkdir(parents=True)
    for version in range(2):
        (log_dir / f"{version:020}.json").write_text(
            json.dumps({"txn": {"appId": "a", "version": 3}})
        )
    assert "repeated" in run("log", tmp_path, "violations")[1]


def test_runs_job_by_name(run, awkward_dir):
    exit_code, output = run("job", "latest_table_version", awkward_dir, "--rows", 1)
    assert exit_code == 0 and "latest_version" in output
