"""Helpers for building small test inputs and comparing results as multisets."""

import contextlib
import io
import json
import math
import warnings
import zipfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from landonce.cluster import files


def order(order_id):
    """Return a synthetic order tuple with the given ID."""
    return order_id, "someone", 1.5


def order_ids(df):
    return sorted(row.order_id for row in df.select("order_id").collect())


def make_document(*ids):
    """Build a valid JSON document with one order per ID."""
    return orders_json(*map(order, ids))


def orders_json(*orders):
    """Serialize (order_id, customer, amount) tuples as a valid JSON document."""
    return json.dumps(
        [dict(zip(("order_id", "customer", "amount"), row)) for row in orders]
    )


def zip_bytes(entries, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from a dict or (name, content) pairs. Pairs may have duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in entries.items() if isinstance(entries, dict) else entries:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def list_scratch_folders(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return files.list_names(spark, f"{root}/landonce")


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_matches_sql(result, sql, data_dir):
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_rows(result, expected):
    assert_same_rows(to_tuples(_as_arrow(result)), expected)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing for rounding error in floating-point sums."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(_with_tolerance(value) for value in expected_row)
    assert len(actual) == len(expected)


def _as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _with_tolerance(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-12, abs=1e-9, nan_ok=True)
    return value


def _sort_key(row):
    return [_value_sort_key(value) for value in row]


def _value_sort_key(value):
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
