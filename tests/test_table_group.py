"""Tests that applying write requests in batches is equivalent to applying them sequentially."""

from hypothesis import given, settings
from hypothesis import strategies as st

from landonce import TableGroup
from landonce.operators.requests import IS_ACCEPTED, resolve_requests
from landonce.plans import appends_sql
from landonce.sources.inputs import read_input
from tests.support import assert_matches_sql, assert_rows

REQUEST_SCHEMA = "request_id BIGINT, table_name STRING, app_id STRING, task STRING, txn_version BIGINT"
DECLARED_COLUMNS_SCHEMA = (
    "declared_columns ARRAY<STRUCT<column_name: STRING, data_type: STRING>>"
)
ROW_SCHEMA = "request_id BIGINT, order_id STRING, customer STRING, amount DOUBLE"

attempts = st.tuples(
    st.sampled_from(["t", "u"]),
    st.sampled_from(["a", "a/b", None]),
    st.sampled_from(["b", "", None]),
    st.sampled_from([None, -(2**63), 0, 1, 2, 3, 2**63 - 1]),
)


@settings(max_examples=15, deadline=None, database=None)
@given(history=st.lists(attempts, min_size=10, max_size=60))
def test_batch_resolution_matches_sequential_processing(spark, history):
    latest_versions, expected = {}, []
    for request_id, (table_name, app_id, task, version) in enumerate(history):
        if app_id is not None and version is not None:
            txn_key = table_name, app_id if task is None else f"{app_id}/{task}"
            if txn_key in latest_versions and version <= latest_versions[txn_key]:
                continue
            latest_versions[txn_key] = version
        expected.append((request_id,))

    requests_df = spark.createDataFrame(
        [(n, *attempt) for n, attempt in enumerate(history)], REQUEST_SCHEMA
    )
    assert_rows(
        resolve_requests(requests_df).filter(IS_ACCEPTED).select("request_id"), expected
    )


def test_multiple_batches_match_single_batch(spark, awkward_dir, tmp_path):
    requests_df = read_input(spark, awkward_dir, "write_requests")
    rows_df = read_input(spark, awkward_dir, "write_rows")
    for batch_filter in (
        "request_id < 3e14",
        "request_id BETWEEN 3e14 AND 7e14",
        "request_id > 7e14",
    ):
        tables = TableGroup(spark, tmp_path / "tables")
        tables.apply(requests_df.filter(batch_filter), rows_df)

    assert len(tables.store.commits()) == 3
    assert_matches_sql(tables.read(), appends_sql.APPENDED_ROWS, awkward_dir)
    progress_df = tables.history().select(
        "request_id",
        "table_name",
        "txn_version",
        "outcome",
        "table_version",
        "table_rows",
    )
    assert_matches_sql(progress_df, appends_sql.PROGRESS_PER_REQUEST, awkward_dir)

    tables.apply(
        requests_df.filter("app_id IS NOT NULL AND txn_version IS NOT NULL"), rows_df
    )
    assert len(tables.store.commits()) == 3


def test_each_table_can_be_read_individually(spark, tmp_path):
    table_names = ["orders", "Orders", "", "007", "a/b=c"]
    requests_df = spark.createDataFrame(
        [(n, name, "app", None, 0) for n, name in enumerate(table_names)],
        REQUEST_SCHEMA,
    )
    rows_df = spark.createDataFrame(
        [(n, name, None, None) for n, name in enumerate(table_names)], ROW_SCHEMA
    )
    tables = TableGroup(spark, tmp_path / "tables")
    tables.apply(requests_df, rows_df)
    for name in table_names:
        assert_rows(tables.read(name).select("table_name", "order_id"), [(name, name)])


def test_undeclared_columns_are_null_and_rejection_does_not_consume_txn_version(
    spark, tmp_path
):
    requests = [
        (1, "t", "app", None, 0, [("amount", "STRING")]),
        (2, "t", "app", None, 0, [("AMOUNT", "double"), ("order_id", "STRING")]),
    ]
    rows_df = spark.createDataFrame(
        [(1, "a", "someone", 1.0), (2, "b", "someone", 2.0)], ROW_SCHEMA
    )
    tables = TableGroup(spark, tmp_path / "tables")
    requests_df = spark.createDataFrame(
        requests, f"{REQUEST_SCHEMA}, {DECLARED_COLUMNS_SCHEMA}"
    )

    outcomes_df = tables.apply(requests_df, rows_df, check_schema=True)
    assert_rows(
        outcomes_df.select("request_id", "outcome"), [(1, "rejected"), (2, "appended")]
    )
    assert_rows(tables.read(), [("t", 2, "b", None, 2.0)])
