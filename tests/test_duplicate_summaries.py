"""Test that per-key duplicate summaries are exact, shuffle each row once and keep tasks small."""

import pytest

from landonce.operators.duplicates import compute_overcount, replayed_sources
from landonce.schemas import ORDER_SCHEMA, with_source
from landonce.settings import BLOCK_ROWS_KEY
from tests.event_log import watch_shuffles
from tests.support import assert_rows, physical_plan, to_tuples

ROW_COUNT = 20_000
NAN = float("nan")

# Synthetic edge cases: nulls, empty strings, NaN, signed zeros and near-duplicate rows.
EDGE_CASE_ORDERS = [
    *[(None, None, None, None)] * 6,
    *[(None, None, None, "nulls")] * 2,
    *[("1", "a", NAN, "twice")] * 4,
    ("2", "a", 0.0, "twice"),
    ("2", "a", -0.0, "twice"),
    *[("", "", 2.5, "")] * 3,
    ("", "", float("inf"), ""),
    ("3", "b", -1.0, "near"),
    ("3", "B", -1.0, "near"),
    ("3", "b", -1.0, "near "),
    ("b", None, 4.0, "near"),
    (None, "b", 4.0, "near"),
    *[("4", f"c{n}", 1.0, f"s{n}") for n in range(60)],
]


def customer_overcount(table):
    return compute_overcount(table, "customer", "amount")


SUMMARIES = [replayed_sources, customer_overcount]


def generate_skewed_orders(spark, row_count=ROW_COUNT, hot_columns=()):
    """Generate ten orders per key, with some duplicates and `hot_columns` 'hot' in 20% of rows."""

    def build_column_expr(name, value_expr):
        return f"if({name in hot_columns} AND id % 5 = 0, 'hot', string({value_expr})) AS {name}"

    return spark.range(0, row_count, 1, 4).selectExpr(
        build_column_expr("order_id", "if(id % 100 = 2, id - 1, id)"),
        build_column_expr("customer", "id DIV 10"),
        "1.5D AS amount",
        build_column_expr("source", "id DIV 10"),
    )


@pytest.fixture(params=["small table", "dealt out", "crowded keys"])
def odd_orders(request, spark, settings):
    """Return the edge-case orders, with block sizes that exercise each aggregation strategy."""
    settings(
        BLOCK_ROWS_KEY,
        {"small table": 1000, "dealt out": 10, "crowded keys": 5}[request.param],
    )
    return spark.createDataFrame(EDGE_CASE_ORDERS, with_source(ORDER_SCHEMA))


def test_replayed_sources_handles_edge_cases(odd_orders):
    assert_rows(
        replayed_sources(odd_orders),
        [("nulls", 2, 1, 2, 1, 0), ("twice", 6, 2, 2, 3, 1), ("", 4, 2, 1, 0, 2)],
    )
    assert_rows(replayed_sources(odd_orders.filter("source IS NULL")), [])
    assert_rows(replayed_sources(odd_orders.limit(0)), [])


def test_overcount_handles_edge_cases(odd_orders):
    assert_rows(
        customer_overcount(odd_orders),
        [(None, 9, 6, 4.0, 0.0), ("a", 6, 4, 0.0, 0.0), ("", 4, 2, 7.5, 5.0)],
    )
    assert_rows(customer_overcount(odd_orders.limit(0)), [])


@pytest.mark.parametrize("summary", SUMMARIES)
@pytest.mark.parametrize("size", [ROW_COUNT, 4 * ROW_COUNT])
def test_rows_are_shuffled_once_with_bounded_task_size(
    spark, settings, tmp_path, summary, size
):
    settings(BLOCK_ROWS_KEY, "1000")
    settings("spark.sql.adaptive.enabled", "false")
    result_df = summary(generate_skewed_orders(spark, size))
    with watch_shuffles(spark, tmp_path) as metrics:
        assert len(result_df.toArrow()) == size / 100
    assert physical_plan(result_df).count("hashpartitioning") == 1
    assert metrics.rows_written == size
    assert metrics.most_rows_read < 3_000


@pytest.mark.parametrize("summary", SUMMARIES)
def test_strategy_selection_adds_minimal_shuffle_overhead(spark, tmp_path, summary):
    row_count = 10 * ROW_COUNT
    with watch_shuffles(spark, tmp_path) as metrics:
        assert (
            len(summary(generate_skewed_orders(spark, row_count)).toArrow())
            == row_count / 100
        )
    assert metrics.rows_written < 1.01 * row_count


@pytest.mark.parametrize("summary", SUMMARIES)
@pytest.mark.parametrize(
    "hot_columns",
    [["customer", "source"], ["order_id", "customer", "source"]],
    ids=["key", "row"],
)
def test_hot_key_does_not_cause_task_skew(
    spark, settings, tmp_path, summary, hot_columns
):
    orders_df = generate_skewed_orders(spark, hot_columns=hot_columns)
    baseline_rows = to_tuples(summary(orders_df).toArrow())
    settings(BLOCK_ROWS_KEY, "1000")
    settings("spark.sql.adaptive.enabled", "false")
    result_df = summary(orders_df)
    with watch_shuffles(spark, tmp_path) as metrics:
        assert_rows(result_df, baseline_rows)
    assert metrics.rows_written < 1.01 * ROW_COUNT
    assert metrics.most_rows_read < 3_000


@pytest.mark.parametrize("summary", SUMMARIES)
def test_hot_key_is_isolated_even_below_block_size(spark, settings, tmp_path, summary):
    settings(BLOCK_ROWS_KEY, "6000")
    result_df = summary(
        generate_skewed_orders(spark, hot_columns=["order_id", "customer", "source"])
    )
    with watch_shuffles(spark, tmp_path) as metrics:
        assert ("hot", ROW_COUNT / 5) in [row[:2] for row in result_df.collect()]
    assert metrics.rows_written < 0.81 * ROW_COUNT


@pytest.mark.parametrize("summary", SUMMARIES)
def test_heavily_duplicated_rows_are_aggregated_before_shuffle(
    spark, settings, tmp_path, summary
):
    settings(BLOCK_ROWS_KEY, "1000")
    duplicated_df = (
        generate_skewed_orders(spark)
        .selectExpr("*", "explode(sequence(1, 5)) AS n")
        .drop("n")
    )
    with watch_shuffles(spark, tmp_path) as metrics:
        assert len(summary(duplicated_df).toArrow()) == ROW_COUNT / 10
    assert metrics.rows_written < 3 * ROW_COUNT
