"""Test operator correctness and partition balance when one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.operators.joins import (
    join_lookup,
    join_salted,
    join_materialized_lookup,
    semi_join_unselective,
    prefilter,
)
from landonce.operators.multisets import repeat_rows
from landonce.operators.running import (
    sort_with_rank,
    with_preceding_aggregates,
    with_row_number,
)
from landonce.settings import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from tests.support import assert_rows, physical_plan, to_tuples

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 'hot' and a third are null."""
    return materialize(
        spark.range(0, ROW_COUNT, 1, 8).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
            "xxhash64(id) AS position",
            "nullif(pmod(hash(id), 1000), 0) AS value",
        )
    )


@pytest.fixture(autouse=True)
def many_small_tasks(settings):
    """Use small tasks and disable adaptive execution, so operators must handle skew themselves."""
    settings(BLOCK_ROWS_KEY, "500")
    settings(BROADCAST_BYTES_KEY, "0")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.files.minPartitionNum", "8")
    settings("spark.sql.shuffle.partitions", "32")


def assert_balanced_and_equal(actual_df, expected_df):
    actual_pdf = actual_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert actual_pdf["task"].value_counts().max() < ROW_COUNT / 5
    assert_rows(actual_df, to_tuples(expected_df.toArrow()))


def test_running_aggregates(skewed):
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    assert_balanced_and_equal(
        with_preceding_aggregates(
            skewed, ["key"], ["position"], total=("sum", value), top=("max", value)
        ),
        skewed.select(
            "*",
            F.sum(value).over(preceding_window),
            F.max(value).over(preceding_window),
        ),
    )


@pytest.mark.parametrize(
    "order", [["key"], ["key", "value"]], ids=["huge ties", "small ties"]
)
def test_global_ranks(skewed, order):
    ranked_df = sort_with_rank(skewed, order, "rank")
    assert_balanced_and_equal(
        ranked_df, skewed.select(F.rank().over(Window.orderBy(*order)), "*")
    )
    ranks = [row.rank for row in ranked_df.collect()]
    assert ranks == sorted(ranks)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins(skewed, how):
    key_counts_df = materialize(
        skewed.groupBy("key").count().where("key IS NULL OR key > '3'")
    )
    joined_df = join_salted(skewed, key_counts_df, ["key"], "count", how)
    assert_balanced_and_equal(
        joined_df, join_lookup(skewed, key_counts_df, ["key"], how)
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_prefilter_drops_rows_regardless_of_broadcast_threshold(
    skewed, settings, broadcast_bytes
):
    settings(BROADCAST_BYTES_KEY, broadcast_bytes)
    keys_df = materialize(skewed.select("key").where("key IS NULL").distinct())
    assert prefilter(skewed, keys_df).count() == ROW_COUNT / 3


def test_even_option_balances_partitions_for_small_input(skewed, settings):
    settings(BLOCK_ROWS_KEY, "1000000")
    window = Window.partitionBy("key").orderBy("position")
    assert_balanced_and_equal(
        with_row_number(skewed, ["key"], ["position"], "n", even=True),
        skewed.select("*", F.row_number().over(window)),
    )


@pytest.mark.parametrize("step, shuffles", [(1000, False), (2, True)])
def test_semi_join_shuffles_only_when_many_rows_are_unmatched(
    skewed, settings, step, shuffles
):
    settings(BROADCAST_BYTES_KEY, "10000")
    expected_df = skewed.where(f"position % {step} != 0")
    matched_df = semi_join_unselective(
        skewed, materialize(expected_df.select("position")), ["position"]
    )
    assert ("hashpartitioning" in physical_plan(matched_df)) == shuffles
    assert_rows(matched_df.select(*skewed.columns), to_tuples(expected_df.toArrow()))


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, skewed, settings):
    settings(BROADCAST_BYTES_KEY, "100000")
    for array_length, expect_broadcast in (5, True), (50_000, False):
        lookup_df = spark.range(0, 50, 1, 1).selectExpr(
            "id AS value", f"array_repeat(0, {array_length}) AS v"
        )
        joined_df = join_materialized_lookup(skewed, materialize(lookup_df), ["value"])
        assert ("Broadcast" in physical_plan(joined_df)) == expect_broadcast


def test_repeat_rows_expands_key_counts(skewed):
    keys_df = skewed.select("key")
    assert_balanced_and_equal(
        repeat_rows(keys_df.groupBy("key").count(), "count"), keys_df
    )
