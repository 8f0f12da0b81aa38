"""Test that duplicate key counts are exact and task memory does not grow with table size."""

from landonce.operators.duplicates import find_duplicate_keys
from landonce.settings import BLOCK_ROWS_KEY
from tests.event_log import watch_shuffles
from tests.support import assert_rows


def test_task_memory_does_not_grow_with_table_size(spark, settings, tmp_path_factory):
    settings(BLOCK_ROWS_KEY, "10000")
    memory_peaks = []
    for row_count in (200_000, 1_600_000):
        orders_df = spark.range(0, row_count, 1, 1).selectExpr(
            "string(greatest(id, 1)) AS order_id",
            "string(id) AS source",
            "id AS amount",
        )
        with watch_shuffles(spark, tmp_path_factory.mktemp("events")) as metrics:
            assert_rows(
                find_duplicate_keys(orders_df, "order_id", ["amount"]),
                [("1", 2, 2, 2, "conflict")],
            )
        memory_peaks.append(metrics.most_task_memory)
    assert memory_peaks[1] < 1.2 * memory_peaks[0]


def test_hot_key_does_not_cause_task_skew(spark, settings, tmp_path):
    settings(BLOCK_ROWS_KEY, "500")
    orders_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 2 = 0, 'hot', string(greatest(id, 3))) AS order_id",
        "nullif(string(id % 3), '0') AS source",
        "if(id % 4 < 2, 0D, -0D) AS amount",
    )
    with watch_shuffles(spark, tmp_path) as metrics:
        assert_rows(
            find_duplicate_keys(orders_df, "order_id", ["amount"]),
            [("hot", 15_000, 3, 1, "resent"), ("3", 2, 2, 1, "resent")],
        )
    assert metrics.most_rows_read < 2_500
