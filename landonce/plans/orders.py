"""Jobs that audit and repair an order table loaded without idempotent writes."""

from pyspark.sql import DataFrame, SparkSession

from landonce.cluster.scratch import new_scratch_path
from landonce.operators import duplicates
from landonce.operators.running import sort_with_rank
from landonce.sources.inputs import read_input
from landonce.tables.table import Table


def ordered_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, sorted and ranked by source and order ID."""
    return sort_with_rank(
        _read_orders(spark, data_dir), ["source", "order_id"], "sort_rank"
    )


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated row with its number of copies."""
    return duplicates.duplicate_rows(_read_orders(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order IDs, classified as repeated, re-sent or conflicting."""
    return duplicates.find_duplicate_keys(
        _read_orders(spark, data_dir), "order_id", ["customer", "amount"]
    )


def duplicate_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap estimate of the table's duplicate rate."""
    return duplicates.estimate_duplication(
        _read_orders(spark, data_dir),
        distinct_order_ids="order_id",
        distinct_sources="source",
    )


def customer_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicates inflate each customer's order count and amount."""
    return duplicates.compute_overcount(
        _read_orders(spark, data_dir), "customer", "amount"
    )


def replayed_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source files duplicated by replays and those with only in-file duplicates."""
    return duplicates.replayed_sources(_read_orders(spark, data_dir))


def replay_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new table without replay duplicates, keeping duplicates within a source file."""
    repaired_table = Table(spark, new_scratch_path(spark, "repaired-orders"))
    repaired_table.append(duplicates.remove_replays(_read_orders(spark, data_dir)))
    return repaired_table.read()


def resent_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source files connected by shared order IDs so they can be repaired together."""
    return duplicates.find_overlapping_sources(
        _read_orders(spark, data_dir), "order_id"
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_orders")
