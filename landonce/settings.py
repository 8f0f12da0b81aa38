"""Spark session settings for performance tuning. None of them affects results."""

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.landonce.blockRows"
BROADCAST_BYTES_KEY = "spark.landonce.broadcastBytes"

# Past this limit, block size grows instead of block count, which bounds total per-block state.
MAX_BLOCKS = 20_000


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in one task; larger groups are split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "50000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for intermediate tables, in bytes on disk."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(10 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return AQE's target shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
