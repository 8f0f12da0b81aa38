"""Per-key aggregations over a table's distinct rows, using a single shuffle when that is cheaper.

Grouping by all columns spreads each key across all partitions, so aggregating by key requires a
second shuffle. Repartitioning by key first avoids it and improves shuffle compression. The
trade-off is that there is no map-side deduplication and all rows for a key go to one task.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landonce.functions.hashing import row_hash
from landonce.settings import MAX_BLOCKS, get_block_rows, get_shuffle_partitions

# Target number of row blocks aggregated by each task.
_BLOCKS_PER_TASK = 2

# A key above this fraction of the table would cause a straggler, even if smaller than a block.
_MAX_KEY_SHARE = 0.05

# Enough samples to distinguish a key that fills a block from one that fills half a block.
_SAMPLES_PER_BLOCK = 50

# Below this fraction of distinct rows, map-side deduplication saves as much as skipping a shuffle.
_MIN_DISTINCT_SHARE = 0.75


def summarize_by_key(
    df: DataFrame, key: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `summarize(df)`. Every grouping in `summarize` must include `key`.

    Rows are repartitioned by key into partitions of a fixed target size. Skewed keys are aggregated
    in a separate scan without repartitioning. Repartitioning is skipped entirely if the table is
    small, has many duplicates or is dominated by skewed keys. A sampling scan selects the strategy
    but never affects the result.
    """
    key_hash = row_hash([key])
    if not (estimates := _estimate_sizes(df, key_hash)):
        return summarize(df)
    total, *largest_keys = estimates
    skewed_keys = [
        stats
        for stats in largest_keys
        if stats.blocks > min(1, _MAX_KEY_SHARE * total.blocks)
    ]
    unskewed_blocks = total.blocks - sum(stats.blocks for stats in skewed_keys)
    distinct_blocks = total.distinct_blocks - sum(
        stats.distinct_blocks for stats in skewed_keys
    )
    has_enough_blocks = unskewed_blocks > max(_BLOCKS_PER_TASK, total.blocks / 2)
    if not has_enough_blocks or distinct_blocks < _MIN_DISTINCT_SHARE * unskewed_blocks:
        return summarize(df)
    num_partitions = _task_count(df.sparkSession, unskewed_blocks)
    if not skewed_keys:
        return summarize(df.repartition(num_partitions, key))
    is_skewed = key_hash.isin([stats.key for stats in skewed_keys])
    repartitioned_df = df.filter(~is_skewed).repartition(num_partitions, key)
    return summarize(repartitioned_df).union(summarize(df.filter(is_skewed)))


def _estimate_sizes(df: DataFrame, key_hash: Column) -> list[Row]:
    """Return size estimates for the table, then its `MAX_BLOCKS` largest keys, unless negligible.

    `blocks` is the size in row blocks, and `distinct_blocks` is the size after map-side
    deduplication. The latter uses hash sampling, which selects either all or none of a row's
    duplicates within a partition.
    """
    rows_per_block = get_block_rows(df.sparkSession)
    sample_interval = max(rows_per_block // _SAMPLES_PER_BLOCK, 1)
    partition_row_hash = F.xxhash64(row_hash(df.columns), F.spark_partition_id())
    sample_df = df.select(
        key_hash.alias("key"),
        (F.rand(seed=0) < 1 / sample_interval).alias("by_chance"),
        F.when(partition_row_hash % sample_interval == 0, partition_row_hash).alias(
            "by_hash"
        ),
    ).filter("by_chance OR by_hash IS NOT NULL")
    sizes_df = sample_df.rollup("key").agg(
        (F.count_if("by_chance") * sample_interval / rows_per_block).alias("blocks"),
        (F.count_distinct("by_hash") * sample_interval / rows_per_block).alias(
            "distinct_blocks"
        ),
    )
    largest_first = F.desc("blocks"), F.asc_nulls_first("key")
    is_skew_candidate = F.col("blocks") > _MAX_KEY_SHARE * _BLOCKS_PER_TASK
    return (
        sizes_df.filter(is_skew_candidate).orderBy(*largest_first).take(MAX_BLOCKS + 1)
    )


def _task_count(spark: SparkSession, num_blocks: float) -> int:
    # A task holds each distinct row twice: in the partial and in the final aggregation.
    max_tasks = max(MAX_BLOCKS, 2 * get_shuffle_partitions(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return min(max(math.ceil(num_blocks / _BLOCKS_PER_TASK), num_cores), max_tasks)
