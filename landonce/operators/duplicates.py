"""Finds, measures and removes the duplicate rows that replays leave in a table.

Strings are compared exactly; null equals null, NaN equals NaN, and 0.0 equals -0.0. Frequent rows
and hot keys are partially aggregated before the shuffle, so they do not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.functions.hashing import row_hash
from landonce.functions.numbers import finite_or_zero, greatest_common_divisor
from landonce.operators.components import connected_components
from landonce.operators.joins import join_lookup, join_salted
from landonce.operators.multisets import repeat_rows
from landonce.operators.summaries import summarize_by_key
from landonce.settings import MAX_BLOCKS, get_block_rows

# 2^16 HyperLogLog registers give a standard error of 0.4% at 64 KB per sketch.
_SKETCH_BITS = 16

# Number of row blocks each task processes when counting keys.
_BLOCKS_PER_TASK = 5

# Rows sampled per task. A key sampled at least a quarter this many times is treated as hot.
_SAMPLES_PER_TASK = 100


def count_copies(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the `copies` of each distinct row or combination of `columns`."""
    return table.groupBy(*(columns or table.columns)).agg(F.count("*").alias("copies"))


def duplicate_rows(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return duplicated rows or combinations of `columns`, with their number of `copies`."""
    return count_copies(table, columns).filter("copies > 1")


def find_duplicate_keys(
    table: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that occur more than once, classified by `kind`.

    A 'conflict' has different values, a 'resent' key has equal values from several sources, and a
    'repeated' one has identical rows.

    Keys are nearly unique, so a task's memory grows with its row count. Large tables are therefore
    repartitioned by key into fixed-size partitions before aggregating. Only the few hot keys that
    would skew those partitions are partially aggregated without repartitioning.
    """
    rows = table.filter(F.isnotnull(key))
    rows_per_task = _BLOCKS_PER_TASK * get_block_rows(table.sparkSession)
    row_count = table.count()
    if row_count <= rows_per_task:
        return _classify_keys(rows, key, value_cols)
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(math.ceil(row_count / rows_per_task), parallelism), MAX_BLOCKS)
    # Sampling only affects how a key is partitioned, never the result.
    sample = rows.select(key).sample(
        min(_SAMPLES_PER_TASK * num_tasks / row_count, 1.0), seed=0
    )
    hot_key_counts = materialize(
        count_copies(sample).filter(f"copies >= {_SAMPLES_PER_TASK / 4}")
    )
    if hot_key_counts.isEmpty():
        return _classify_keys(rows.repartition(num_tasks, key), key, value_cols)
    hot_keys = F.broadcast(hot_key_counts.select(key))
    cold_rows = rows.join(hot_keys, key, "left_anti").repartition(num_tasks, key)
    hot_rows = rows.join(hot_keys, key, "left_semi")
    return _classify_keys(cold_rows, key, value_cols).union(
        _classify_keys(hot_rows, key, value_cols)
    )


def _classify_keys(rows: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Classify duplicate keys by counting their distinct sources and value combinations.

    Unlike grouping sets, this needs no shuffle if the rows are already partitioned by key.
    """
    is_source = F.col("is_source")
    exploded = rows.withColumn(
        "is_source", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        key,
        is_source,
        F.when(is_source, F.col("source")).alias("_source"),
        *(
            F.when(~is_source, F.col(name)).alias(f"_value{i}")
            for i, name in enumerate(value_cols)
        ),
    )
    return (
        count_copies(exploded)
        .groupBy(key)
        .agg(
            F.expr("sum(copies) FILTER (WHERE is_source) AS copies"),
            F.expr("count_if(is_source) AS source_count"),
            F.expr("count_if(NOT is_source) AS variant_count"),
        )
        .filter("copies > 1")
        .selectExpr(
            "*",
            """CASE WHEN variant_count > 1 THEN 'conflict'
                    WHEN source_count > 1 THEN 'resent'
                    ELSE 'repeated' END AS kind""",
        )
    )


def compute_overcount(table: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute how much duplicates inflate the row count and `amount_col` of each affected `key`."""
    return summarize_by_key(
        table, key, lambda rows: _compute_surplus_per_key(rows, key, amount_col)
    )


def _compute_surplus_per_key(rows: DataFrame, key: str, amount_col: str) -> DataFrame:
    return (
        count_copies(rows)
        .select(key, "copies", finite_or_zero(amount_col).alias("finite"))
        .groupBy(key)
        .agg(
            F.expr("sum(copies) AS stored_rows"),
            F.expr("sum(copies - 1) AS surplus_rows"),
            F.expr("sum(finite * copies) AS stored_amount"),
            F.expr("sum(finite * (copies - 1)) AS surplus_amount"),
        )
        .filter("surplus_rows > 0")
    )


def estimate_duplication(table: DataFrame, **distinct_cols: str) -> DataFrame:
    """Return one row of duplication estimates from a single scan, using sketches to avoid a shuffle.

    Each keyword argument adds an output column: the given column's distinct non-null count.
    """

    def estimate_distinct_count(hash_col: Column) -> Column:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hash_col, _SKETCH_BITS))
        return F.least(estimate, F.count("*"))

    return table.agg(
        F.count("*").alias("total_rows"),
        estimate_distinct_count(row_hash(table.columns)).alias("distinct_rows"),
        *(
            estimate_distinct_count(
                F.when(F.isnotnull(column), F.xxhash64(column))
            ).alias(name)
            for name, column in distinct_cols.items()
        ),
    ).selectExpr(
        "*", "zeroifnull(1 - try_divide(distinct_rows, total_rows)) AS surplus_share"
    )


def replayed_sources(table: DataFrame) -> DataFrame:
    """Return the sources with duplicate rows and the number of duplicates attributable to replays.

    A replay appends a whole file, so it scales every row's copy count equally. `replay_factor` is
    the greatest common divisor of those counts. Any remaining duplicates come from the file itself.
    """
    return summarize_by_key(
        table.filter("source IS NOT NULL"), "source", _count_replays_per_source
    )


def _count_replays_per_source(rows: DataFrame) -> DataFrame:
    # n rows have fewer than sqrt(2n) distinct copy counts, so the collected set stays small.
    sources = (
        count_copies(rows)
        .groupBy("source")
        .agg(
            F.expr("sum(copies) AS stored_rows"),
            F.expr("count(*) AS distinct_rows"),
            F.expr("collect_set(copies) AS counts"),
        )
        .filter("stored_rows > distinct_rows")
    )
    return sources.withColumn(
        "replay_factor", greatest_common_divisor(F.col("counts"))
    ).selectExpr(
        "* EXCEPT (counts)",
        "stored_rows - stored_rows DIV replay_factor AS replay_rows",
        "stored_rows DIV replay_factor - distinct_rows AS own_repeats",
    )


def remove_replays(table: DataFrame) -> DataFrame:
    """Divide each row's copy count by its source's replay factor. Keep all null-source rows."""
    replays = replayed_sources(table).filter("replay_factor > 1")
    factors = materialize(replays.select("source", "stored_rows", "replay_factor"))
    replayed = count_copies(join_salted(table, factors, ["source"], "stored_rows"))
    deduplicated = replayed.select(
        *table.columns, F.expr("copies DIV replay_factor AS copies")
    )
    unaffected = join_salted(table, factors, ["source"], "stored_rows", "left_anti")
    return unaffected.unionByName(repeat_rows(deduplicated, "copies"))


def find_overlapping_sources(table: DataFrame, key: str) -> DataFrame:
    """Group sources that share a non-empty `key`, directly or transitively.

    Each source gets an edge to the minimum source for each of its keys. This gives the same
    connected components as linking all pairs, with at most one edge per row.
    """
    key_sources = (
        table.filter(F.col(key) != "")
        .filter("source IS NOT NULL")
        .select(key, "source")
    )
    shared_keys = materialize(
        key_sources.groupBy(key)
        .agg(
            F.expr("min(source) AS least"),
            F.expr("min(source) < max(source) AS is_shared"),
            F.expr("count(*) AS key_rows"),
        )
        .filter("is_shared")
    )
    edges = join_salted(key_sources, shared_keys, [key], "key_rows").filter(
        "least < source"
    )
    groups = connected_components(edges.select("source", "least")).toDF(
        "source", "group_source"
    )
    group_sizes = groups.groupBy("group_source").agg(F.count("*").alias("group_size"))
    return join_lookup(groups, group_sizes, ["group_source"])
