"""Skew-resistant running aggregates and ranks.

A window function processes each group in a single task. To avoid that, large groups are first
range-partitioned into blocks by sort order. The window runs within each block, and its result is
merged with the aggregate of all preceding blocks (the carry).
"""

from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from landonce.cluster.scratch import materialize
from landonce.cluster.tasks import estimate_input_bytes
from landonce.operators.blocks import (
    array_literal,
    sample_range_bounds,
    get_data_type,
    with_block_id,
)
from landonce.operators.joins import join_lookup
from landonce.settings import get_block_rows

# Assumed row size, used to skip skew detection for inputs smaller than one block.
_TYPICAL_BYTES_PER_ROW = 64

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "max": F.max}
_MERGE_FUNCTIONS = {"sum": lambda a, b: F.coalesce(a + b, a, b), "max": F.greatest}

Aggregate = tuple[str, Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    costly: bool = False,
    even: bool = False,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add aggregates, given as `name=("sum" or "max", value)`, over the preceding rows per group.

    The result is null for a group's first row. `order` should be unique within a group. A large
    `df` is scanned more than once; set `costly` to materialize it first. With `even`, a group is
    split as soon as it exceeds one task's share of the rows, regardless of input size.
    """
    sort_key = F.struct(F.struct(*keys).alias("group"), F.struct(*order).alias("place"))
    bounds = []
    if even or estimate_input_bytes(df) > _TYPICAL_BYTES_PER_ROW * get_block_rows(
        df.sparkSession
    ):
        df = materialize(df) if costly else df
        # A group with only one range bound is smaller than two blocks and need not be split.
        adjacent_bounds = pairwise(sample_range_bounds(df, sort_key, even))
        bounds = [
            bound
            for bound, next_bound in adjacent_bounds
            if bound["group"] == next_bound["group"]
        ]
    if not bounds:
        return _with_window_aggregates(
            df, aggregates, _preceding_rows_window(keys, order)
        )

    blocks_df = with_block_id(df, sort_key, bounds, "_block")
    split_groups = [group for group, _ in groupby(bound["group"] for bound in bounds)]
    carry_df = _aggregate_preceding_blocks(blocks_df, keys, split_groups, aggregates)
    partial_df = _with_window_aggregates(
        blocks_df, aggregates, _preceding_rows_window([*keys, "_block"], order)
    )
    # Safe to broadcast: at most two carry rows per bound, and the number of bounds is capped.
    joined_df = join_lookup(partial_df, F.broadcast(carry_df), [*keys, "_block"])
    merged_cols = {
        name: _MERGE_FUNCTIONS[func_name](F.col(f"_carry_{name}"), F.col(name))
        for name, (func_name, _) in aggregates.items()
    }
    return joined_df.withColumns(merged_cols).select(*df.columns, *aggregates)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    **options: bool,
) -> DataFrame:
    """Add a 1-based BIGINT row number per group, passing `options` to `with_preceding_aggregates`."""
    counts_df = with_preceding_aggregates(
        df, keys, order, **options, **{output_col: ("sum", F.lit(1))}
    )
    return counts_df.withColumn(output_col, F.zeroifnull(output_col) + 1)


def sort_with_rank(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Sort globally, nulls first, and add a rank: 1 plus the number of strictly smaller rows.

    As with `orderBy`, rows are ordered within and across partitions. Unlike `orderBy`, ties may
    span partitions: a value that appears as several consecutive range bounds leaves empty blocks
    between them, and its rows, which share one rank, are distributed across those blocks.
    """
    sort_key = F.struct(*order)
    bounds = sample_range_bounds(df, sort_key)
    empty_blocks_after = [
        n for _, ties in groupby(bounds) for n in reversed(range(len(list(ties))))
    ]
    num_empty_blocks = F.get(array_literal(empty_blocks_after, IntegerType()), "_block")
    is_on_bound = (
        F.get(array_literal(bounds, get_data_type(df, sort_key)), "_block") == sort_key
    )
    blocks_df = (
        with_block_id(df, sort_key, bounds, "_block")
        .withColumn(
            "_spare", F.when((num_empty_blocks > 0) & is_on_bound, num_empty_blocks)
        )
        .withColumn("_block", F.expr("_block + int(_spare IS NOT NULL)"))
    )

    block_sizes = dict(blocks_df.groupBy("_block").count().collect()) if bounds else {}
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(len(bounds))), initial=0
        )
    )
    local_rank = F.rank().over(Window.partitionBy("_task").orderBy(*order))
    return (
        blocks_df.withColumn(
            "_task", F.expr("_block + zeroifnull(spark_partition_id() % _spare)")
        )
        .repartitionById(len(offsets), "_task")
        .withColumn(
            output_col, F.get(array_literal(offsets, LongType()), "_block") + local_rank
        )
        .sortWithinPartitions("_task", *order)
        .select(output_col, *df.columns)
    )


def _aggregate_preceding_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    split_groups: list[dict],
    aggregates: dict[str, Aggregate],
) -> DataFrame:
    """Return the aggregates over all preceding blocks for each block of a split group."""
    group_key = F.struct(*keys)
    exploded_groups = F.explode(
        array_literal(split_groups, get_data_type(blocks_df, group_key))
    ).alias("_group")
    split_groups_df = F.broadcast(
        blocks_df.sparkSession.range(1).select(exploded_groups)
    )
    total_exprs, carry_aggregates = [], {}
    for name, (func_name, value) in aggregates.items():
        carry_col = f"_carry_{name}"
        total_exprs.append(_AGGREGATE_FUNCTIONS[func_name](value).alias(carry_col))
        carry_aggregates[carry_col] = func_name, F.col(carry_col)
    split_rows_df = blocks_df.join(
        split_groups_df, group_key == F.col("_group"), "left_semi"
    )
    block_totals_df = split_rows_df.groupBy(*keys, "_block").agg(*total_exprs)
    return _with_window_aggregates(
        block_totals_df, carry_aggregates, _preceding_rows_window(keys, ["_block"])
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_window_aggregates(
    df: DataFrame, aggregates: dict[str, Aggregate], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {
            name: _AGGREGATE_FUNCTIONS[func_name](value).over(window)
            for name, (func_name, value) in aggregates.items()
        }
    )
