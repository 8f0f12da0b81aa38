"""Operations that treat tables as multisets of rows.

Equality follows GROUP BY semantics: null equals null, NaN equals NaN, and 0.0 equals -0.0.
Duplicates are partially aggregated before the shuffle, so frequent rows do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.settings import get_block_rows


def count_occurrences_per_side(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Count how often each distinct row occurs in each of two tables with the same schema."""
    combined = left.selectExpr("*", "true AS _is_left").unionByName(
        right.selectExpr("*", "false AS _is_left")
    )
    return combined.groupBy(*left.columns).agg(
        F.expr("count_if(_is_left)").alias(left_count_col),
        F.expr("count_if(NOT _is_left)").alias(right_count_col),
    )


def compare_multisets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count total (`left_rows`, `right_rows`) and unmatched (`only_left`, `only_right`) rows per key."""
    return (
        count_occurrences_per_side(left, right, "_left", "_right")
        .groupBy(*keys)
        .agg(
            F.expr("sum(_left) AS left_rows"),
            F.expr("sum(_right) AS right_rows"),
            F.expr("sum(greatest(_left - _right, 0)) AS only_left"),
            F.expr("sum(greatest(_right - _left, 0)) AS only_right"),
        )
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be positive.

    Large counts are first split into blocks, which are distributed across partitions.
    """
    columns = [name for name in df.columns if name != count_col]
    count = F.col(count_col)
    block_size = F.lit(get_block_rows(df.sparkSession))
    # An explicit partition count stops adaptive execution from coalescing these few rows into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        df.withColumn("_start", F.explode(F.sequence(F.lit(0), count - 1, block_size)))
        .repartition(num_partitions, *columns, "_start")
        .withColumn("_size", F.least(count - F.col("_start"), block_size))
    )
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_size"))).select(
        *columns
    )
