"""Range-partitions rows into blocks of roughly equal size.

Range bounds come from a sample of bounded size. They affect only block boundaries, never results.
Unlike the bounds of `repartitionByRange` they are constants, so every job that uses them and every
task retry sees the same blocks.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from landonce.settings import MAX_BLOCKS, get_block_rows, get_shuffle_partitions

_SAMPLES_PER_BLOCK = 20
_MIN_BLOCK_ROWS = 50

_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def sample_range_bounds(
    df: DataFrame, sort_key: Column, balanced: bool = False
) -> list[dict]:
    """Sample sorted range bounds of the struct `sort_key` as JSON values. Hot keys may repeat.

    With `balanced`, use at least two blocks per shuffle partition unless they would be too small.
    """
    n_rows = df.count()
    n_blocks = math.ceil(n_rows / get_block_rows(df.sparkSession))
    if balanced:
        n_blocks = max(
            n_blocks,
            min(2 * get_shuffle_partitions(df.sparkSession), n_rows // _MIN_BLOCK_ROWS),
        )
    n_blocks = min(n_blocks, MAX_BLOCKS)
    if n_blocks <= 1:
        return []
    n_samples = min(n_blocks * _SAMPLES_PER_BLOCK, n_rows)
    stride = n_samples // n_blocks
    sample = df.select(sort_key.alias("position")).sample(n_samples / n_rows, seed=0)
    bounds = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: index % stride == stride - 1,
    )
    bounds_json = F.to_json(F.slice(bounds, 1, MAX_BLOCKS), _JSON_TIMESTAMP_OPTIONS)
    return json.loads(sample.agg(bounds_json).first()[0])


def with_block_id(
    df: DataFrame, sort_key: Column, bounds: list[dict], id_col: str
) -> DataFrame:
    """Add a block id column: the number of bounds strictly less than the row's sort key.

    Uses a binary search with one projection per step to stay within whole-stage codegen.
    """
    key_type = get_data_type(df, sort_key)
    result = df.withColumns({"_position": sort_key, id_col: F.lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        goes_right = F.when(F.get(midpoints, id_col) < F.col("_position"), 1).otherwise(
            0
        )
        result = result.withColumn(id_col, F.col(id_col) * 2 + goes_right)
    return result.drop("_position")


def get_data_type(df: DataFrame, column: Column) -> DataType:
    """Return the data type of `column` when resolved against `df`."""
    return df.select(column).schema[0].dataType


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from a single JSON string rather than one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))
