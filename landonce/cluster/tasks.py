"""Helpers for shipping code to executors and balancing work across tasks."""

import inspect
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

_TARGET_BYTES_PER_CORE = 32 * 1024 * 1024


def ship_module_to_executors(func: Callable) -> None:
    """Register a function's module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df` without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def spread(df: DataFrame, bytes_per_core: int = _TARGET_BYTES_PER_CORE) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Streaming inputs and inputs large enough to saturate the cluster are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_input_bytes(df) >= num_cores * bytes_per_core:
        return df
    return df.repartition(num_cores)
