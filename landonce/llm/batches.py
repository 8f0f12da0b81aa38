"""Apply NumPy functions to a text DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from one slice fit in a core's CPU cache.
_SLICE_BYTES = 512 * 1024


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    ddl: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields plain columns: Arrow arrays, NumPy arrays or lists."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                (
                    col.cast(field.type)
                    if isinstance(col, pa.Array)
                    else pa.array(col, field.type)
                )
                for col, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Python workers are reused and would otherwise retain the peak memory of every task type.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply_and_cast, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply `func` to small batches with a `text` column. `func` returns the output columns."""
    return map_arrow_partitions(
        df, lambda batches: map(func, slice_text_batches(batches)), ddl
    )


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `_SLICE_BYTES` of text, never splitting a row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
