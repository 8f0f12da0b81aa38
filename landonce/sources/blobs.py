"""Decodes a binary column into rows on the executors using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from landonce.cluster.tasks import ship_module_to_executors, spread

# A decoder yields each output row as a dict, paired with its estimated size in bytes.
Decoder = Callable[[bytes | None], Iterable[tuple[dict, int]]]

_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 10_000


def expand_blobs(
    df: DataFrame,
    blob: str,
    decode: Decoder,
    schema: StructType,
    is_spread: bool = False,
) -> DataFrame:
    """Replace the `blob` column with the rows `decode` yields, copying other columns to each row.

    Output is emitted incrementally in small batches, so a task never buffers a blob's entire
    output. Decoded keys that are not in `schema` are dropped. A small input is first
    repartitioned across all cores, unless `is_spread` marks it as already distributed.
    """
    row_type = to_arrow_type(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([blob])
            input_indices, rows, buffered_bytes = [], [], 0
            for input_index, value in enumerate(batch[blob]):
                for row, row_bytes in decode(value.as_py()):
                    input_indices.append(input_index)
                    rows.append(row)
                    buffered_bytes += row_bytes
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield _concat_columns(
                            passthrough.take(input_indices), pa.array(rows, row_type)
                        )
                        input_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield _concat_columns(
                    passthrough.take(input_indices), pa.array(rows, row_type)
                )

    passthrough_fields = [field for field in df.schema if field.name != blob]
    partitioned_df = df if is_spread else spread(df)
    return partitioned_df.mapInArrow(
        expand_batches, StructType([*passthrough_fields, *schema])
    )


def _concat_columns(left: pa.RecordBatch, right: pa.StructArray) -> pa.RecordBatch:
    names = [*left.schema.names, *(field.name for field in right.type)]
    return pa.RecordBatch.from_arrays([*left.columns, *right.flatten()], names)


ship_module_to_executors(expand_blobs)
