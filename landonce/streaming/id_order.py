"""Processes a stream in id order, regardless of how its rows are distributed across files.

Each run reads all new data as a single micro-batch, within which the id defines the order. A large
backlog is therefore split by id range, never by file. A row can only be out of order if it arrives
after a higher id has been committed for its key; see `late_arrivals`.
"""

import json
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.scratch import materialize, scratch_scope
from landonce.operators.running import with_row_number
from landonce.streaming.runner import RunResult, get_query_id, run_available

_NO_SPLIT_POINTS = "[]"


def run_in_id_order(
    stream: DataFrame,
    id_column: str,
    process_range: Callable[[DataFrame, str, int], object],
    checkpoint: str,
    max_rows_per_commit: int | None = None,
) -> RunResult:
    """Calls `process_range(rows, identity, version)` for ascending `id_column` ranges, then stops.

    A replay produces the same ranges with the same identities, so `process_range` can skip those it
    has already committed. The last range of a micro-batch uses the query id as its identity.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = get_query_id(batch.sparkSession, checkpoint)
        boundaries_path = f"{checkpoint}/steps/{batch_id}"
        if max_rows_per_commit is None:
            files.create_file_if_absent(
                batch.sparkSession, boundaries_path, _NO_SPLIT_POINTS
            )
        if files.read_text(batch.sparkSession, boundaries_path) == _NO_SPLIT_POINTS:
            process_range(batch, query_id, batch_id)
            return
        # Materialize a sorted copy to enable data skipping, which a micro-batch does not support.
        backlog = materialize(batch.sortWithinPartitions(id_column))
        boundaries = _get_range_boundaries(
            backlog, id_column, max_rows_per_commit, boundaries_path
        )
        for range_index, (start, end) in enumerate(pairwise([None, *boundaries, None])):
            rows = (
                backlog if start is None else backlog.filter(F.col(id_column) >= start)
            )
            with scratch_scope():
                if end is None:
                    process_range(rows, query_id, batch_id)
                else:
                    is_before_end = F.isnull(id_column) | (F.col(id_column) < end)
                    process_range(
                        rows.filter(is_before_end),
                        f"{query_id}/{range_index}",
                        batch_id,
                    )

    return run_available(stream, process_batch, checkpoint)


def _get_range_boundaries(
    backlog: DataFrame, id_column: str, rows_per_range: int, boundaries_path: str
) -> list[int]:
    """Returns the starting id of every range except the first.

    The boundaries are persisted so they stay the same if `rows_per_range` changes on restart.
    """
    spark = backlog.sparkSession
    if not files.exists(spark, boundaries_path):
        numbered_ids = with_row_number(
            backlog.select(id_column).dropna(), [], [id_column], "n"
        )
        boundary_rows = numbered_ids.filter(
            (F.col("n") > 1) & ((F.col("n") - 1) % rows_per_range == 0)
        ).collect()
        files.create_file_if_absent(
            spark,
            boundaries_path,
            json.dumps(sorted({row[0] for row in boundary_rows})),
        )
    return json.loads(files.read_text(spark, boundaries_path))
