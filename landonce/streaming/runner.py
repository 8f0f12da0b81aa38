"""Run a streaming query with the `availableNow` trigger and report the outcome."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.scratch import scratch_scope
from landonce.functions.errors import failure_reason
from landonce.reporting import log


@dataclass(frozen=True)
class RunResult:
    """The outcome of one query run. `batch_ids` includes the failed micro-batch, if any."""

    query_id: str
    run_id: str
    batch_ids: tuple[int, ...]
    reason: str | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        """Either 'completed' or 'failed'."""
        return "completed" if self.error is None else "failed"

    def check(self) -> "RunResult":
        """Raise the run's error if it failed; otherwise return this result."""
        if self.error is not None:
            raise self.error
        return self


def run_available(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
) -> RunResult:
    """Call `process_batch(batch, batch_id)` for every available micro-batch, then stop.

    Failures are returned rather than raised. A failed batch does not advance the checkpoint, so
    the next call with that checkpoint replays it under the same batch id.
    """
    batch_ids: list[int] = []
    batch_errors: list[Exception] = []

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        batch_ids.append(batch_id)
        try:
            with scratch_scope():
                process_batch(batch, batch_id)
        except Exception as error:
            batch_errors.append(error)
            raise

    writer = stream.writeStream.foreachBatch(handle_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(checkpoint))
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        one_row = stream.sparkSession.sql("VALUES (0)")
        reason = one_row.select(failure_reason(F.lit(str(query_error)))).first()[0]
        log.warning(
            "stream %s failed and will replay its last batch: %s", query.id, reason
        )
        error = batch_errors[-1] if batch_errors else query_error
        return RunResult(query.id, query.runId, tuple(batch_ids), reason, error)
    finally:
        query.stop()
    return RunResult(query.id, query.runId, tuple(batch_ids))


def get_query_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query id stored in a checkpoint. The id is stable across restarts."""
    return json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"]
