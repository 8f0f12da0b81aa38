"""Idempotent appends for micro-batches that perform multiple writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialized
from landonce.functions.identity import build_identity
from landonce.operators.joins import (
    hint_shuffle_join,
    join_lookup,
    join_salted,
    prefilter,
)
from landonce.tables.native import NativeTable
from landonce.tables.table import PendingWrite, Table, WriteResult

# The report that records whether each write request was 'appended' or 'skipped'.
OUTCOMES = "outcomes"
IS_APPENDED = "outcome = 'appended'"

Transform = Callable[[DataFrame], DataFrame]


class IdempotentWriter:
    """Appends under the identity `<app_id>/<task>`, with the micro-batch id as its version.

    A replayed batch reuses the same identities and versions, so committed writes are skipped.
    This requires task names derived from the data, such as a file or a target; a name based on a
    counter or a timestamp makes every retry look like a new write.

    With `once`, a previously committed task is skipped under any batch id. Use it when tasks are
    files: batch ids restart at 0 after a checkpoint is lost, and files get regrouped.

    A table may be given as a path. It is opened as a `Table` or, with `table_format`, as a
    `NativeTable` in that format.
    """

    def __init__(
        self, app_id: str, once: bool = False, table_format: str | None = None
    ):
        if app_id is None:
            raise ValueError("a writer needs an application id")
        self.app_id = app_id
        self.once = once
        self.table_format = table_format
        self._opened: dict[str, Table | NativeTable] = {}

    def identity(self, task: str) -> str:
        """Return the transaction identity under which a table records this writer's task."""
        return f"{self.app_id}/{task}"

    def append(
        self,
        rows: DataFrame,
        table: Table | NativeTable | str,
        batch_id: int,
        task: str,
    ) -> WriteResult:
        """Append the rows of one task, unless the write has already been committed."""
        if batch_id is None or task is None:
            raise ValueError("a write needs a batch id and a task")
        version = 0 if self.once else batch_id
        return self._open(rows, table).append(rows, self.identity(task), version)

    def append_tasks(
        self, rows: DataFrame, table: Table | str, batch_id: int, task: Column | str
    ) -> WriteResult:
        """Append any number of tasks in one write and one commit; `task` gives each row's task.

        Unless all are skipped, each task's outcome is recorded in the table's `outcomes` report.
        `rows` is evaluated twice and must be deterministic, as a micro-batch is.
        """
        table = self._open(rows, table)
        if isinstance(table, NativeTable):
            raise ValueError("a native table takes one identity per commit; use append")
        write = table.begin()
        task_rows = rows.withColumn(
            "_task", F.coalesce(task, F.raise_error("a row has no task"))
        )
        requests = task_rows.groupBy("_task").agg(F.count("*").alias("row_count"))
        with (
            materialized(
                self._resolve(requests, table, batch_id, ["_task"])
            ) as outcomes,
            # Usually few tasks are skipped, so they can be broadcast to avoid shuffling the rows.
            materialized(
                outcomes.filter(f"NOT {IS_APPENDED}").select(*requests.columns)
            ) as skipped,
        ):
            write.stage_writes(
                build_ledger_entries(outcomes.filter(IS_APPENDED), ["_task"]),
                join_salted(
                    task_rows, skipped, ["_task"], "row_count", "left_anti"
                ).drop("_task"),
                {OUTCOMES: outcomes.drop("_task")},
            )
        return write.commit()

    def stage_tasks(
        self,
        requests: DataFrame,
        get_rows: Transform,
        write: PendingWrite,
        batch_id: int,
        task: Sequence[str],
        attempt: str | None = None,
        screen: Transform = lambda outcomes: outcomes,
    ) -> None:
        """Stage tasks like `append_tasks`, leaving the caller to extend and commit the write.

        `requests` has one row per write, even an empty one, with its `row_count` and the `task`
        columns. `get_rows` returns the rows of the requests to append. If a task can have multiple
        requests, the `attempt` column orders them, and only the first can be appended. `screen` may
        filter out requests after their outcomes are resolved.
        """
        outcomes = self._resolve(requests, write.table, batch_id, task, attempt)
        _stage_outcomes(screen(outcomes), get_rows, write, task)

    def any_lands(
        self, requests: DataFrame, table: Table, batch_id: int, task: Sequence[str]
    ) -> bool:
        """Return whether `stage_tasks` would append any of these requests."""
        return (
            not self._resolve(requests, table, batch_id, task)
            .filter(IS_APPENDED)
            .isEmpty()
        )

    def _resolve(
        self,
        requests: DataFrame,
        table: Table,
        batch_id: int,
        task: Sequence[str],
        attempt: str | None = None,
    ) -> DataFrame:
        """Add txn_app_id, txn_version and `outcome` ('appended' or 'skipped') to each request."""
        with_identity = requests.withColumns(
            {
                "txn_app_id": build_identity(F.lit(self.app_id), *task),
                "txn_version": F.lit(batch_id).cast("long"),
            }
        )
        with_versions = with_recorded_version(
            with_identity, table, _scope_columns(task)
        )
        can_append = "recorded_version IS NULL"
        if not self.once:
            can_append = f"({can_append} OR recorded_version < txn_version)"
        if attempt is not None:
            attempts = requests.groupBy(*task).agg(
                F.min(attempt).alias("first_attempt"),
                F.count("*").alias("attempt_count"),
            )
            with_versions = join_lookup(
                with_versions, attempts.filter("attempt_count > 1"), task
            )
            can_append += f" AND (first_attempt IS NULL OR first_attempt = `{attempt}`)"
        return with_versions.select(
            *with_identity.columns,
            F.expr(f"if({can_append}, 'appended', 'skipped') AS outcome"),
        )

    def _open(
        self, rows: DataFrame, table: Table | NativeTable | str
    ) -> Table | NativeTable:
        if isinstance(table, Table | NativeTable):
            return table
        path, spark = str(table), rows.sparkSession
        if path not in self._opened:
            self._opened[path] = (
                NativeTable(spark, path, self.table_format)
                if self.table_format
                else Table(spark, path)
            )
        return self._opened[path]


def stage_without_identities(
    requests: DataFrame, get_rows: Transform, write: PendingWrite, task: Sequence[str]
) -> None:
    """Like `IdempotentWriter.stage_tasks`, but at-least-once: every request is appended."""
    outcomes = requests.selectExpr(
        "*",
        "CAST(NULL AS STRING) AS txn_app_id",
        "CAST(NULL AS BIGINT) AS txn_version",
        "'appended' AS outcome",
    )
    _stage_outcomes(outcomes, get_rows, write, task)


def build_ledger_entries(appended: DataFrame, task: Sequence[str]) -> DataFrame:
    """Return the ledger entries for the appended writes."""
    return appended.select(
        "txn_app_id", *_scope_columns(task), "txn_version", "row_count"
    )


def with_recorded_version(
    requests: DataFrame, table: Table, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the highest version that the table has recorded for each request's `txn_app_id`.

    `scope` lists additional identity columns; an entry recorded without them matches any value. The
    ledger is prefiltered to the requested identities, so a small batch does not shuffle all of it.
    """
    if not table.commits():
        return requests.selectExpr("*", "CAST(NULL AS BIGINT) AS recorded_version")
    ledger = prefilter(
        table.ledger().filter("txn_app_id IS NOT NULL"), requests.select("txn_app_id")
    )
    # As in `join_lookup`, the null-safe join key lets AQE split the partition of a skewed identity.
    join_conditions = ["offered.txn_app_id <=> entry.txn_app_id"] + [
        f"(entry.`{name}` IS NULL OR entry.`{name}` = offered.`{name}`)"
        for name in scope
        if name in ledger.columns
    ]
    identity_keys = ["txn_app_id", *scope]
    recorded_versions = (
        requests.select(*identity_keys)
        .distinct()
        .alias("offered")
        .join(
            hint_shuffle_join(ledger).alias("entry"),
            F.expr(" AND ".join(join_conditions)),
        )
        .groupBy(*(f"offered.`{name}`" for name in identity_keys))
        .agg(F.max("entry.txn_version").alias("recorded_version"))
    )
    return join_lookup(requests, hint_shuffle_join(recorded_versions), identity_keys)


def _stage_outcomes(
    outcomes: DataFrame, get_rows: Transform, write: PendingWrite, task: Sequence[str]
) -> None:
    write.stage({OUTCOMES: outcomes})
    appended = write.staged(OUTCOMES).filter(IS_APPENDED)
    write.stage_writes(build_ledger_entries(appended, task), get_rows(appended))


def _scope_columns(task: Sequence[str]) -> Sequence[str]:
    """Return the columns of a composite task key, or none for a single-column key.

    They are also recorded separately so that ('a/b', 'c') does not collide with ('a', 'b/c').
    """
    return task if len(task) > 1 else ()
