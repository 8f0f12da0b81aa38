"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet. Unlike cached blocks, they survive executor loss and
give the optimizer accurate size statistics for planning the next step.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from landonce.cluster import files

# A single row may contain an entire extracted file. Small row groups and frequent size checks
# limit memory usage in Parquet writers and readers.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`. It is not cleaned up automatically."""
    return files.generate_unique_path(_get_scratch_root(spark), purpose)


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that yields a unique scratch path and deletes it on exit."""
    return files.temporary_folder(spark, _get_scratch_root(spark), purpose)


def create_app_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique scratch directory that is deleted when the application exits."""
    return files.create_app_temp_folder(spark, _get_scratch_root(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Files are deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    if (scope := _scope.get()) is not None:
        return scope.enter_context(materialized(df))
    return materialize_to_folder(
        df, f"{create_app_scratch_folder(df.sparkSession, 'step')}/rows"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's `materialize` output on exit. Every micro-batch runs in such a scope."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and delete its files when the context exits."""
    with temporary_folder(df.sparkSession, "step") as folder:
        yield materialize_to_folder(df, folder)


def materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet to `folder`, which must not exist yet, and read it back."""
    df.write.options(**_SMALL_ROW_GROUPS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(folder))


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, falling back to a local temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landonce-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/landonce"
