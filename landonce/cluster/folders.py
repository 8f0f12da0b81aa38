"""List and read a directory tree on the executors, representing files as DataFrame rows.

`root` is a fully qualified path, and a file's `name` is its path relative to `root`.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landonce.cluster.scratch import materialize
from landonce.cluster.tasks import ship_module_to_executors

LISTING_SCHEMA = "name STRING, modificationTime TIMESTAMP, length LONG"

_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 10_000


def is_reachable(root: str) -> bool:
    """Return whether `root` is a directory accessible via the PyArrow file systems tasks use."""
    try:
        fs, prefix = _resolve_file_system(root)
        return fs.get_file_info(prefix).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Recursively list files ending in `suffix`, skipping those Spark treats as hidden.

    Each directory level is listed in parallel. The result is materialized with `LISTING_SCHEMA`.
    """

    def list_children(dir_names: Iterator[str]) -> Iterator[dict]:
        fs, prefix = _resolve_file_system(root)
        for name in dir_names:
            for info in fs.get_file_info(
                FileSelector(prefix + name, allow_not_found=bool(name))
            ):
                if _is_hidden(info.base_name):
                    continue
                if info.type == FileType.Directory:
                    yield {"name": f"{name}{info.base_name}/"}
                elif info.is_file and info.base_name.endswith(suffix):
                    yield _to_listing_row(name + info.base_name, info)

    level_dfs = []
    pending_df = spark.sql("SELECT '' AS name")
    while count := pending_df.count():
        dirs_df = pending_df.repartition(
            min(count, spark.sparkContext.defaultParallelism), "name"
        )
        level_dfs.append(
            materialize(_map_name_partitions(dirs_df, list_children, LISTING_SCHEMA))
        )
        pending_df = level_dfs[-1].where("length IS NULL").select("name")
    return reduce(DataFrame.union, level_dfs).where("length IS NOT NULL")


def read_files(names: DataFrame, root: str) -> DataFrame:
    """Read files' current `LISTING_SCHEMA` fields and `content`, skipping empty or missing ones."""

    def read_partition(file_names: Iterator[str]) -> Iterator[dict]:
        fs, prefix = _resolve_file_system(root)
        for name in file_names:
            # Get the mtime before reading so a concurrent overwrite is detected as a change later.
            if not (info := fs.get_file_info(prefix + name)).is_file:
                continue
            try:
                with fs.open_input_file(prefix + name) as file:
                    content = file.read()
            except FileNotFoundError:
                continue
            if content:
                yield _to_listing_row(name, info) | {"content": content}

    return _map_name_partitions(
        names, read_partition, f"{LISTING_SCHEMA}, content BINARY"
    )


def _map_name_partitions(
    names: DataFrame, func: Callable[[Iterator[str]], Iterator], ddl: str
) -> DataFrame:
    """Apply `func` to each partition's `name` values and emit its rows in small Arrow batches."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in func(
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            rows.append(row)
            buffered_bytes += len(row.get("content", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return names.mapInArrow(process_partition, schema)


def _resolve_file_system(root: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for `root` and the path prefix of its contents."""
    if root.startswith("file:"):
        fs = LocalFileSystem()
        path = root.removeprefix("file:")
    else:
        fs, path = FileSystem.from_uri(quote(root, safe="/:@"))
    return fs, path.rstrip("/") + "/"


def _is_hidden(name: str) -> bool:
    is_dotfile_or_partial = name.startswith(".") or name.endswith("._COPYING_")
    return is_dotfile_or_partial or (name.startswith("_") and "=" not in name)


def _to_listing_row(name: str, info: FileInfo) -> dict:
    """Build a listing row, truncating the mtime to milliseconds to match Spark's readers."""
    mtime_micros = info.mtime_ns // 1_000_000 * 1_000
    return {"name": name, "modificationTime": mtime_micros, "length": info.size}


ship_module_to_executors(read_files)
