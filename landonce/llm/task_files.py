"""File I/O for Spark tasks, for formats that Spark has no reader or writer for.

Paths are fully qualified in Spark's format and may be on any filesystem that PyArrow supports.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from landonce.cluster import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its qualified path. Raises FileExistsError if it already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    fs, fs_path = _resolve_path(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )
