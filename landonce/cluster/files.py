"""File system operations that Spark's readers and writers do not provide.

These helpers use the session's Hadoop configuration, so they can access any path Spark can.
"""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Makes `create_file_if_absent` thread-safe on file systems where rename overwrites the target.
_CREATE_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded Spark URI into a path."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def get_input_paths(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file Spark listed for `df`, including empty files."""
    spark = df.sparkSession
    # Join the strings in the JVM, since fetching an array costs one Py4J call per element.
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    uris = pa.array(string_utils.join(" \n", df._jdf.inputFiles()).split(), pa.string())
    return spark.createDataFrame(pa.table({"uri": uris})).select(
        decode_uri(F.col("uri")).alias("path")
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format Spark uses."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count directory entries matching a glob pattern. Return 0 if the directory is missing."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return len(fs.globStatus(glob_path) or ())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist. Other errors propagate."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file. Return False if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    with _CREATE_LOCK:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")
    return False


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory within the same file system. The destination must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def generate_unique_path(parent: str, purpose: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique directory path under `parent` and delete it when the context exits."""
    folder = generate_unique_path(parent, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create an empty directory under `parent` that is deleted when the application exits."""
    folder = generate_unique_path(parent, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
