"""Batch and streaming readers for the Parquet input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landonce.cluster import files
from landonce.schemas import INPUT_TABLES

# By default, a file stream silently skips files over a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = files.escape_glob(input_path(data_dir, name))
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table with its declared schema."""
    return stream_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a single Parquet file or a folder that receives new Parquet files.

    Each run reads all new files in one micro-batch, since file order does not imply row order.
    """
    path = str(path)
    reader = spark.readStream.schema(schema).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so match a single file with a glob.
        return reader.parquet(f"{files.escape_glob(path[:-1])}[{path[-1]}]")
    return reader.parquet(files.escape_glob(path))
