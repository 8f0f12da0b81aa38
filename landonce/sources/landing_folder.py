"""Streaming source for a landing folder that senders upload zip files to."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from landonce.cluster import files
from landonce.functions.paths import ARCHIVE_SUFFIX
from landonce.operators.joins import semi_join_selective
from landonce.schemas import BINARY_FILE_SCHEMA
from landonce.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS


@dataclass(frozen=True)
class LandingFolder:
    """Reads the archives under `root` recursively.

    An archive is identified by its path relative to the root, so identical base names from
    different senders do not collide. If uploads escape file names, `unescape` restores them.

    Spark ignores files and folders whose name starts with a dot or an underscore. Senders should
    upload under such a name, or one without `.zip`, and rename the file once the upload completes.
    """

    root: str
    max_bytes_per_batch: int | None = None
    unescape: Callable[[Column], Column] | None = None

    # Whether the archives are already evenly distributed across enough partitions.
    is_spread = False

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream one row per new archive: path, modificationTime, length, content and stamp.

        Each path is ingested once per checkpoint. A replayed micro-batch reads the current file
        contents. The stamp (size and modification time) changes when a file is overwritten.
        """
        reader = _session_for_small_files(spark).readStream.options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return self._load(spark, reader)

    def read(self, spark: SparkSession) -> DataFrame:
        """Like `stream`, but batch-read all current archives, opening them only for `content`."""
        return self._load(spark, _session_for_small_files(spark).read)

    def read_some(self, requested_files: DataFrame) -> DataFrame:
        """Like `read`, but limited to `requested_files`, a persisted subset of `stamps` rows."""
        min_mtime_micros = requested_files.selectExpr(
            "unix_micros(min(modificationTime))"
        ).first()[0]
        # This predicate is pushed down, so the reader evaluates it before opening a file.
        is_recent = F.col("modificationTime") >= F.timestamp_micros(
            F.lit(min_mtime_micros)
        )
        return semi_join_selective(
            self.read(requested_files.sparkSession).filter(is_recent),
            requested_files.select("path"),
        )

    def stamps(self, spark: SparkSession) -> DataFrame:
        """Return file metadata only: the output of `read` without `content`."""
        return self.read(spark).drop("content")

    def locations(self, spark: SparkSession) -> DataFrame:
        """Return the `location` of every archive currently present, including empty files."""
        return files.get_input_paths(self.read(spark)).toDF("location")

    def planned_paths(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> DataFrame:
        """Return `path` and `location` for the files the checkpoint assigned to a micro-batch.

        The batch itself has no row for a file that is empty or has since been deleted.
        """
        decoded_path = files.decode_uri(F.col("path"))
        return self._source_files(spark, checkpoint, batch_id).select(
            self._relative(spark, decoded_path).alias("path"),
            decoded_path.alias("location"),
        )

    def _source_files(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> DataFrame:
        log_path = f"{checkpoint}/sources/0/{batch_id}"
        if not files.exists(spark, log_path):
            log_path += ".compact"
        log_entries = spark.read.schema("path STRING, batchId BIGINT").json(
            files.escape_glob(log_path)
        )
        return log_entries.filter(f"batchId = {batch_id}")

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        archives = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(recursiveFileLookup=True, pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
            .load(files.escape_glob(self.root))
        )
        return self._with_stamp(
            archives.withColumn("path", self._relative(spark, F.col("path")))
        )

    def _with_stamp(self, listing: DataFrame) -> DataFrame:
        return listing.withColumn(
            "stamp", F.expr("length || '@' || unix_micros(modificationTime)")
        )

    def _relative(self, spark: SparkSession, absolute_path: Column) -> Column:
        def strip_scheme(path: Column) -> Column:
            return F.regexp_replace(path, r"\A[^:/]+:/+", "")

        root = strip_scheme(
            F.lit(files.qualify_path(spark, str(self.root)).rstrip("/") + "/")
        )
        return self._unescaped(
            F.substr(strip_scheme(absolute_path), F.length(root) + 1)
        )

    def _unescaped(self, relative_path: Column) -> Column:
        return self.unescape(relative_path) if self.unescape else relative_path


def _session_for_small_files(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned to pack many small files into each task."""
    session = spark.newSession()
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
        **spark.conf.getAll,
    }
    for key, value in settings.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
