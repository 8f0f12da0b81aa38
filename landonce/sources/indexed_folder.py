"""A landing folder whose files are listed, indexed and read by the executors.

Spark's file source tracks every file of a folder in driver memory. Here, tasks list the folder
instead and write the names of new archives to Parquet listings inside the checkpoint. The
streaming source tracks only those few listings, and its tasks read the archives they reference.
An archive is new if it is not in any listing that the checkpoint has assigned to a micro-batch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files, folders
from landonce.cluster.scratch import materialize, scratch_scope
from landonce.functions.paths import ARCHIVE_SUFFIX
from landonce.operators.joins import hint_shuffle_join
from landonce.operators.running import with_preceding_aggregates
from landonce.settings import get_shuffle_partitions
from landonce.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS
from landonce.sources.landing_folder import LandingFolder

_LISTINGS = "listings"

# Target bytes per read task, and the estimated cost of opening a file, expressed in bytes.
_TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 16 * 1024


def open_landing(
    spark: SparkSession, landing: LandingFolder, checkpoint: str
) -> LandingFolder:
    """Return `landing` as an `IndexedFolder`, or unchanged if Spark's file source is required.

    The file source is required if it created the checkpoint or only Hadoop can access the folder.
    """
    if not files.exists(spark, f"{checkpoint}/{_LISTINGS}"):
        has_source_log = files.exists(spark, f"{checkpoint}/sources")
        if has_source_log or not folders.is_reachable(
            files.qualify_path(spark, landing.root)
        ):
            return landing
    return IndexedFolder(
        landing.root,
        landing.max_bytes_per_batch,
        landing.unescape,
        checkpoint=str(checkpoint),
    )


@dataclass(frozen=True, kw_only=True)
class IndexedFolder(LandingFolder):
    """A landing folder that scales to any number of archives, for the stream using `checkpoint`."""

    checkpoint: str

    is_spread = True

    def stream(self, spark: SparkSession) -> DataFrame:
        """Like `LandingFolder.stream`, but for a single run over the archives currently present."""
        run_dir = files.generate_unique_path(f"{self.checkpoint}/{_LISTINGS}", "run")
        with scratch_scope():
            all_files = self._list(spark)
            new_files = materialize(
                all_files.join(
                    hint_shuffle_join(self._assigned(spark)), "name", "left_anti"
                )
            )
            files.make_folder(spark, f"{self.checkpoint}/{_LISTINGS}")
            for batch_index, listing in enumerate(self._batches(new_files)):
                listing.write.parquet(f"{run_dir}/{batch_index}")
            num_tasks = _read_task_count(all_files)
        reader = spark.readStream.schema(folders.LISTING_SCHEMA).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", 1)
        return self._open(reader.parquet(f"{files.escape_glob(run_dir)}/*"), num_tasks)

    def read_some(self, requested_files: DataFrame) -> DataFrame:
        return self._open(requested_files, _read_task_count(requested_files))

    def stamps(self, spark: SparkSession) -> DataFrame:
        return self._described(self._list(spark).filter("length > 0"))

    def locations(self, spark: SparkSession) -> DataFrame:
        return self._list(spark).select(F.col("name").alias("location"))

    def planned_paths(
        self, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> DataFrame:
        planned_files = self._described(self._assigned(spark, batch_id))
        return planned_files.select("path", F.col("name").alias("location"))

    def _list(self, spark: SparkSession) -> DataFrame:
        return folders.list_files(
            spark, files.qualify_path(spark, self.root), ARCHIVE_SUFFIX
        )

    def _open(self, listing: DataFrame, num_tasks: int) -> DataFrame:
        root = files.qualify_path(listing.sparkSession, self.root)
        names = listing.select("name").repartition(num_tasks, "name")
        return self._described(folders.read_files(names, root)).drop("name")

    def _described(self, listing: DataFrame) -> DataFrame:
        return self._with_stamp(
            listing.select(self._unescaped(F.col("name")).alias("path"), "*")
        )

    def _assigned(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read the listings assigned to `batch_id`, or to all micro-batches if it is None."""
        source_log_dir, rows = f"{self.checkpoint}/sources/0", []
        if batch_id is not None:
            rows = self._source_files(spark, self.checkpoint, batch_id).collect()
        elif files.count_glob_matches(spark, source_log_dir, "[0-9]*"):
            log_entries = spark.read.schema("path STRING").json(
                files.escape_glob(source_log_dir)
            )
            rows = log_entries.filter("path IS NOT NULL").distinct().collect()
        root = files.escape_glob(f"{self.checkpoint}/{_LISTINGS}")
        paths = [f"{root}/{row.path.rpartition(f'/{_LISTINGS}/')[2]}" for row in rows]
        if not paths:
            return spark.createDataFrame([], folders.LISTING_SCHEMA).limit(0)
        return spark.read.schema(folders.LISTING_SCHEMA).parquet(*paths)

    def _batches(self, new_files: DataFrame) -> Iterator[DataFrame]:
        """Yield listings to write. With a byte limit, each is one file, filled oldest first."""
        if self.max_bytes_per_batch is None:
            yield from () if new_files.isEmpty() else (new_files,)
            return
        order_cols = ["modificationTime", "name"]
        aggregates = {"before": ("sum", F.col("length")), "place": ("sum", F.lit(1))}
        remaining = ranked = materialize(
            with_preceding_aggregates(new_files, [], order_cols, **aggregates)
            .fillna(0, list(aggregates))
            .orderBy("place")
        )
        while (batch_start := remaining.agg(F.min("place"), F.min("before")).first())[
            0
        ] is not None:
            within_limit = (
                F.col("before") + F.col("length")
                <= batch_start[1] + self.max_bytes_per_batch
            )
            batch = remaining.filter(within_limit | (F.col("place") == batch_start[0]))
            yield batch.select(*new_files.columns).repartition(1)
            remaining = ranked.filter(F.col("place") >= batch_start[0] + batch.count())


def _read_task_count(listing: DataFrame) -> int:
    spark = listing.sparkSession
    cost_bytes = listing.agg(F.sum(F.col("length") + _OPEN_COST_BYTES)).first()[0] or 0
    tasks_by_size = min(
        math.ceil(cost_bytes / _TASK_BYTES), get_shuffle_partitions(spark)
    )
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)
