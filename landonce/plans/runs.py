"""Jobs that monitor streaming queries using their run reports and checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from landonce.operators import stream_health
from landonce.sources.inputs import read_input


def stream_run_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each run, with a one-line reason for each failure."""
    return stream_health.get_run_statuses(read_input(spark, data_dir, "stream_runs"))


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stream's periods of consecutive failures, including ongoing outages."""
    return stream_health.find_outages(read_input(spark, data_dir, "stream_runs"))


def checkpoint_reset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables whose stream restarted with a new query ID."""
    return stream_health.find_checkpoint_resets(
        read_input(spark, data_dir, "stream_runs")
    )


def restart_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each stream would resume, replay safely or silently drop data on restart."""
    checkpoints = read_input(spark, data_dir, "checkpoint_files")
    return stream_health.forecast_restarts(
        checkpoints, read_input(spark, data_dir, "log_files")
    )
