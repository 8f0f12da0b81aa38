"""Collect task shuffle metrics for the test session from Spark's event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class ShuffleMetrics:
    rows_written: int = 0
    bytes_written: int = 0
    most_rows_read: int = 0
    most_task_memory: int = 0
    result_bytes: int = 0
    rows_scanned: int = 0


@contextmanager
def watch_shuffles(spark, folder):
    """Log Spark events to an empty directory and yield metrics that are populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(Path(folder).as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield (metrics := ShuffleMetrics())
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    for event in map(json.loads, Path(folder, "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            write_metrics = task_metrics["Shuffle Write Metrics"]
            read_metrics = task_metrics["Shuffle Read Metrics"]
            metrics.rows_written += write_metrics["Shuffle Records Written"]
            metrics.bytes_written += write_metrics["Shuffle Bytes Written"]
            metrics.most_rows_read = max(
                metrics.most_rows_read, read_metrics["Total Records Read"]
            )
            peak_memory = task_metrics["Peak Execution Memory"]
            metrics.most_task_memory = max(metrics.most_task_memory, peak_memory)
            metrics.result_bytes += task_metrics["Result Size"]
            metrics.rows_scanned += task_metrics["Input Metrics"]["Records Read"]
