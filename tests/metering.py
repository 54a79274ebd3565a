"""Collect Spark task metrics for a block of code from a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

# Simulate large inputs: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@dataclass
class TaskMetrics:
    """Row and byte totals across all tasks, plus the maximum shuffle records read by one task."""

    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    written: int = 0
    result_bytes: int = 0
    largest_task: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield a ``TaskMetrics`` that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
    for task in (event["Task Metrics"] for event in events if "Task Metrics" in event):
        metrics.read += task["Input Metrics"]["Records Read"]
        metrics.shuffled += task["Shuffle Write Metrics"]["Shuffle Records Written"]
        metrics.shuffled_bytes += task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        metrics.written += task["Output Metrics"]["Records Written"]
        metrics.result_bytes += task["Result Size"]
        shuffle_records_read = task["Shuffle Read Metrics"]["Total Records Read"]
        metrics.largest_task = max(metrics.largest_task, shuffle_records_read)
