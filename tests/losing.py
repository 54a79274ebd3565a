"""Simulate executor loss by removing shuffle output from running jobs."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import collect_sorted_rows
from tests.metering import metered

# Use more tasks than cores so that shuffle output can be lost partway through a stage.
MULTI_WAVE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that the job returns the same rows when lost shuffle output must be recomputed."""
    with metered(spark) as baseline_metrics:
        expected = collect_sorted_rows(job())
    with metered(spark) as recovery_metrics, _inject_shuffle_loss(spark):
        assert collect_sorted_rows(job()) == expected
    assert recovery_metrics.shuffled > baseline_metrics.shuffled


@contextmanager
def _inject_shuffle_loss(spark: SparkSession) -> Iterator[None]:
    """Drop shuffle output at most once per job, since Spark aborts after a few stage retries."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")

    def drop_shuffle_outputs() -> None:
        affected_jobs = set()
        while not stop_event.wait(0.02):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_jobs = active_jobs | set(status_tracker.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
