"""Helpers for streaming from a file source and committing each micro-batch exactly once."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

from tierwise.sources.layouts import get_export_path
from tierwise.sources.schemas import EXPORT_TABLES
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.warehouse import TableChange, Warehouse

# Without a watermark, state grows unbounded; RocksDB keeps it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source in the export layout, whose table folders receive new Parquet files.

    Files are read oldest first, at most ``files_per_batch`` per table in each micro-batch.
    """

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one table of the feed as a stream with its declared schema."""
        return (
            spark.readStream.schema(EXPORT_TABLES[table].schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(get_export_path(str(self.folder), table))
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The batch timestamp, which is stable across replays,
    distinguishes new rows from those already seen.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .where("_is_new")
        .drop("_is_new")
    )


def track_first_row_per_key(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's first row, sorted by ``order_by``, in every micro-batch where it changes."""
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    first_row = F.min(struct(*order_by, "_batch_time")).alias("_first")
    return (
        timestamped_df.groupBy(*key)
        .agg(first_row, F.max("_batch_time").alias("_now"))
        .where(col("_first._batch_time") == col("_now"))
        .select(*key, *(f"_first.{name}" for name in order_by))
    )


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    build_changes: Callable[[DataFrame], Iterable[TableChange]],
) -> None:
    """Process all available data, committing the result of ``build_changes`` for each micro-batch.

    Each commit records its batch id, so a batch replayed after a restart is not applied twice.
    """
    spark = warehouse.spark

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be computed to advance the state store. Reading it back in the
        # job's own session also restores adaptive query execution, which stateful streams disable.
        materialized_df = materialize(batch_df, spark)
        if not warehouse.has_batch(stream_name, batch_id):
            warehouse.commit(
                build_changes(materialized_df), batch=(stream_name, batch_id)
            )

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option(
            "checkpointLocation", str(warehouse.root / "_checkpoints" / stream_name)
        )
        .trigger(availableNow=True)
    )
    with _apply_default_settings(spark, STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.has_batch(stream_name, 0):
        warehouse.commit(
            build_changes(materialize(spark.createDataFrame([], stream.schema)))
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
