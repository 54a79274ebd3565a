"""Helpers for document tables, which have an integer ``doc_id``, ``text`` and any other columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from tierwise.sources.layouts import get_export_path

ROW_KEY = ["row_id", "row_hash"]


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(get_export_path(str(directory), name))


def text_column(name: str = "text") -> Column:
    """Cast a column to string, which also handles untyped, all-null columns."""
    return col(name).cast("string")


def iter_text_batches(
    named_texts: DataFrame, max_batch_bytes: int
) -> Iterator[list[tuple]]:
    """Yield batches of (name, ``text`` bytes) for non-empty texts, one partition fetched at a time.

    Always yields at least one batch. Each has at most ``max_batch_bytes`` bytes, or a single row.
    """
    texts = named_texts.withColumn("text", text_column().cast("binary"))
    batch, batch_bytes = [], 0
    for name, text in texts.where(length("text") > 0).toLocalIterator():
        row_bytes = len(text) + len(str(name))
        if batch and batch_bytes + row_bytes > max_batch_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((name, bytes(text)))
        batch_bytes += row_bytes
    yield batch


def pack_with_row_key(documents: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct, with a ``ROW_KEY`` derived from its id and text.

    Results can be joined back on this key even if ids are null or duplicated, and the caller's
    columns cannot collide with intermediate columns.
    """
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("row_id"),
        xxhash64("doc_id", text_column()).alias("row_hash"),
        struct("*").alias("row"),
    )


def unpack_rows(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``new_cols``, replacing columns of the same name."""
    passthrough = (
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    )
    columns = {name: col("row")[name] for name in passthrough} | new_cols
    return df.select(*(column.alias(name) for name, column in columns.items()))
