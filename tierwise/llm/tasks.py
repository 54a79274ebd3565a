"""Helpers for running NumPy and Arrow code in Spark tasks, in size-bounded chunks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.llm.arrays import batch_slices
from tierwise.sources.files import SharedPath
from tierwise.sources.scratch import new_scratch_path

Columns = Sequence[np.ndarray | pa.Array | list]

# Array operations need a few dozen bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 128

# The JVM and the Python worker each hold a few off-heap copies of a batch.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column | str],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema``, replacing existing columns with the same names.

    ``func`` takes one Arrow array per input and returns one array per output column. It is called
    on chunks of rows sized to about ``chunk_bytes`` of the first input.
    """
    _prepare_session(df.sparkSession)
    result_type = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in batch_slices(_sizes(batch.field(0)), chunk_bytes):
                yield _to_record_batch(
                    func(*batch[chunk].flatten()), arrow_schema
                ).to_struct_array()
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice to push down a result filter.
    udf = arrow_udf(compute_chunks, result_type).asNondeterministic()
    columns = (col(column) if isinstance(column, str) else column for column in inputs)
    input_struct = struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(columns))
    )
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_col, udf(input_struct))
    return computed.withColumns(
        {name: col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
    size_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk, sized to about ``chunk_bytes`` of ``size_col``, to any number of rows."""

    def compute_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in batch_slices(_sizes(batch[size_col]), chunk_bytes):
                yield func(batch[chunk])
            pa.default_memory_pool().release_unused()

    return map_partitions(df, compute_chunks, output_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Map each partition's record batches to any number of rows matching ``output_schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        output_schema,
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while n_buffered + len(batch) >= batch_size:
            yield pa.concat_batches([*buffer, batch[: batch_size - n_buffered]])
            batch = batch[batch_size - n_buffered :]
            buffer = []
            n_buffered = 0
        buffer.append(batch)
        n_buffered += len(batch)
    if n_buffered:
        yield pa.concat_batches(buffer)


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for actions inside the context and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


class ResultTable:
    """An append-only Parquet table of per-block results in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, columns: str):
        self._spark = spark
        self._schema = StructType.fromDDL(columns)
        self._folder = new_scratch_path(spark, "results")
        self.add(spark.createDataFrame([], self._schema).limit(0))

    def add(self, df: DataFrame) -> None:
        df.select(*self._schema.names).write.parquet(self._folder, mode="append")

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder)


def _sizes(column: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes. Integer values are interpreted as byte counts."""
    if pa.types.is_list(column.type):
        column = pc.multiply(column.value_lengths().cast(pa.int64()), 4)
    elif not pa.types.is_integer(column.type):
        column = pc.binary_length(column)
    return column.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    """Zip and distribute this package to executors, unless it runs from an already shipped archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    archive_path = SharedPath(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    archive_path.publish(buffer.getvalue())
    context.addPyFile(archive_path.qualified())
