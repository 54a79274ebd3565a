"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
planner accurate size statistics, so that it broadcasts a join side only when it is actually small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources.files import WRITE_OPTIONS, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[SharedPath]] = ContextVar("written_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, deleted when the Spark application ends."""
    return str(
        _get_scratch_folder(spark, _get_checkpoint_root(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back in ``spark`` (by default, their own session).

    The files last until the enclosing :func:`scratch_scope` or the Spark application ends.
    """
    spark = spark or rows.sparkSession
    path = SharedPath(spark, new_scratch_path(spark, "table"))
    rows.write.options(**WRITE_OPTIONS["parquet"]).parquet(str(path))
    _scoped_paths.get([]).append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(str(path))
    _materialized_paths[materialized_df] = path
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result, which must no longer be in use."""
    _materialized_paths.pop(df).delete()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread wrote within the scope."""
    token = _scoped_paths.set([])
    try:
        yield
    finally:
        for path in _scoped_paths.get():
            path.delete()
        _scoped_paths.reset(token)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope_paths = _scoped_paths.get([])
        with scratch_scope():
            result = materialize(step(*args, **kwargs))
            outer_scope_paths.append(_scoped_paths.get().pop())
        return result

    return wrapper


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in this context finishes.

    The files otherwise remain until garbage collection, so a job with many materialized steps needs
    disk space for all of its shuffles rather than just the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for reuse across writes in this context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-"))
    return sc.getCheckpointDir()


@cache
def _get_scratch_folder(spark: SparkSession, root: str) -> SharedPath:
    folder = SharedPath(spark, root) / f"tierwise-scratch-{uuid.uuid4().hex}"
    folder.create_until_exit()
    return folder
