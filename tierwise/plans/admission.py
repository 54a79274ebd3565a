"""Validation of raw rows against all declared rules before they are written to platform tables."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tierwise.functions.dates import timestamp_ntz_literal
from tierwise.functions.text import normalize_text_key
from tierwise.operators import screening
from tierwise.operators.intake import with_defaults
from tierwise.operators.joins import filter_by_batch_keys, union_all
from tierwise.operators.ranking import get_max_id
from tierwise.operators.rules import NOT_ALLOWED
from tierwise.plans.history import ERASURE_LOG_TABLE
from tierwise.session import map_concurrently
from tierwise.sources.catalog import open_platform
from tierwise.sources.layouts import get_platform_table_names
from tierwise.sources.schemas import (
    LOOKUP_KINDS,
    LOOKUPS,
    PLATFORM_TABLES,
    POST_COMMENTS,
    VALIDATED_TABLES,
    USERS,
    Table,
)
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import Warehouse

# Parent tables load before their children. A stage's branches run concurrently, each sequentially.
_LOAD_STAGES = (
    (["lookups"], ["users"]),
    (["creators", "posts"], ["payment_methods"]),
    (
        ["post_comments"],
        ["tiers", "subscriptions", "invoices"],
        ["reactions"],
        ["post_tags"],
    ),
)

# Reports filter these fact tables by time. Sorting enables data skipping via Parquet statistics.
_FILE_SORT_COLUMNS = {
    "invoices": "issued_at",
    "posts": "published_at",
    "reactions": "reacted_at",
}


def run_in_dependency_order(
    draft: Warehouse, load_table: Callable[[Table], None]
) -> None:
    """Call ``load_table`` for each export table whose batch is not yet committed to the draft."""

    def run_branch(branch: list[str]) -> None:
        for name in branch:
            if not draft.has_batch(name, 0):
                load_table(VALIDATED_TABLES[name])

    for stage in _LOAD_STAGES:
        map_concurrently(draft.spark, run_branch, stage)


def validate_export_table(
    raw: DataFrame,
    table: Table,
    warehouse: Warehouse,
    as_of: datetime,
    adding: bool = False,
) -> DataFrame:
    """Return an export table's distinct rows, each with its first rejection ``reason``, if any.

    Foreign keys must match rows in ``warehouse``. When ``adding`` to the existing table instead of
    replacing it, keys and nicknames must also be new. Existing tables are then filtered to the
    keys in the batch, so that a small append does not shuffle them.

    The result is materialized because it is read several times. Caching would keep every shuffle
    partition, however small, and each task reading one would report metrics for all upstream joins.
    """

    def get_parent_ids(column: str) -> DataFrame:
        parent = table.references[column]
        ids = (
            stored_rows(warehouse, parent)
            .select(*PLATFORM_TABLES[parent].key)
            .toDF(column)
        )
        return filter_by_batch_keys(ids, raw, column) if adding else ids

    df = screening.validate_unique_keys(raw, table)
    df = screening.validate_values(
        with_defaults(df, table, timestamp_ntz_literal(as_of)), table
    )
    if table == LOOKUPS:
        df = screening.reject_where(
            df, ~col("kind").isin(*LOOKUP_KINDS), f"{NOT_ALLOWED}:kind"
        )
    if table == USERS:
        df = screening.validate_unique_nicknames(df)
    if adding:
        df = _reject_existing_conflicts(df, raw, table, warehouse)
    foreign_keys = [
        column for column, parent in table.references.items() if parent != table.name
    ]
    df = screening.validate_foreign_keys(
        df, {column: get_parent_ids(column) for column in foreign_keys}
    )
    if table == POST_COMMENTS:
        df = screening.validate_reply_chains(
            df, get_parent_ids("parent_comment_id") if adding else None
        )
    return materialize(df)


def stored_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a platform table, or return an empty DataFrame if it does not exist yet."""
    if name in warehouse:
        return warehouse.read(name)
    return warehouse.spark.createDataFrame([], PLATFORM_TABLES[name].schema).limit(0)


def last_id(warehouse: Warehouse, table: Table) -> int:
    """Return a table's highest id, including erased ids so that they are never reused."""
    ids = stored_rows(warehouse, table.name).select(table.key[0])
    if ERASURE_LOG_TABLE in warehouse:
        erased = warehouse.read(ERASURE_LOG_TABLE).where(
            col("table_name") == table.name
        )
        ids = ids.union(erased.select(col("row_key").cast("long")))
    return get_max_id(ids, table.key[0])


def to_platform_rows(
    validated: DataFrame, table: Table, targets: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Map an export table's valid rows to all its platform tables, or only to ``targets``."""
    views = open_platform(
        validated.sparkSession, {table.name: screening.get_valid_rows(validated, table)}
    )
    names = targets or get_platform_table_names(table.name)
    rows_by_table = {name: PLATFORM_TABLES[name].conform(views[name]) for name in names}
    for name in rows_by_table.keys() & _FILE_SORT_COLUMNS.keys():
        rows_by_table[name] = rows_by_table[name].sortWithinPartitions(
            _FILE_SORT_COLUMNS[name]
        )
    return rows_by_table


def summary(table: Table, raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Return one row that counts every input row as duplicate, invalid, orphaned or loaded."""
    rows_read = raw.agg(count("*")).scalar()
    is_orphaned = col("reason").startswith(screening.ORPHANED)
    outcome_counts = validated.agg(
        count_if(~is_orphaned).alias("rows_invalid"),
        count_if(is_orphaned).alias("rows_orphaned"),
        count_if(col("reason").isNull()).alias("rows_loaded"),
    )
    return outcome_counts.select(
        lit(table.name).alias("table_name"),
        rows_read.alias("rows_read"),
        (rows_read - sum(map(col, outcome_counts.columns))).alias("rows_repeated"),
        *outcome_counts.columns,
    )


def _reject_existing_conflicts(
    df: DataFrame, raw: DataFrame, table: Table, warehouse: Warehouse
) -> DataFrame:
    target_tables = (
        get_platform_table_names(table.name) if table == LOOKUPS else [table.name]
    )
    existing_keys = union_all(
        stored_rows(warehouse, name).select(*PLATFORM_TABLES[name].key).toDF(*table.key)
        for name in target_tables
    )
    df = screening.reject_conflicts(
        df, filter_by_batch_keys(existing_keys, raw, table.key), "key"
    )
    if table != USERS:
        return df
    name = normalize_text_key("nickname").alias("_name")
    existing_names = filter_by_batch_keys(
        stored_rows(warehouse, USERS.name).select(name), raw.select(name), "_name"
    )
    return screening.reject_conflicts(
        df.select("*", name), existing_names, "nickname"
    ).drop("_name")
