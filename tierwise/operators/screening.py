"""Validation of raw rows before they are loaded.

Validated rows have a rejection ``reason``, which is null if the row can be loaded. Its format is
``violation:column``, and only the first violation found is recorded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tierwise.functions.text import to_canonical_value, normalize_text_key
from tierwise.operators.chains import resolve_chains
from tierwise.operators.joins import (
    DUPLICATE_SKEW_THRESHOLD,
    splittable_join,
    with_group_totals,
    with_duplicate_counts,
)
from tierwise.operators.rules import ALL_VIOLATIONS, first_violation, build_table_rules
from tierwise.sources.schemas import Table
from tierwise.sources.scratch import materialize

ORPHANED = "orphaned"
NOT_FIRST = "not_first"
TAKEN = "taken"


def validate_values(
    df: DataFrame, table: Table, violation_types: Sequence[str] = ALL_VIOLATIONS
) -> DataFrame:
    """Reject rows that violate any of the table's field-level rules."""
    return _with_reason(df, first_violation(build_table_rules(table, violation_types)))


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark the rows that match ``condition`` as rejected with ``reason``."""
    return _with_reason(df, when(condition, reason))


def validate_unique_nicknames(users: DataFrame) -> DataFrame:
    """Reject all users sharing a nickname except the one with the lowest id, valid or not."""
    normalized = users.withColumn("_name", normalize_text_key("nickname"))
    with_counts = with_duplicate_counts(normalized, ["_name"], "user_id", "left")
    is_duplicate = col("user_id") > col("first_holder")
    return reject_where(with_counts, is_duplicate, f"{NOT_FIRST}:nickname").drop(
        "_name", "holders", "first_holder"
    )


def validate_unique_keys(df: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates, and reject all but the first of the distinct rows that share a key.

    Duplicate keys are found from the key columns alone, and only their rows are compared in full.
    """
    duplicate_keys = materialize(df.groupBy(*table.key).count().where(col("count") > 1))
    max_rows_per_key = duplicate_keys.agg(F.max("count")).first()[0]
    if max_rows_per_key is None:
        return df
    if max_rows_per_key > DUPLICATE_SKEW_THRESHOLD:
        df = df.distinct()
    sort_key = struct(*(table.first_by or table.columns))
    candidates = materialize(
        splittable_join(df, duplicate_keys, table.key, "left_semi").distinct()
    )
    with_first = with_group_totals(
        candidates, table.key, F.min(sort_key).alias("_first")
    )
    resolved = reject_where(
        with_first, sort_key != col("_first"), f"{NOT_FIRST}:key"
    ).drop("_first")
    unique_rows = splittable_join(df, duplicate_keys, table.key, "left_anti")
    return resolved.unionByName(unique_rows, allowMissingColumns=True)


def reject_conflicts(
    df: DataFrame, existing_keys: DataFrame, key_name: str
) -> DataFrame:
    """Reject rows that match a row of ``existing_keys`` on all of its columns."""
    flagged_keys = existing_keys.distinct().withColumn("_held", lit(True))
    joined = splittable_join(df, flagged_keys, existing_keys.columns, "left")
    return reject_where(joined, col("_held"), f"{TAKEN}:{key_name}").drop("_held")


def validate_foreign_keys(
    df: DataFrame, parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject rows with a non-null foreign key that matches no parent id."""
    for column, ids in parent_ids.items():
        parents = ids.toDF(column).withColumn("_found", lit(True))
        is_orphaned = col(column).isNotNull() & col("_found").isNull()
        joined = splittable_join(df, parents, column, "left")
        df = reject_where(joined, is_orphaned, f"{ORPHANED}:{column}").drop("_found")
    return df


def validate_reply_chains(
    comments: DataFrame, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Reject validated comments that have a missing or rejected ancestor.

    A cycle of otherwise valid comments has no such ancestor and is kept. Comments in
    ``existing_ids`` are treated as valid.
    """
    comments = materialize(comments)
    valid = comments.where(col("reason").isNull())
    is_root = col("parent_comment_id").isNull()
    edges = (
        valid.where(~is_root)
        .select("comment_id", "parent_comment_id")
        .toDF("node", "parent")
    )
    roots = valid.where(is_root).select(col("comment_id").alias("end"))
    if existing_ids is not None:
        roots = roots.union(existing_ids)
    orphans = (
        resolve_chains(edges).ends.dropna(subset="end").join(roots, "end", "left_anti")
    )
    flagged = comments.join(
        orphans.select(col("node").alias("comment_id"), "end"), "comment_id", "left"
    )
    return reject_where(
        flagged, col("end").isNotNull(), f"{ORPHANED}:parent_comment_id"
    ).drop("end")


def exclude_existing_rows(
    df: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Drop rows that would match a row of ``existing`` once normalized and loaded."""
    source = df.alias("given")
    target = existing.alias("held")
    conditions = []
    for field in table.fields:
        new = col(f"given.{field.name}")
        old = col(f"held.{field.name}")
        if field.allowed:
            new = normalize_text_key(new)
            old = normalize_text_key(old)
        conditions.append(
            new.eqNullSafe(old) | (new.isNull() & lit(field.defaults_to_now))
        )
    return source.join(target, conditions, "left_anti")


def get_valid_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the rows that passed validation, with allowed values in their canonical spelling."""
    columns = []
    for field in table.fields:
        value = (
            to_canonical_value(field.name, field.allowed)
            if field.allowed
            else col(field.name)
        )
        for subfield in field.fields:
            if subfield.allowed:
                canonical = to_canonical_value(
                    f"{field.name}.{subfield.name}", subfield.allowed
                )
                value = value.withField(subfield.name, canonical)
        columns.append(value.alias(field.name))
    return validated.where(col("reason").isNull()).select(*columns)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, unmodified, with their rejection reason."""
    return validated.where(col("reason").isNotNull())


def _with_reason(df: DataFrame, reason: Column) -> DataFrame:
    existing_reason = ["reason"] if "reason" in df.columns else []
    return df.withColumn("reason", coalesce(*existing_reason, reason))
