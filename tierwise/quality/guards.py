"""All-or-nothing business-rule validation for batches.

Each guard adds ``accepted`` and ``reason`` to every row. If ``save_to`` is set to a warehouse
directory, it also writes the batch there, unless any row is rejected, in which case it raises
:class:`BatchRejectedError` and writes nothing. Writes are insert-only. Exact duplicates of existing
rows are skipped, and the remaining rows must satisfy the declared constraints against stored data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tierwise.functions.dates import (
    ADULT_AGE,
    DEFAULT_AS_OF,
    SIGNUP_AGE,
    is_minor,
    too_young_to_sign_up,
)
from tierwise.functions.money import (
    MAX_RISE_PERCENT,
    price_change_percent,
    exceeds_max_increase,
)
from tierwise.operators import screening
from tierwise.operators.joins import filter_by_batch_keys, filter_new_rows
from tierwise.operators.requests import REPRICE, get_distinct_requests
from tierwise.plans import admission
from tierwise.plans.history import GUARDED_SAVES_TABLE
from tierwise.sources.catalog import Source, open_platform, open_requests
from tierwise.sources.schemas import SUBSCRIPTIONS, USERS, Table
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.warehouse import Warehouse, append

PRICE_CHANGES_TABLE = "price_changes"


class BatchRejectedError(ValueError):
    """A batch failed validation and was not saved. ``counts`` maps each reason to its row count."""

    def __init__(self, table: str, counts: dict[str, int]):
        super().__init__(
            f"Nothing was saved to {table}; rejected rows by reason: {counts}"
        )
        self.counts = counts


def guard_signup_age(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    min_age: int = SIGNUP_AGE,
    save_to: str | None = None,
) -> DataFrame:
    """Validate that users meet the minimum age. A null birth date passes."""
    is_underage = too_young_to_sign_up("birth_date", lit(as_of.date()), min_age)
    checked = _flag_rejected(
        open_platform(spark, source).users, is_underage, "under_age"
    )
    if save_to:
        insert_guarded(Warehouse(spark, save_to), USERS, checked, as_of)
    return checked.select("user_id", "birth_date", "accepted", "reason")


def guard_adult_content(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    adult_age: int = ADULT_AGE,
    save_to: str | None = None,
) -> DataFrame:
    """Reject subscriptions to NSFW creators by users who are minors at ``as_of``.

    Rows with an unknown age or NSFW status pass.
    """
    platform = open_platform(spark, source)
    adult_tiers = platform.tiers.join(platform.creators.where("is_nsfw"), "creator_id")
    minors = platform.users.where(is_minor("birth_date", lit(as_of.date()), adult_age))
    flagged = platform.subscriptions.join(
        adult_tiers.select("tier_id", "is_nsfw"), "tier_id", "left"
    ).join(minors.select("user_id", lit(True).alias("is_minor")), "user_id", "left")
    checked = _flag_rejected(
        flagged, col("is_nsfw") & col("is_minor"), "under_age"
    ).select(*platform.subscriptions.columns, "accepted", "reason")
    if save_to:
        insert_guarded(Warehouse(spark, save_to), SUBSCRIPTIONS, checked, as_of)
    return checked.select("subscription_id", "user_id", "tier_id", "accepted", "reason")


def guard_price_increase(
    spark: SparkSession,
    source: Source,
    max_percent: int = MAX_RISE_PERCENT,
    save_to: str | None = None,
    requests: Source | None = None,
) -> DataFrame:
    """Check each requested price independently against the maximum increase over the stored price.

    Requests are read from ``requests`` if provided, otherwise from ``source``. Saving appends them
    idempotently to ``price_changes``. It does not update prices; ``update_tier_prices`` does that.
    """
    platform = open_platform(spark, source)
    changes = (
        get_distinct_requests(open_requests(spark, platform, requests), REPRICE)
        .where(col("new_price").isNotNull())
        .join(platform.tiers, "tier_id")
        .select("request_id", "tier_id", col("price").alias("old_price"), "new_price")
        .withColumn("change_pct", price_change_percent("old_price", "new_price"))
    )
    exceeds_limit = exceeds_max_increase("old_price", "new_price", max_percent)
    checked = _flag_rejected(changes, exceeds_limit, "price_rise")
    if save_to:
        _raise_if_rejected(PRICE_CHANGES_TABLE, checked)
        warehouse = Warehouse(spark, save_to)
        new_changes = changes
        if PRICE_CHANGES_TABLE in warehouse:
            new_changes = filter_new_rows(
                materialize(changes), warehouse.read(PRICE_CHANGES_TABLE), "request_id"
            )
        warehouse.commit([append(PRICE_CHANGES_TABLE, new_changes)])
    return checked


@scratch_scope()
def insert_guarded(
    warehouse: Warehouse, table: Table, checked: DataFrame, as_of: datetime
) -> None:
    """Append a checked batch's new rows; raise if any row is rejected or violates a constraint."""
    _raise_if_rejected(table.name, checked)
    batch = materialize(table.conform(checked).distinct())
    existing_rows = filter_by_batch_keys(
        admission.stored_rows(warehouse, table.name), batch, table.key
    )
    new_rows = materialize(screening.exclude_existing_rows(batch, existing_rows, table))
    validated = materialize(
        admission.validate_export_table(new_rows, table, warehouse, as_of, adding=True)
    )
    _raise_if_rejected(table.name, validated)
    insert_change = append(
        table.name, screening.get_valid_rows(validated, table), deduplicated=True
    )
    saved_counts = validated.groupBy(lit(table.name).alias("table_name")).count()
    warehouse.commit([insert_change, append(GUARDED_SAVES_TABLE, saved_counts)])


def _raise_if_rejected(table: str, df: DataFrame) -> None:
    if rejected_counts := dict(
        screening.get_rejected_rows(df).groupBy("reason").count().collect()
    ):
        raise BatchRejectedError(table, rejected_counts)


def _flag_rejected(df: DataFrame, violates_rule: Column, reason: str) -> DataFrame:
    is_rejected = coalesce(violates_rule, lit(False))
    return df.withColumns(
        {"accepted": ~is_rejected, "reason": when(is_rejected, reason)}
    )
