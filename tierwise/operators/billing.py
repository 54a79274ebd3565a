"""Billing rollups from invoices to subscriptions, tiers, creators and payers.

A *billing* DataFrame has grouping keys and the measures ``invoice_count``, ``billed`` and ``tax``;
Catalyst prunes any measures a report does not use. Each step aggregates before joining, so a skewed
subscription or tier contributes only one row per period to the next join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tierwise.functions import ColumnOrName
from tierwise.functions.dates import month_of
from tierwise.functions.money import sum_money
from tierwise.operators.audience import with_creator
from tierwise.operators.joins import splittable_join
from tierwise.sources.layouts import Platform


def distinct_invoices(platform: Platform, predicate: Column | None = None) -> DataFrame:
    """Deduplicate invoices, applying ``predicate`` first so it is pushed down to the scan."""
    invoices = (
        platform.invoices if predicate is None else platform.invoices.where(predicate)
    )
    return platform.once_each("invoices", invoices)


def aggregate_billing(invoices: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate deduplicated invoices into billing measures by ``keys``."""
    return invoices.groupBy(*keys).agg(
        count("*").alias("invoice_count"),
        sum_money("total").alias("billed"),
        sum_money("tax").alias("tax"),
    )


def roll_up(billing: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Re-aggregate billing to the coarser grain given by ``keys``."""
    return billing.groupBy(*keys).agg(*billing_aggregates())


def billing_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum the billing measures."""
    return [
        F.sum("invoice_count").alias("invoice_count"),
        sum_money("billed").alias("billed"),
        sum_money("tax").alias("tax"),
    ]


def lifetime_billing(platform: Platform) -> DataFrame:
    """Return all-time billing per ``subscription_id``, including unknown subscriptions."""
    return aggregate_billing(distinct_invoices(platform), "subscription_id")


def monthly_billing(platform: Platform) -> DataFrame:
    """Return billing per ``subscription_id`` and calendar ``month``, including unknown ids."""
    month = month_of("issued_at").alias("month")
    return aggregate_billing(distinct_invoices(platform), "subscription_id", month)


def creator_billing(
    platform: Platform,
    invoices: DataFrame,
    subscriptions: DataFrame | None = None,
    **periods: Column,
) -> DataFrame:
    """Return billing per ``creator_id`` and ``periods`` for ``subscriptions`` (all by default)."""
    subscriptions = platform.subscriptions if subscriptions is None else subscriptions
    billing = aggregate_billing(
        invoices.withColumns(periods), "subscription_id", *periods
    )
    tier_billing = roll_up(
        billing.join(subscriptions, "subscription_id"), "tier_id", *periods
    )
    return roll_up(with_creator(platform, tier_billing), "creator_id", *periods)


def payer_category_billing(
    platform: Platform, billing: DataFrame, creators: DataFrame, *periods: str
) -> DataFrame:
    """Roll subscription billing up to ``user_id`` and the ``category_id`` of ``creators``."""
    tiers = platform.tiers.join(creators, "creator_id").select("tier_id", "category_id")
    subscriptions = platform.subscriptions.join(tiers, "tier_id")
    enriched_billing = billing.join(subscriptions, "subscription_id")
    return roll_up(enriched_billing, "user_id", "category_id", *periods)


def subscription_creator_mapping(platform: Platform) -> DataFrame:
    """Map each subscription to its ``tier_id`` and ``creator_id`` (null for unknown tiers)."""
    return with_creator(platform, platform.subscriptions, "left").select(
        "subscription_id", "tier_id", "creator_id"
    )


def attribute_to_creators(invoices: DataFrame, creator_mapping: DataFrame) -> DataFrame:
    """Add each invoice's ``creator_id``, or a ``reason`` if it cannot be attributed."""
    reason = when(col("tier_id").isNull(), "unknown_subscription").when(
        col("creator_id").isNull(), "unknown_tier"
    )
    return splittable_join(invoices, creator_mapping, "subscription_id", "left").select(
        *invoices.columns, "creator_id", reason.alias("reason")
    )
