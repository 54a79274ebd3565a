"""Audits of stored rows against what the platform's own jobs would have produced."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tierwise.functions.dates import DEFAULT_AS_OF, day_of, count_month_boundaries
from tierwise.functions.money import (
    MONEY_SUM,
    MONEY_WITH_TAX,
    money_or_zero,
    sum_money,
    tax_on,
)
from tierwise.functions.text import normalize_text_key
from tierwise.operators.audience import (
    active_subscriptions,
    subscribed_spans,
    with_creator,
)
from tierwise.operators.billing import distinct_invoices
from tierwise.operators.engagement import interactions
from tierwise.operators.joins import splittable_join, with_duplicate_counts
from tierwise.sources.catalog import Source, open_platform


def reconcile_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per invoice discrepancy, with the expected and actual amounts."""
    platform = open_platform(spark, source)

    def build_check(
        problem: str, expected: Column, actual: Column, failed: Column | None = None
    ):
        return struct(
            lit(problem).alias("problem"),
            expected.cast(MONEY_WITH_TAX).alias("expected"),
            actual.cast(MONEY_WITH_TAX).alias("actual"),
            (expected != actual if failed is None else failed).alias("found"),
        )

    price = col("agreed_price")
    subtotal = col("subtotal")
    tax = col("tax")
    checks = array(
        build_check(
            "unknown_subscription", lit(None), lit(None), failed=price.isNull()
        ),
        build_check("wrong_subtotal", price, subtotal),
        build_check("wrong_tax", tax_on(subtotal), tax),
        build_check("wrong_total", subtotal + tax, col("total")),
    )
    return (
        distinct_invoices(platform)
        .join(platform.subscriptions, "subscription_id", "left")
        .select("invoice_id", inline(checks))
        .where("found")
        .drop("found")
    )


def billing_cycle_audit(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find monthly billing cycles that were never invoiced or invoiced more than once.

    Cycles are counted from the subscription's start date. A cycle is due if it starts on or before
    ``as_of`` and before the end date.
    """
    platform = open_platform(spark, source)
    last_due_day = least(date_sub("end_date", 1), lit(as_of.date()))
    subscriptions = platform.subscriptions.select(
        "subscription_id",
        "start_date",
        _billing_cycle_index(last_due_day).alias("last_cycle"),
    ).where(col("last_cycle") >= 0)
    due_cycles = subscriptions.withColumn(
        "cycle", explode(sequence(lit(0), "last_cycle"))
    )
    invoiced_cycles = (
        distinct_invoices(platform)
        .join(subscriptions, "subscription_id")
        .withColumn("cycle", _billing_cycle_index(day_of("issued_at")))
        .where(col("cycle").between(0, col("last_cycle")))
    )
    return (
        due_cycles.unionByName(invoiced_cycles, allowMissingColumns=True)
        .groupBy(
            "subscription_id", add_months("start_date", "cycle").alias("cycle_start")
        )
        .agg(count("total").alias("invoice_count"), sum_money("total").alias("billed"))
        .where(col("invoice_count") != 1)
        .withColumn("billed", money_or_zero("billed"))
    )


def duplicate_active_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find users with multiple active subscriptions to the same creator.

    ``excess_price`` is the cost of all but the first subscription. The id arrays are part of the
    output, so they are collected only for user-creator pairs that have duplicates.
    """
    platform = open_platform(spark, source)
    key_cols = ["user_id", "creator_id"]
    excess_price = F.sum("agreed_price") - min_by("agreed_price", "subscription_id")
    active = with_creator(platform, active_subscriptions(platform))
    duplicate_pairs = (
        active.groupBy(*key_cols)
        .agg(
            count("*").alias("held"), excess_price.cast(MONEY_SUM).alias("excess_price")
        )
        .where(col("held") > 1)
    )
    return (
        splittable_join(active, duplicate_pairs, key_cols)
        .groupBy(*key_cols, "excess_price")
        .agg(sort_array(collect_list("subscription_id")).alias("subscription_ids"))
        .select(*key_cols, "subscription_ids", "excess_price")
    )


def renewals_without_card(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find renewals due within a month where the user has no card valid on the renewal date."""
    platform = open_platform(spark, source)
    as_of_date = lit(as_of.date())
    upcoming_renewals = active_subscriptions(platform).where(
        col("renewal_date").between(as_of_date, add_months(as_of_date, 1))
    )
    latest_expiries = platform.payment_methods.groupBy("user_id").agg(
        F.max("expires_on").alias("last_expiry")
    )
    return (
        splittable_join(upcoming_renewals, latest_expiries, "user_id", "left")
        .where(col("last_expiry").isNull() | (col("last_expiry") < col("renewal_date")))
        .select(
            "subscription_id", "user_id", "renewal_date", "agreed_price", "last_expiry"
        )
    )


def shared_payout_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find creators who share a payout account number with another creator.

    The bank name is free text, so it is returned but not used for matching.
    """
    creators = open_platform(spark, source).creators.withColumn(
        "account", normalize_text_key("bank_account")
    )
    return with_duplicate_counts(
        creators.where(col("account") != ""), ["account"], "creator_id"
    ).select(
        "creator_id",
        "bank_name",
        "bank_account",
        col("holders").alias("creator_count"),
        col("first_holder").alias("first_creator_id"),
    )


def paywall_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count paywalled-post interactions per creator, and those by users not subscribed at the time.

    Both sides of the range join have at most one row per user, creator and day.
    """
    platform = open_platform(spark, source)
    key_cols = ["creator_id", "user_id"]
    daily_interactions = (
        interactions(platform)
        .join(platform.posts.where(~col("is_public")), "post_id")
        .where(col("user_id") != col("creator_id"))
        .groupBy(*key_cols, day_of("interacted_at").alias("day"))
        .count()
    )
    intervals = subscribed_spans(platform).withColumnsRenamed(
        {key: f"paid_{key}" for key in key_cols}
    )
    join_conditions = [col(key) == col(f"paid_{key}") for key in key_cols]
    join_conditions.append(col("day").between(col("start_date"), col("end_date")))
    uncovered_count = when(col("start_date").isNull(), col("count")).otherwise(0)
    return (
        daily_interactions.join(intervals, join_conditions, "left")
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("interactions"),
            F.sum(uncovered_count).alias("uncovered"),
        )
        .groupBy("creator_id")
        .agg(
            F.sum("interactions").alias("interactions"),
            F.sum("uncovered").alias("uncovered"),
            count_if(col("uncovered") > 0).alias("uncovered_users"),
        )
    )


def _billing_cycle_index(day: Column) -> Column:
    """Return the zero-based billing cycle containing ``day``; negative before the start date."""
    months = count_month_boundaries("start_date", day)
    return months - (add_months("start_date", months) > day).cast("int")
