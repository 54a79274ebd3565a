"""Reports on creator earnings and revenue breakdowns.

Billing always means the stored invoice totals, including tax and negative amounts, after
deduplicating invoice rows.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lag,
    lit,
    posexplode,
    row_number,
    when,
)

from tierwise.functions.dates import (
    DEFAULT_AS_OF,
    timestamp_ntz_literal,
    month_of,
    one_month_before,
)
from tierwise.functions.money import (
    COMMISSION_RATE,
    TAX_RATE,
    income_class,
    money_or_zero,
    split_payout,
    add_tax,
    sum_money,
    tax_on,
)
from tierwise.functions.numbers import count_or_zero, percent_of
from tierwise.functions.text import matches, normalize_text_key
from tierwise.operators.audience import (
    active_subscriptions,
    creators_with_category,
    creators_with_nickname,
    with_creator,
)
from tierwise.operators.billing import (
    aggregate_billing,
    billing_aggregates,
    creator_billing,
    distinct_invoices,
    lifetime_billing,
    monthly_billing,
    payer_category_billing,
    roll_up,
)
from tierwise.operators.joins import splittable_join
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.schemas import ACTIVE

_CUBE_DIMENSIONS = ("category_id", "country", "month")


def creator_earnings(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each creator's active subscription count, recent billing and income class.

    Billing starts one month before ``as_of``. The count is of subscription rows, not distinct
    users. Creators with no activity get zeros.
    """
    platform = open_platform(spark, source)
    recent_invoices = distinct_invoices(
        platform, col("issued_at") >= one_month_before(as_of)
    )
    per_tier = (
        platform.subscriptions.join(
            aggregate_billing(recent_invoices, "subscription_id"),
            "subscription_id",
            "left",
        )
        .groupBy("tier_id")
        .agg(
            count_if(matches("status", ACTIVE)).alias("active"),
            sum_money("billed").alias("billed"),
        )
    )
    per_creator = (
        with_creator(platform, per_tier)
        .groupBy("creator_id")
        .agg(
            F.sum("active").alias("active_subscriptions"),
            sum_money("billed").alias("billed"),
        )
    )
    return (
        creators_with_category(platform)
        .join(per_creator, "creator_id", "left")
        .select(
            "creator_id",
            "nickname",
            "category",
            count_or_zero("active_subscriptions"),
            money_or_zero("billed"),
            income_class("billed").alias("income_class"),
        )
        .orderBy(desc("billed"), "creator_id")
    )


def creator_payouts(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    commission_rate: Decimal = COMMISSION_RATE,
) -> DataFrame:
    """Compute billing, commission and payout on active subscriptions for the ``as_of`` month."""
    platform = open_platform(spark, source)
    month_start = timestamp_ntz_literal(datetime(as_of.year, as_of.month, 1))
    issued_at = col("issued_at")
    in_month = (issued_at >= month_start) & (
        issued_at < month_start + expr("INTERVAL 1 MONTH")
    )
    invoices = distinct_invoices(platform, in_month)
    return (
        creator_billing(platform, invoices, active_subscriptions(platform))
        .join(creators_with_nickname(platform), "creator_id")
        .withColumnRenamed("nickname", "beneficiary")
        .select("creator_id", "bank_name", "bank_account", "beneficiary", "billed")
        .withColumns(split_payout("billed", commission_rate))
        .orderBy(desc("payout"), "creator_id")
    )


def revenue_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime billing by payer country, with each country's share of total billing.

    Invoices with an unknown payer are excluded from the rows but included in the denominator.
    """
    platform = open_platform(spark, source)
    billing = platform.shared(lifetime_billing)
    per_payer = roll_up(
        billing.join(platform.subscriptions, "subscription_id"), "user_id"
    )
    per_raw_country = roll_up(per_payer.join(platform.users, "user_id"), "country")
    share = percent_of("billed", "overall", 1).cast("string")
    return (
        per_raw_country.groupBy(normalize_text_key("country"))
        .agg(F.min("country").alias("country"), sum_money("billed").alias("billed"))
        .withColumn("overall", billing.agg(sum_money("billed")).scalar())
        .select("country", "billed", concat(share, lit("%")).alias("share"))
        .orderBy(desc("billed"), "country")
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of billing and exact distinct payer counts by category, payer country and month.

    ``rolled_up`` is the grouping ID bitmask: 4 for category, 2 for country and 1 for month.
    """
    platform = open_platform(spark, source)
    monthly = monthly_billing(platform)
    creators = platform.creators.join(platform.categories, "category_id", "left_semi")
    countries = platform.users.select(
        "user_id", normalize_text_key("country").alias("country")
    )
    spend = payer_category_billing(platform, monthly, creators, "month")

    # A payer has one country and at most one row per category and month. Flagging each payer's
    # first row in each grouping set turns the distinct counts into sums, so the cube's eightfold
    # expansion applies only to the small pre-aggregated result.
    first_row_flags = {
        "first_in_category": _is_first_row(["user_id", "category_id"], ["month"]),
        "first_overall": _is_first_row(["user_id"], ["month", "category_id"]),
        "first_in_month": _is_first_row(["user_id", "month"], ["category_id"]),
    }
    pre_aggregated = (
        spend.repartition("user_id")
        .join(countries, "user_id")
        .withColumns(first_row_flags)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            count("*").alias("payers"),
            *(count_if(name).alias(name) for name in first_row_flags),
            *billing_aggregates(),
        )
    )
    all_categories = grouping("category_id") == 1
    all_months = grouping("month") == 1
    payer_count = (
        when(all_categories & all_months, F.sum("first_overall"))
        .when(all_categories, F.sum("first_in_month"))
        .when(all_months, F.sum("first_in_category"))
        .otherwise(F.sum("payers"))
    )
    grouping_id = F.grouping_id().cast("int")
    return (
        pre_aggregated.cube(*_CUBE_DIMENSIONS)
        .agg(
            grouping_id.alias("rolled_up"),
            payer_count.alias("payers"),
            *billing_aggregates(),
        )
        .select(
            "rolled_up", *_CUBE_DIMENSIONS, "invoice_count", "payers", "billed", "tax"
        )
    )


def classify_income(spark: SparkSession, source: Source) -> DataFrame:
    """Return each creator's monthly billing and income class, with the previous month's class."""
    platform = open_platform(spark, source)
    monthly = creator_billing(
        platform, distinct_invoices(platform), month=month_of("issued_at")
    )
    creator_window = Window.partitionBy("creator_id").orderBy("month")
    is_consecutive_month = lag("month").over(creator_window) == add_months("month", -1)
    previous_billed = when(is_consecutive_month, lag("billed").over(creator_window))
    return monthly.select(
        "creator_id",
        "month",
        "billed",
        income_class("billed").alias("income_class"),
        income_class(previous_billed).alias("previous_class"),
    )


def revenue_movements(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Break down each creator's month-over-month billing changes through the ``as_of`` month.

    ``opening`` is the previous month's billing. Adding the changes from new fans (``won``),
    reactivation (``returned``), expansion (``raised``), contraction (``lowered``) and churn
    (``lost``) gives ``closing``, the month's own billing.
    """
    platform = open_platform(spark, source)
    fan_key = ["creator_id", "user_id"]
    subscriptions = with_creator(platform, platform.subscriptions)
    monthly = monthly_billing(platform).join(subscriptions, "subscription_id")
    # Emit each amount twice: as its own month's closing value and the next month's opening value.
    current_and_next_month = posexplode(array("month", add_months("month", 1)))
    month_over_month = (
        monthly.select(
            *fan_key, "billed", current_and_next_month.alias("months_ago", "month")
        )
        .where(col("month") <= as_of.date())
        .groupBy(*fan_key, "month")
        .agg(
            sum_money(when(col("months_ago") == 1, col("billed"))).alias("before"),
            sum_money(when(col("months_ago") == 0, col("billed"))).alias("after"),
        )
        .withColumn("is_first", _is_first_row(fan_key, ["month"]))
    )
    before, after = col("before"), col("after")
    movements = {
        "opening": before,
        "won": when(col("is_first"), after),
        "returned": when(~col("is_first") & before.isNull(), after),
        "raised": when(after > before, after - before),
        "lowered": when(after < before, after - before),
        "lost": when(after.isNull(), -before),
        "closing": after,
    }
    return (
        month_over_month.groupBy("creator_id", "month")
        .agg(*(sum_money(amount).alias(name) for name, amount in movements.items()))
        .select("creator_id", "month", *map(money_or_zero, movements))
    )


def legacy_price_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly revenue gap per tier from active subscriptions below the current price."""
    platform = open_platform(spark, source)
    discount = col("price") - col("agreed_price")
    discounted_count = when(discount > 0, col("count"))
    per_price = (
        active_subscriptions(platform).groupBy("tier_id", "agreed_price").count()
    )
    return (
        splittable_join(per_price, platform.tiers, "tier_id")
        .groupBy("tier_id", "creator_id", "price")
        .agg(
            F.sum("count").alias("active_subscriptions"),
            F.sum(discounted_count).alias("below_price"),
            sum_money(discount * discounted_count).alias("monthly_gap"),
        )
        .where(col("below_price") > 0)
        .orderBy(desc("monthly_gap"), "tier_id")
    )


def compute_tax(
    spark: SparkSession, source: Source, rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute the tax and gross amount for each subscription's agreed price."""
    return open_platform(spark, source).subscriptions.select(
        "subscription_id",
        col("agreed_price").alias("amount"),
        tax_on("agreed_price", rate).alias("tax"),
        add_tax("agreed_price", rate).alias("gross"),
    )


def _is_first_row(partition_by: list[str], order_by: list[str]) -> Column:
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) == 1
