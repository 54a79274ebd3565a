"""Reports on fan spending by category, generation and cohort, and last-touch attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from tierwise.functions.dates import day_of, count_month_boundaries
from tierwise.functions.money import money_or_zero, sum_money
from tierwise.functions.numbers import truncated_divide
from tierwise.functions.text import matches
from tierwise.operators.audience import (
    active_subscriptions,
    with_creator,
    with_nickname,
)
from tierwise.operators.billing import (
    lifetime_billing,
    monthly_billing,
    payer_category_billing,
    roll_up,
)
from tierwise.operators.cooccurrence import explode_pairs
from tierwise.operators.engagement import interactions
from tierwise.operators.joins import filter_by_batch_keys, splittable_join
from tierwise.operators.ranking import top_per_group
from tierwise.sources.catalog import Source, open_platform

HIGH_SPEND_THRESHOLD = 140

# The first birth years of the two younger generations.
MILLENNIAL_START_YEAR = 1981
GEN_Z_START_YEAR = 2001


def cross_category_spenders(
    spark: SparkSession,
    source: Source,
    categories: tuple[str, ...] = ("Tecnología", "Fitness"),
    more_than: int = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Return users billed in all ``categories`` whose total spend in them exceeds ``more_than``."""
    platform = open_platform(spark, source)
    selected_categories = platform.categories.where(matches("category", *categories))
    creators = platform.creators.join(selected_categories, "category_id", "left_semi")
    spend = payer_category_billing(
        platform, platform.shared(lifetime_billing), creators
    )
    in_all_categories = array_min(
        array(*(bool_or(matches("category", name)) for name in categories))
    )
    spenders = (
        spend.join(selected_categories, "category_id")
        .groupBy("user_id")
        .agg(sum_money("billed").alias("spent"), in_all_categories.alias("in_each"))
        .where(col("in_each") & (col("spent") > more_than))
    )
    return (
        with_nickname(platform, spenders)
        .select("user_id", "nickname", "spent")
        .orderBy(desc("spent"), "user_id")
    )


def category_pair_spenders(
    spark: SparkSession, source: Source, more_than: int = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return the shared payer count, their spend and the high spender count per category pair.

    Billing is pre-aggregated by payer and category, so the work per payer is bounded by the
    number of categories, regardless of how many invoices or subscriptions they have.
    """
    platform = open_platform(spark, source)
    creators = platform.creators.join(platform.categories, "category_id", "left_semi")
    baskets = (
        payer_category_billing(platform, lifetime_billing(platform), creators)
        .join(platform.users, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("category_id", "billed"))).alias("spends"))
    )
    pair_spend = col("item.billed") + col("other.billed")
    return (
        explode_pairs(baskets, "spends")
        .groupBy(
            col("item.category_id").alias("category_a"),
            col("other.category_id").alias("category_b"),
        )
        .agg(
            count("*").alias("shared_users"),
            sum_money(pair_spend).alias("spent"),
            count_if(pair_spend > more_than).alias("big_spenders"),
        )
    )


def generation_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user count and mean agreed price of active subscriptions, by generation."""
    platform = open_platform(spark, source)
    per_user = (
        active_subscriptions(platform)
        .groupBy("user_id")
        .agg(
            count("*").alias("subscriptions"), sum_money("agreed_price").alias("agreed")
        )
    )
    birth_year = year("birth_date")
    generation = (
        when(birth_year >= GEN_Z_START_YEAR, "Gen Z")
        .when(birth_year >= MILLENNIAL_START_YEAR, "Millennials")
        .otherwise("Gen X")
    )
    mean_price = truncated_divide(sum_money("agreed"), F.sum("subscriptions"), 6)
    return (
        per_user.join(platform.users, "user_id")
        .groupBy(generation.alias("generation"))
        .agg(
            count("*").alias("active_users"),
            mean_price.cast("decimal(16,6)").alias("avg_price"),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly payer retention and billing, with cohorts defined by first billed month."""
    platform = open_platform(spark, source)
    monthly = monthly_billing(platform).join(platform.subscriptions, "subscription_id")
    payer_months = roll_up(monthly, "user_id", "month")
    cohorts = (
        payer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            count_month_boundaries("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("payers"), sum_money("billed").alias("billed"))
    )
    cohort_size = first("payers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "payers",
        "billed",
        (col("payers") / cohort_size).alias("retention"),
    )


def subscription_attribution(
    spark: SparkSession, source: Source, lookback_days: int = 30
) -> DataFrame:
    """Attribute each subscription and its billing to the fan's last-touch post from that creator.

    The lookback window covers the ``lookback_days`` days before the start date, excluding that
    date. The range join is binned into periods of the same length, and only a fan's last
    interaction of each day is a candidate, so a subscription joins to at most
    2 * ``lookback_days`` rows regardless of how active the fan is.
    """
    platform = open_platform(spark, source)
    join_key = ["user_id", "creator_id", "period"]
    start_day = unix_date("start_date")
    start_period = floor(start_day / lookback_days)
    subscription_periods = with_creator(platform, platform.subscriptions).withColumn(
        "period", explode(array(start_period - 1, start_period))
    )
    touchpoints = (
        interactions(platform)
        .join(platform.posts.select("post_id", "creator_id"), "post_id")
        .withColumn("day", unix_date(day_of("interacted_at")))
        .withColumn("period", floor(col("day") / lookback_days))
    )
    last_touch_per_day = top_per_group(
        filter_by_batch_keys(touchpoints, subscription_periods, join_key),
        [*join_key, "day"],
        [desc("interacted_at"), "post_id"],
        1,
    )
    in_lookback = (start_day - col("day")).between(1, lookback_days)
    return (
        splittable_join(subscription_periods, last_touch_per_day, join_key, "left")
        .groupBy("subscription_id")
        .agg(
            first("creator_id").alias("creator_id"),
            max_by("post_id", when(in_lookback, col("day"))).alias("post_id"),
            F.max(when(in_lookback, col("interacted_at"))).alias("interacted_at"),
        )
        .join(lifetime_billing(platform), "subscription_id", "left")
        .select(
            "subscription_id",
            "creator_id",
            "post_id",
            "interacted_at",
            money_or_zero("billed"),
        )
    )
