"""The three creator dashboard panels, for all creators or a selected subset.

A date range covers 00:00 on the start date through 00:00 on the end date, inclusive. Timestamps
later on the end date are excluded.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, lit

from tierwise.functions.dates import timestamp_ntz_literal
from tierwise.functions.money import money_or_zero
from tierwise.functions.numbers import count_or_zero
from tierwise.operators.audience import active_fans, with_creator
from tierwise.operators.billing import creator_billing, distinct_invoices
from tierwise.operators.engagement import engagement_for_keys, with_engagement
from tierwise.operators.joins import splittable_join
from tierwise.operators.ranking import top_per_group
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.layouts import Platform
from tierwise.sources.scratch import materialize

# Default date range.
DEFAULT_START = date(2026, 1, 1)
DEFAULT_END = date(2026, 3, 15)


def dashboard_kpis(
    spark: SparkSession,
    source: Source,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    creator_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each creator's billed amount and new subscriber count for a date range."""
    platform = open_platform(spark, source)
    invoices = distinct_invoices(platform, _in_range("issued_at", start, end))
    earnings = creator_billing(platform, invoices).withColumnRenamed("billed", "earned")
    new_subscriptions = platform.subscriptions.where(
        col("start_date").between(start, end)
    )
    new_subscriber_counts = (
        with_creator(platform, new_subscriptions)
        .groupBy("creator_id")
        .agg(count_distinct("user_id").alias("new_subscribers"))
    )
    return (
        _select_creators(platform, creator_ids)
        .join(earnings, "creator_id", "left")
        .join(new_subscriber_counts, "creator_id", "left")
        .select("creator_id", money_or_zero("earned"), count_or_zero("new_subscribers"))
    )


def dashboard_top_fans(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    creator_ids: Sequence[int] | None = None,
    engagement: DataFrame | None = None,
) -> DataFrame:
    """Return each creator's top ``k`` active subscribers by all-time, platform-wide interactions.

    Uses the precomputed per-user ``engagement`` if provided; otherwise counts comments and
    reactions for the active subscribers only.
    """
    platform = open_platform(spark, source)
    subscribers = active_fans(platform).where(_is_selected_creator(creator_ids))
    if engagement is None:
        engagement = engagement_for_keys(
            platform, materialize(subscribers.select("user_id")), "user_id"
        )
    users = with_engagement(
        platform.users.select("user_id", "nickname"), engagement, "user_id"
    )
    fans = _with_interactions(splittable_join(subscribers, users, "user_id"))
    return (
        top_per_group(
            fans, ["creator_id"], [desc("interactions"), "user_id"], k, "fan_rank"
        )
        .join(_select_creators(platform, creator_ids), "creator_id")
        .select(
            "creator_id",
            "user_id",
            "fan_rank",
            "nickname",
            "comments",
            "reactions",
            "interactions",
        )
    )


def dashboard_best_post(
    spark: SparkSession,
    source: Source,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    creator_ids: Sequence[int] | None = None,
    engagement: DataFrame | None = None,
) -> DataFrame:
    """Return each creator's top post by interactions among those published in a date range.

    Uses the precomputed per-post ``engagement`` if provided; otherwise counts comments and
    reactions for the selected posts only.
    """
    platform = open_platform(spark, source)
    posts_in_range = platform.posts.where(_in_range("published_at", start, end))
    selected_posts = posts_in_range.where(_is_selected_creator(creator_ids))
    if engagement is None:
        engagement = engagement_for_keys(
            platform, materialize(selected_posts.select("post_id")), "post_id"
        )
    posts = _with_interactions(with_engagement(selected_posts, engagement, "post_id"))
    return (
        top_per_group(posts, ["creator_id"], [desc("interactions"), "post_id"], 1)
        .join(_select_creators(platform, creator_ids), "creator_id")
        .drop("is_public", "rank")
    )


def _select_creators(
    platform: Platform, creator_ids: Sequence[int] | None
) -> DataFrame:
    return platform.creators.select("creator_id").where(
        _is_selected_creator(creator_ids)
    )


def _is_selected_creator(creator_ids: Sequence[int] | None) -> Column:
    """Build the creator filter, which Catalyst pushes down through joins to tier and post scans."""
    return (
        lit(True) if creator_ids is None else col("creator_id").isin(list(creator_ids))
    )


def _in_range(column: str, start: date, end: date) -> Column:
    start_ts, end_ts = (
        timestamp_ntz_literal(datetime.combine(day, time.min)) for day in (start, end)
    )
    return col(column).between(start_ts, end_ts)


def _with_interactions(df: DataFrame) -> DataFrame:
    return df.withColumn("interactions", col("comments") + col("reactions"))
