"""Reports on subscriber profiles, retention and engagement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, lit

from tierwise.functions.money import money_or_zero, sum_money
from tierwise.functions.numbers import integer_divide
from tierwise.functions.text import email_domain, matches, normalize_text_key
from tierwise.operators.audience import (
    active_subscriptions,
    creators_with_nickname,
    subscribed_spans,
    with_nickname,
)
from tierwise.operators.billing import lifetime_billing
from tierwise.operators.engagement import deduplicated_reactions
from tierwise.operators.joins import splittable_join
from tierwise.operators.spans import overlap_periods
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.schemas import CANCELLED


def email_domains(
    spark: SparkSession, source: Source, more_than: int = 10
) -> DataFrame:
    """Return the email domains whose user count exceeds ``more_than``."""
    users = open_platform(spark, source).users.where(col("email").isNotNull())
    return (
        users.groupBy(email_domain("email").alias("spelling"))
        .count()
        .groupBy(normalize_text_key("spelling"))
        .agg(F.min("spelling").alias("domain"), F.sum("count").alias("user_count"))
        .where(col("user_count") > more_than)
        .select("domain", "user_count")
        .orderBy(desc("user_count"), "domain")
    )


def cancelled_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average duration of cancelled subscriptions in whole days, by creator and tier.

    A creator's tiers with the same name and position are grouped together.
    """
    platform = open_platform(spark, source)
    per_tier = (
        platform.subscriptions.where(matches("status", CANCELLED))
        .groupBy("tier_id")
        .agg(
            F.sum(datediff("end_date", "start_date")).alias("days"),
            count("*").alias("ended"),
        )
    )
    per_tier_name = (
        per_tier.join(platform.tiers, "tier_id")
        .groupBy("creator_id", normalize_text_key("tier_name"), "tier_position")
        .agg(
            F.min("tier_name").alias("tier_name"),
            integer_divide(F.sum("days"), F.sum("ended")).alias("avg_days"),
        )
    )
    return (
        splittable_join(per_tier_name, creators_with_nickname(platform), "creator_id")
        .select("creator_id", "nickname", "tier_name", "tier_position", "avg_days")
        .orderBy("tier_position", "creator_id", "tier_name")
    )


def silent_subscribers(spark: SparkSession, source: Source) -> DataFrame:
    """Return active subscribers who have never commented or reacted.

    ``last_date`` and ``spent`` cover active subscriptions only. ``last_date`` is the latest
    renewal date, falling back to the latest start date if there is none.
    """
    platform = open_platform(spark, source)
    subscribers = (
        active_subscriptions(platform)
        .join(platform.shared(lifetime_billing), "subscription_id", "left")
        .groupBy("user_id")
        .agg(
            coalesce(F.max("renewal_date"), F.max("start_date")).alias("last_date"),
            sum_money("billed").alias("spent"),
        )
    )
    engaged = platform.reactions.select("user_id").union(
        platform.post_comments.select("user_id")
    )
    unengaged = subscribers.join(engaged.distinct(), "user_id", "left_anti")
    return (
        with_nickname(platform, unengaged)
        .select("user_id", "nickname", "last_date", money_or_zero("spent"))
        .orderBy(desc("spent"), "user_id")
    )


def full_reaction_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who have used every reaction type, with their reaction counts."""
    platform = open_platform(spark, source)
    known_types = platform.reaction_types.select(
        "reaction_type_id", lit(True).alias("is_known")
    )
    users_with_all_types = (
        deduplicated_reactions(platform)
        .groupBy("user_id", "reaction_type_id")
        .count()
        .join(known_types, "reaction_type_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("reaction_count"),
            count("is_known").alias("types_used"),
        )
        .where(col("types_used") == known_types.count())
    )
    return (
        with_nickname(platform, users_with_all_types)
        .select("user_id", "nickname", "reaction_count")
        .orderBy(desc("reaction_count"), "user_id")
    )


def subscriber_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each creator's subscriber count over time, as periods with a constant count."""
    spans = subscribed_spans(open_platform(spark, source))
    return overlap_periods(spans, ["creator_id"], "subscribers")
