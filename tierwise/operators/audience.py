"""Transformations for creators and their subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierwise.functions.text import matches
from tierwise.operators.joins import splittable_join
from tierwise.operators.spans import disjoint_spans
from tierwise.sources.layouts import Platform
from tierwise.sources.schemas import ACTIVE


def active_subscriptions(platform: Platform) -> DataFrame:
    """Return subscriptions with an active status, regardless of their start and end dates."""
    return platform.subscriptions.where(matches("status", ACTIVE))


def with_creator(platform: Platform, df: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``creator_id`` by joining to tiers on ``tier_id``."""
    return df.join(platform.tiers.select("tier_id", "creator_id"), "tier_id", how)


def with_nickname(
    platform: Platform, df: DataFrame, id_column: str = "user_id"
) -> DataFrame:
    """Add ``nickname`` by joining to users, dropping rows with no matching account."""
    nicknames = platform.users.select(col("user_id").alias(id_column), "nickname")
    return df.join(nicknames, id_column)


def creators_with_nickname(platform: Platform) -> DataFrame:
    """Return creators with a matching account, adding ``nickname``."""
    return with_nickname(platform, platform.creators, "creator_id")


def creators_with_category(platform: Platform) -> DataFrame:
    """Return creators with a matching account and category, adding ``nickname`` and ``category``."""
    categories = platform.categories.select("category_id", "category")
    return with_nickname(
        platform, platform.creators.join(categories, "category_id"), "creator_id"
    )


def active_fans(platform: Platform) -> DataFrame:
    """Return the distinct (``creator_id``, ``user_id``) pairs with an active subscription."""
    subscriptions = with_creator(platform, active_subscriptions(platform))
    return subscriptions.select("creator_id", "user_id").distinct()


def audiences(platform: Platform) -> DataFrame:
    """Return one row per known creator and past or present subscriber.

    ``since`` is the pair's earliest subscription start date.
    """
    tiers = platform.tiers.join(platform.creators, "creator_id", "left_semi")
    return (
        platform.subscriptions.join(tiers.select("tier_id", "creator_id"), "tier_id")
        .groupBy("creator_id", "user_id")
        .agg(F.min("start_date").alias("since"))
    )


def subscribed_spans(platform: Platform) -> DataFrame:
    """Return non-overlapping subscription date ranges per creator and user."""
    subscriptions = with_creator(platform, platform.subscriptions)
    return disjoint_spans(subscriptions, ["creator_id", "user_id"])


def tier_offers(platform: Platform) -> DataFrame:
    """Return each tier's ``creator_id``, ``price`` and ``is_nsfw`` (null for unknown creators)."""
    creators = platform.creators.select("creator_id", "is_nsfw")
    tiers = platform.tiers.select("tier_id", "creator_id", "price")
    return splittable_join(tiers, creators, "creator_id", "left")
