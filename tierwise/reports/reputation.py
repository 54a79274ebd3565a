"""Creator reputation: a 0 to 100 score based on subscribers, recent reactions and seniority."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_or,
    col,
    count,
    datediff,
    desc,
    explode,
    last_day,
    lit,
)

from tierwise.functions.dates import DEFAULT_AS_OF, day_of, timestamp_ntz_literal
from tierwise.functions.numbers import count_or_zero
from tierwise.functions.scores import reputation, seniority_months
from tierwise.functions.text import matches
from tierwise.operators.audience import active_fans, subscribed_spans, with_nickname
from tierwise.operators.engagement import first_reaction_times
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.layouts import Platform
from tierwise.sources.schemas import IMAGE, VIDEO

RECENT_DAYS = 30

_SCORE_COLUMNS = ("subscribers", "recent_reactions", "months", "reputation")


def creator_reputation(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each creator's reputation score and its three input metrics."""
    return _compute_current_scores(open_platform(spark, source), as_of).select(
        "creator_id", *_SCORE_COLUMNS
    )


def reputation_ranking(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank non-NSFW creators with a video or image post by descending reputation."""
    platform = open_platform(spark, source)
    eligible = _compute_current_scores(platform, as_of).where(
        ~col("is_nsfw") & col("has_media")
    )
    return (
        with_nickname(platform, eligible, "creator_id")
        .select("creator_id", "nickname", "subscribers", "reputation")
        .orderBy(desc("reputation"), "creator_id")
    )


def reputation_history(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Return each creator's month-end reputation for the ``as_of`` month and preceding months.

    Status history is not stored, so a user counts as a subscriber if their subscription's date
    range covers the month end. All month ends are computed in a single pass over the tables.
    """
    platform = open_platform(spark, source)
    month_ends = array(
        *(last_day(add_months(lit(as_of.date()), -offset)) for offset in range(months))
    )
    exploded_month_end = explode(month_ends).alias("month_end")
    key = ["creator_id", "month_end"]

    subscribers = (
        subscribed_spans(platform)
        .select("*", exploded_month_end)
        .where(col("month_end").between(col("start_date"), col("end_date")))
        .groupBy(*key)
        .agg(count("*").alias("subscribers"))
    )
    # Check the next month end too: a January reaction can still be recent at the end of February.
    reaction_date = day_of("reacted_at")
    next_month_ends = array(
        last_day(reaction_date), last_day(add_months(reaction_date, 1))
    )
    reactions = (
        first_reaction_times(platform)
        .withColumn("month_end", explode(next_month_ends))
        .where(datediff("month_end", reaction_date) < RECENT_DAYS)
        .where(array_contains(month_ends, col("month_end")))
        .groupBy("post_id", "month_end")
        .count()
        .join(platform.posts, "post_id")
        .groupBy(*key)
        .agg(F.sum("count").alias("recent_reactions"))
    )
    first_posts = platform.posts.groupBy("creator_id").agg(
        F.min("published_at").alias("debut")
    )
    metrics = (
        platform.creators.join(first_posts, "creator_id", "left")
        .select("creator_id", "debut", exploded_month_end)
        .join(subscribers, key, "left")
        .join(reactions, key, "left")
    )
    return _add_reputation_score(metrics, col("month_end")).select(
        *key, *_SCORE_COLUMNS
    )


def _compute_current_scores(platform: Platform, as_of: datetime) -> DataFrame:
    subscribers = (
        active_fans(platform).groupBy("creator_id").agg(count("*").alias("subscribers"))
    )
    recent_reactions = (
        first_reaction_times(platform)
        .where(
            col("reacted_at")
            >= timestamp_ntz_literal(as_of - timedelta(days=RECENT_DAYS))
        )
        .groupBy("post_id")
        .count()
    )
    post_stats = (
        platform.posts.join(recent_reactions, "post_id", "left")
        .groupBy("creator_id")
        .agg(
            F.sum("count").alias("recent_reactions"),
            F.min("published_at").alias("debut"),
            bool_or(matches("content_type", VIDEO, IMAGE)).alias("has_media"),
        )
    )
    metrics = platform.creators.join(subscribers, "creator_id", "left").join(
        post_stats, "creator_id", "left"
    )
    return _add_reputation_score(metrics, lit(as_of.date()))


def _add_reputation_score(metrics: DataFrame, as_of_date: Column) -> DataFrame:
    score_inputs = metrics.withColumns(
        {
            "subscribers": count_or_zero("subscribers"),
            "recent_reactions": count_or_zero("recent_reactions"),
            "months": seniority_months("debut", as_of_date),
        }
    )
    return score_inputs.withColumn(
        "reputation", reputation("subscribers", "recent_reactions", "months")
    )
