"""Comment and reaction metrics. Only a user's earliest reaction to each post is counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tierwise.operators.joins import padded_skew_join
from tierwise.sources.layouts import Platform
from tierwise.sources.scratch import materialize


def first_reactions(reactions: DataFrame) -> DataFrame:
    """Return the earliest reaction per user and post, breaking ties by lowest reaction type."""
    earliest = F.min(struct("reacted_at", "reaction_type_id")).alias("first")
    return (
        reactions.groupBy("user_id", "post_id")
        .agg(earliest)
        .select("user_id", "post_id", "first.reaction_type_id", "first.reacted_at")
    )


def deduplicated_reactions(platform: Platform) -> DataFrame:
    """Return the platform's reactions, deduplicated by user and post."""
    if "reactions" in platform.deduplicated:
        return platform.reactions
    return first_reactions(platform.reactions)


def first_reaction_times(platform: Platform) -> DataFrame:
    """Return the earliest reaction time per user and post. Omitting the type avoids a sort."""
    reactions = platform.reactions.select("user_id", "post_id", "reacted_at")
    if "reactions" in platform.deduplicated:
        return reactions
    return reactions.groupBy("user_id", "post_id").agg(
        F.min("reacted_at").alias("reacted_at")
    )


def interactions(platform: Platform) -> DataFrame:
    """Return deduplicated comments and reactions: user_id, post_id, interacted_at, is_comment."""
    return as_interactions(
        first_reaction_times(platform), platform.once_each("post_comments")
    )


def as_interactions(
    reactions: DataFrame, comments: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union static or streaming reactions and comments as interactions with ``extra_columns``."""

    def to_events(df: DataFrame, timestamp_column: str, is_comment: bool) -> DataFrame:
        return df.select(
            "user_id",
            "post_id",
            col(timestamp_column).alias("interacted_at"),
            lit(is_comment).alias("is_comment"),
            *extra_columns,
        )

    return to_events(reactions, "reacted_at", False).union(
        to_events(comments, "commented_at", True)
    )


def interaction_counts() -> list[Column]:
    """Return aggregate expressions that count interactions as ``comments`` and ``reactions``."""
    is_comment = col("is_comment")
    return [
        count_if(is_comment).alias("comments"),
        count_if(~is_comment).alias("reactions"),
    ]


def post_engagement(platform: Platform) -> DataFrame:
    """Count all-time ``comments`` and ``reactions`` for each ``post_id`` with interactions."""
    return interactions(platform).groupBy("post_id").agg(*interaction_counts())


def user_engagement(platform: Platform) -> DataFrame:
    """Count all-time ``comments`` and ``reactions`` for each ``user_id`` with interactions."""
    return interactions(platform).groupBy("user_id").agg(*interaction_counts())


def engagement_for_keys(platform: Platform, keys_df: DataFrame, on: str) -> DataFrame:
    """Count engagement for the posts or users in ``keys_df``, filtering before deduplication."""

    def filter_and_deduplicate(table: str, *id_columns: str) -> DataFrame:
        df = padded_skew_join(
            platform[table].select(*id_columns), keys_df.select(on), on, "left_semi"
        )
        return platform.once_each(table, df).select(on)

    reactions = filter_and_deduplicate("reactions", "user_id", "post_id").withColumn(
        "is_comment", lit(False)
    )
    comments = filter_and_deduplicate("post_comments", "comment_id", on).withColumn(
        "is_comment", lit(True)
    )
    return reactions.union(comments).groupBy(on).agg(*interaction_counts())


def post_and_user_engagement(platform: Platform) -> tuple[DataFrame, DataFrame]:
    """Count engagement per post and per user with a single scan and deduplication pass."""
    keys = ["post_id", "user_id"]
    grouped = interactions(platform).groupingSets([[key] for key in keys], *keys)
    counts = materialize(grouped.agg(*interaction_counts()))
    per_post, per_user = (counts.where(col(key).isNotNull()) for key in keys)
    return per_post.drop("user_id"), per_user.drop("post_id")


def with_engagement(df: DataFrame, engagement: DataFrame, on: str) -> DataFrame:
    """Add ``comments`` and ``reactions`` counts (default 0) to rows that are unique by ``on``."""
    return df.join(engagement, on, "left").fillna(0, ["comments", "reactions"])
