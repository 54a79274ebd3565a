"""Post feeds for active subscribers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from tierwise.functions.dates import DEFAULT_AS_OF, timestamp_ntz_literal
from tierwise.operators.audience import active_fans
from tierwise.operators.joins import splittable_join, padded_skew_join
from tierwise.operators.ranking import number_rows, top_per_group
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize

_NUMBERS_PER_ARRAY = 4096


def subscriber_feed(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """Return each active subscriber's ``k`` latest pending posts from creators they subscribe to.

    A post is pending until the user reacts or comments. ``backlog`` counts all their pending posts.

    Subscribers are never joined to a creator's full post history. For a user who has interacted
    with n posts, the latest ``k`` pending posts are among the latest n + ``k``. The backlog is a
    difference of counts, so the cost scales with subscriptions plus interactions.
    """
    platform = open_platform(spark, source)
    published = platform.posts.where(
        col("published_at") <= timestamp_ntz_literal(as_of)
    )
    newest_first = [desc("published_at"), "post_id"]
    post_columns = ["post_id", "creator_id", "published_at"]
    posts = number_rows(
        published.select(*post_columns), ["creator_id", *newest_first], "number"
    )
    creator_post_stats = posts.groupBy("creator_id").agg(
        F.min("number").alias("newest"), count("*").alias("posts")
    )

    user_post_key = ["user_id", "post_id"]
    fan_key = ["user_id", "creator_id"]
    fans = materialize(active_fans(platform))
    interactions = platform.reactions.select(*user_post_key).union(
        platform.post_comments.select(*user_post_key)
    )
    fan_interactions = padded_skew_join(
        interactions, fans, "user_id", "left_semi"
    ).distinct()
    numbered = splittable_join(fan_interactions, posts.drop("published_at"), "post_id")
    engaged = materialize(
        splittable_join(numbered, fans, fan_key, "left_semi").drop("post_id")
    )
    fan_stats = materialize(
        splittable_join(fans, creator_post_stats, "creator_id")
        .join(
            engaged.groupBy(*fan_key).agg(count("*").alias("answered")), fan_key, "left"
        )
        .fillna(0, ["answered"])
    )

    candidate_count = least("posts", col("answered") + k)
    candidates = _explode_number_range(
        fan_stats.withColumn("oldest", col("newest") + candidate_count - 1)
    )
    pending = candidates.join(engaged, ["user_id", "number"], "left_anti")
    feeds = top_per_group(
        splittable_join(pending, posts, "number"),
        ["user_id"],
        newest_first,
        k,
        "feed_rank",
    )
    backlog = F.sum(col("posts") - col("answered")).alias("backlog")
    return feeds.join(fan_stats.groupBy("user_id").agg(backlog), "user_id").select(
        "user_id", "feed_rank", *post_columns, "backlog"
    )


def _explode_number_range(ranges: DataFrame) -> DataFrame:
    """Explode ``newest`` through ``oldest`` into ``number`` rows, chunked to bound array size."""
    chunk_starts = explode(sequence("newest", "oldest", lit(_NUMBERS_PER_ARRAY)))
    chunk_end = least("oldest", col("start") + _NUMBERS_PER_ARRAY - 1)
    numbers = explode(sequence("start", chunk_end)).alias("number")
    return ranges.withColumn("start", chunk_starts).select("user_id", numbers)
