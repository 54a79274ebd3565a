"""Reports on creator content and engagement."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    format_string,
    lit,
    try_divide,
    when,
)

from tierwise.functions.dates import DEFAULT_AS_OF, one_month_before
from tierwise.functions.numbers import truncated_divide, integer_divide
from tierwise.functions.scores import virality
from tierwise.functions.text import matches, normalize_text_key
from tierwise.operators.audience import creators_with_category, creators_with_nickname
from tierwise.operators.engagement import post_engagement, with_engagement
from tierwise.operators.joins import splittable_join, padded_skew_join
from tierwise.operators.ranking import top_with_ties
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.schemas import VIDEO_DETAIL

# Estimated gigabytes per minute of video, by resolution.
GB_PER_MINUTE = {"4K": Decimal("0.5"), "1080p": Decimal("0.1")}
DEFAULT_GB_PER_MINUTE = Decimal("0.05")


def top_post_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top post by virality score in each category, including ties, even at score 0."""
    platform = open_platform(spark, source)
    posts = with_engagement(platform.posts, platform.shared(post_engagement), "post_id")
    creators = creators_with_category(platform)
    scored_posts = splittable_join(posts, creators, "creator_id").select(
        "post_id",
        "creator_id",
        "category_id",
        virality("reactions", "comments").alias("score"),
    )
    top_posts = top_with_ties(scored_posts, ["category_id"], "score", "post_id")
    with_titles = top_posts.join(platform.posts.select("post_id", "title"), "post_id")
    return (
        splittable_join(with_titles, creators, "creator_id")
        .select(
            "post_id", "category", "title", col("nickname").alias("creator"), "score"
        )
        .orderBy("category", "post_id")
    )


def video_footprint(
    spark: SparkSession, source: Source, category: str = "Gaming"
) -> DataFrame:
    """Return total video duration and estimated storage for each creator in a category."""
    platform = open_platform(spark, source)
    rates = (
        when(matches("resolution", name), rate) for name, rate in GB_PER_MINUTE.items()
    )
    minutes = truncated_divide("duration_s", 60, 6).cast("decimal(14,6)")
    gigabytes = minutes * coalesce(*rates, lit(DEFAULT_GB_PER_MINUTE))
    creators = creators_with_category(platform).where(matches("category", category))
    videos = platform.posts_with(
        VIDEO_DETAIL, lambda posts: splittable_join(posts, creators, "creator_id")
    )
    video_totals = (
        videos.where(col("duration_s").isNotNull())
        .groupBy("creator_id", "nickname")
        .agg(
            F.sum("duration_s").alias("seconds"),
            F.round(F.sum(gigabytes), 2).cast("decimal(20,2)").alias("est_gb"),
        )
    )
    total_time = format_string(
        "%dh %dm",
        integer_divide("seconds", 3600),
        integer_divide(col("seconds") % 3600, 60),
    )
    result = video_totals.select(
        "creator_id", "nickname", total_time.alias("total_time"), "est_gb"
    )
    return result.orderBy(desc("est_gb"), "creator_id")


def controversial_creators(
    spark: SparkSession, source: Source, more_than: float = 2.0
) -> DataFrame:
    """Return creators whose mean comment-to-reaction ratio per post exceeds ``more_than``.

    Posts without reactions have no ratio but count toward ``post_count``. The mean is rounded to
    nine decimal places so that summation order cannot move a creator across the threshold.
    """
    platform = open_platform(spark, source)
    ratios = (
        with_engagement(platform.posts, platform.shared(post_engagement), "post_id")
        .groupBy("creator_id")
        .agg(
            count("*").alias("post_count"),
            F.round(avg(try_divide("comments", "reactions")), 9).alias("avg_ratio"),
        )
        .where(col("avg_ratio") > more_than)
    )
    return (
        ratios.join(creators_with_nickname(platform), "creator_id")
        .select("creator_id", "nickname", "post_count", "avg_ratio")
        .orderBy(desc("avg_ratio"), "creator_id")
    )


def trending_tags(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    """Return the ``k`` most used tag names on posts published since one month before ``as_of``."""
    platform = open_platform(spark, source)
    recent_posts = platform.posts.where(col("published_at") >= one_month_before(as_of))
    recent_post_tags = padded_skew_join(
        platform.post_tags, recent_posts, "post_id", "left_semi"
    )
    return (
        platform.once_each("post_tags", recent_post_tags)
        .groupBy("tag_id")
        .count()
        .join(platform.tags, "tag_id")
        .groupBy(normalize_text_key("tag_name"))
        .agg(F.min("tag_name").alias("tag"), F.sum("count").alias("post_count"))
        .select("tag", "post_count")
        .orderBy(desc("post_count"), "tag")
        .limit(k)
    )
