"""Streaming jobs for post virality scores and trending tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, desc, explode, lit, trunc

from tierwise.functions.dates import day_of
from tierwise.functions.scores import virality
from tierwise.operators.engagement import interaction_counts
from tierwise.operators.joins import splittable_join
from tierwise.operators.merging import build_upsert
from tierwise.operators.ranking import top_per_group
from tierwise.operators.tagging import tag_names
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import TableChange, Warehouse
from tierwise.streaming.runner import Feed, run_available_now, deduplicate_stream

POST_SCORES_TABLE = "post_scores"
TAG_WINDOWS_TABLE = "tag_windows"

WINDOW_WEEKS = 4


def track_post_scores(
    spark: SparkSession, feed: Feed, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the virality scores of posts in ``source`` from streamed reactions and comments.

    The deduplication key includes the reacting user or comment id, not just the post, so the state
    of a viral post is distributed across all tasks.
    """
    warehouse = Warehouse(spark, output_dir)
    posts = open_platform(spark, source).posts

    def aggregate_scores(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("post_id", "creator_id")
            .agg(
                F.sum("reactions").alias("reactions"),
                F.sum("comments").alias("comments"),
            )
            .withColumn("score", virality("reactions", "comments"))
        )

    def build_changes(events: DataFrame) -> list[TableChange]:
        counts = (
            events.groupBy("post_id").agg(*interaction_counts()).join(posts, "post_id")
        )
        return [
            build_upsert(
                warehouse,
                POST_SCORES_TABLE,
                aggregate_scores(counts),
                ["post_id"],
                aggregate_scores,
            )
        ]

    reactions = feed.read(spark, "reactions").select("post_id", "user_id", lit(False))
    comments = feed.read(spark, "post_comments").select(
        "post_id", "comment_id", lit(True)
    )
    events = reactions.union(comments).toDF("post_id", "event_id", "is_comment")
    run_available_now(
        deduplicate_stream(events), warehouse, POST_SCORES_TABLE, build_changes
    )
    return warehouse.read(POST_SCORES_TABLE)


def track_trending_tags(
    spark: SparkSession,
    feed: Feed,
    source: Source,
    output_dir: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Count tag usage on incoming posts in four-week sliding windows that start every Monday.

    Returns the top ``k`` tag names per window, including open windows. Assumes that each post
    arrives only once.
    """
    warehouse = Warehouse(spark, output_dir)
    platform = open_platform(spark, source)
    named_post_tags = splittable_join(
        platform.once_each("post_tags"), tag_names(platform), "tag_id"
    )
    post_tags = materialize(named_post_tags.select("post_id", "tag"))
    key = ["window_start", "tag"]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key).agg(F.sum("post_count").alias("post_count"))

    def build_changes(posts: DataFrame) -> list[TableChange]:
        window_starts = array(
            *(date_sub("week", 7 * offset) for offset in range(WINDOW_WEEKS))
        )
        counts = (
            splittable_join(post_tags, posts, "post_id")
            .groupBy("week", "tag")
            .agg(count("*").alias("post_count"))
            .withColumn("window_start", explode(window_starts))
        )
        return [
            build_upsert(
                warehouse, TAG_WINDOWS_TABLE, sum_counts(counts), key, sum_counts
            )
        ]

    week = trunc(day_of("published_at"), "week").alias("week")
    posts = feed.read(spark, "posts").select("post_id", week)
    run_available_now(posts, warehouse, TAG_WINDOWS_TABLE, build_changes)
    top_tags = top_per_group(
        warehouse.read(TAG_WINDOWS_TABLE),
        ["window_start"],
        [desc("post_count"), "tag"],
        k,
    )
    return top_tags.select(
        "window_start", col("rank").alias("tag_rank"), "tag", "post_count"
    )
