"""Dataset profiling: row counts, distributions and minimum volume checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, map_from_arrays, upper

from tierwise.functions.numbers import count_or_zero
from tierwise.functions.text import normalize_text_key
from tierwise.operators.counting import row_counts
from tierwise.sources.catalog import Source, open_platform, open_tables

# Minimum row counts for an acceptable dataset.
MINIMUM_VOLUMES = {
    "users": 250,
    "creators": 20,
    "nsfw_creators": 5,
    "posts": 800,
    "subscriptions": 500,
    "reactions": 1500,
    "comments": 1000,
    "tags": 50,
}


def scan_all_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in every source table, including invalid and duplicate rows."""
    tables = open_tables(spark, source)
    counts = row_counts(
        {name: tables[name] for name in tables.names}, "table_name", "row_count"
    )
    return counts.orderBy("table_name")


def volume_thresholds(
    spark: SparkSession, source: Source, minimums: Mapping[str, int] = MINIMUM_VOLUMES
) -> DataFrame:
    """Check each row count against its minimum. Reactions and comments are deduplicated first."""
    platform = open_platform(spark, source)
    dfs_by_metric = {
        "users": platform.users,
        "creators": platform.creators,
        "nsfw_creators": platform.creators.where("is_nsfw"),
        "posts": platform.posts,
        "subscriptions": platform.subscriptions,
        "reactions": platform.once_each("reactions"),
        "comments": platform.once_each("post_comments"),
        "tags": platform.tags,
    }
    minimums_map = map_from_arrays(lit(list(minimums)), lit(list(minimums.values())))
    return (
        row_counts(
            {metric: dfs_by_metric[metric] for metric in minimums}, "metric", "actual"
        )
        .withColumn("minimum", minimums_map[col("metric")].cast("long"))
        .withColumn("passed", col("actual") >= col("minimum"))
    )


def user_role_split(spark: SparkSession, source: Source) -> DataFrame:
    """Count creators and fans (users who are not creators)."""
    platform = open_platform(spark, source)
    creators = platform.creators.select(col("creator_id").alias("user_id"))
    fans = platform.users.join(creators, "user_id", "left_anti")
    return row_counts({"fan": fans, "creator": creators}, "role", "user_count")


def tiers_per_creator(
    spark: SparkSession, source: Source, at_least: int = 1, at_most: int = 3
) -> DataFrame:
    """Return each creator's tier count, including zero, and whether it is in the expected range."""
    platform = open_platform(spark, source)
    tier_counts = platform.tiers.groupBy("creator_id").agg(
        count("*").alias("tier_count")
    )
    return (
        platform.creators.join(tier_counts, "creator_id", "left")
        .select("creator_id", count_or_zero("tier_count"))
        .withColumn("in_range", col("tier_count").between(at_least, at_most))
        .orderBy(desc("tier_count"), "creator_id")
    )


def content_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count posts by content type, including invalid types."""
    return (
        open_platform(spark, source)
        .posts.groupBy(upper(normalize_text_key("content_type")).alias("content_type"))
        .agg(count("*").alias("post_count"))
    )
