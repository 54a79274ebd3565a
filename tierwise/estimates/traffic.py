"""Approximate traffic metrics: creator reach and viral posts."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from tierwise.functions.dates import month_of
from tierwise.operators.engagement import as_interactions
from tierwise.sources.catalog import Source, open_platform

# With this many counters per possible heavy hitter, the frequent-items sketch's error is less than
# a fifth of the heavy-hitter threshold.
_COUNTERS_PER_HEAVY_HITTER = 20


def approx_creator_reach(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Estimate the monthly and cumulative distinct users who interacted with each creator.

    HyperLogLog sketches of ``2**precision`` registers are merged from posts to creators and across
    months, so even a viral post contributes only one row per month to the join. The standard error
    is 0.8% at the default precision. Sketches ignore duplicates, so no deduplication is needed.
    """
    platform = open_platform(spark, source)
    monthly_sketches = (
        as_interactions(platform.reactions, platform.post_comments)
        .groupBy("post_id", month_of("interacted_at").alias("month"))
        .agg(hll_sketch_agg("user_id", precision).alias("people"))
        .join(platform.posts, "post_id")
        .groupBy("creator_id", "month")
        .agg(hll_union_agg("people").alias("people"))
    )
    cumulative = hll_union_agg("people").over(
        Window.partitionBy("creator_id").orderBy("month")
    )
    month_reach = hll_sketch_estimate("people")
    return monthly_sketches.select(
        "creator_id",
        "month",
        month_reach.alias("month_reach"),
        greatest(hll_sketch_estimate(cumulative), month_reach).alias("reach_to_date"),
    )


def approx_viral_posts(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find posts that account for at least ``share`` of a month's raw reaction rows.

    The result includes every such post and none below half that share. Each task shuffles one
    frequent-items sketch per month instead of a count per post.
    """
    max_heavy_hitters = ceil(1 / share)
    top_posts = call_function(
        "approx_top_k",
        col("post_id"),
        lit(2 * max_heavy_hitters),
        lit(_COUNTERS_PER_HEAVY_HITTER * max_heavy_hitters),
    )
    return (
        open_platform(spark, source)
        .reactions.groupBy(month_of("reacted_at").alias("month"))
        .agg(top_posts.alias("posts"), count("*").alias("month_rows"))
        .select(
            "month", inline("posts").alias("post_id", "estimated_rows"), "month_rows"
        )
        .where(col("estimated_rows") >= 0.75 * share * col("month_rows"))
    )
