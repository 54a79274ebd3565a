"""Co-occurrence analysis of creators that share subscribers and tags that share posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tierwise.operators.audience import audiences
from tierwise.operators.cooccurrence import frequent_pairs
from tierwise.operators.joins import splittable_join
from tierwise.operators.partners import top_cooccurring_items
from tierwise.operators.tagging import post_tag_names
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize


def audience_overlap(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return each creator's top ``k`` other creators by shared subscribers, past or present."""
    fans = audiences(open_platform(spark, source))
    memberships = materialize(
        fans.select("user_id", "creator_id").toDF("group", "item")
    )
    union_size = col("item_size") + col("other_size") - col("shared")
    return _add_group_counts(top_cooccurring_items(memberships, k), memberships).select(
        col("item").alias("creator_id"),
        col("other").alias("other_creator_id"),
        col("rank").alias("overlap_rank"),
        col("shared").alias("shared_users"),
        (col("shared") / union_size).alias("jaccard"),
    )


def related_tags(spark: SparkSession, source: Source, at_least: int = 3) -> DataFrame:
    """Return tag pairs that co-occur on ``at_least`` or more posts, with their lift."""
    post_tags = post_tag_names(open_platform(spark, source))
    memberships = materialize(post_tags.select("post_id", "tag").toDF("group", "item"))
    tagged_post_count = memberships.agg(count_distinct("group")).scalar()
    count_product = col("item_size").cast("double") * col("other_size")
    return _add_group_counts(frequent_pairs(memberships, at_least), memberships).select(
        col("item").alias("tag_a"),
        col("other").alias("tag_b"),
        col("shared").alias("post_count"),
        (col("shared").cast("double") * tagged_post_count / count_product).alias(
            "lift"
        ),
    )


def _add_group_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the number of groups that each item in a pair belongs to."""
    group_counts = memberships.groupBy("item").count()
    for side in ("item", "other"):
        pairs = splittable_join(pairs, group_counts.toDF(side, f"{side}_size"), side)
    return pairs
