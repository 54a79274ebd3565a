"""Comment thread hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tierwise.operators.chains import resolve_chains
from tierwise.operators.joins import splittable_join
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize


def comment_threads(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each comment's root, depth and descendant count for threads of any depth.

    ``thread_state`` is ``orphaned`` if the parent chain references a missing comment, ``looped``
    if it contains a cycle, and ``rooted`` otherwise. Root, depth and descendant count are null
    unless the comment is rooted.
    """
    comments = open_platform(spark, source).once_each("post_comments")
    nodes = materialize(
        comments.select("comment_id", "parent_comment_id").toDF("node", "parent")
    )
    roots = nodes.where(col("parent").isNull()).select(
        "node",
        col("node").alias("end"),
        lit(0).alias("steps"),
        lit(True).alias("rooted"),
    )
    chains = resolve_chains(nodes.where(col("parent").isNotNull()))
    replies = splittable_join(chains.ends, roots.select("end", "rooted"), "end", "left")

    is_rooted = col("rooted")
    state = (
        when(is_rooted, "rooted")
        .when(col("end").isNull(), "looped")
        .otherwise("orphaned")
    )
    return (
        roots.unionByName(replies)
        .join(chains.descendants(), "node", "left")
        .select(
            col("node").alias("comment_id"),
            state.alias("thread_state"),
            when(is_rooted, col("end")).alias("root_comment_id"),
            when(is_rooted, col("steps").cast("int")).alias("depth"),
            when(is_rooted, coalesce("descendants", lit(0))).alias("descendants"),
        )
    )
