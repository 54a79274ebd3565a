"""Creator influence, measured by PageRank on the subscription graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tierwise.operators.pagerank import pagerank
from tierwise.sources.catalog import Source, open_platform


def creator_influence(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each creator's follower count and PageRank, scaled to average 1 across all users.

    Every subscription makes its user a follower of the tier's creator, whatever its status or date.
    """
    platform = open_platform(spark, source)
    accounts = platform.users.select(col("user_id").alias("creator_id"))
    tiers = platform.tiers.join(accounts, "creator_id", "left_semi")
    edges = (
        platform.subscriptions.join(platform.users, "user_id", "left_semi")
        .join(tiers, "tier_id")
        .select(col("user_id").alias("source"), col("creator_id").alias("target"))
        .where(col("source") != col("target"))
        .distinct()
    )
    ranks, base_rank = pagerank(edges, max(accounts.count(), 1), iterations, damping)
    return (
        platform.creators.join(accounts, "creator_id", "left_semi")
        .join(ranks.withColumnRenamed("node", "creator_id"), "creator_id", "left")
        .select(
            "creator_id",
            coalesce("in_degree", lit(0)).alias("followers"),
            coalesce("value", lit(base_rank)).alias("influence"),
        )
    )
