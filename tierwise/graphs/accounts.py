"""Entity resolution for accounts that probably belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tierwise.functions.text import normalize_text_key
from tierwise.operators.components import connected_components
from tierwise.operators.joins import splittable_join, with_duplicate_counts
from tierwise.sources.catalog import Source, open_platform


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into connected components by shared emails or payment cards.

    The group ID is its lowest ``user_id``. Blank emails and incomplete cards are ignored.
    """
    platform = open_platform(spark, source)
    emails = platform.users.select(
        "user_id", normalize_text_key("email").alias("email")
    )
    cards = platform.payment_methods.join(
        platform.users, "user_id", "left_semi"
    ).select(
        "user_id",
        "expires_on",
        *(
            normalize_text_key(name).alias(name)
            for name in ("brand", "last4", "holder")
        ),
    )
    edges = _link_to_min_user(emails.where(col("email") != "")).union(
        _link_to_min_user(cards.dropna())
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = splittable_join(components, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("user_id", col("group_id"))
    )
    return platform.users.join(members, "user_id", "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _link_to_min_user(df: DataFrame) -> DataFrame:
    """Link each user to the lowest ``user_id`` with the same key, avoiding all-pairs edges."""
    key_cols = [name for name in df.columns if name != "user_id"]
    return (
        with_duplicate_counts(df, key_cols, "user_id")
        .select("user_id", "first_holder")
        .toDF("a", "b")
    )
