"""Tag suggestions based on a post's title words and its creator's category.

A post's features (the ``clue`` column) are its title words, the category and a constant bias
feature. The model estimates each tag's frequency among posts with a given feature, and a tag's
score is the maximum over the post's features. Every post has the bias feature, so a post with no
title and no known creator falls back to the most common tags.
"""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode_outer,
    lit,
)

from tierwise.functions.dates import timestamp_ntz_literal
from tierwise.functions.text import words
from tierwise.models.results import store_with_quality
from tierwise.operators.ranking import top_per_group
from tierwise.operators.tagging import post_tag_names
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.layouts import Platform
from tierwise.sources.scratch import materialize

SUGGESTIONS_TABLE = "tag_suggestions"
DEFAULT_CUTOFF = date(2026, 1, 1)

# Pseudocount added to each feature's post count, so rare features do not get overconfident scores.
SMOOTHING = 2


def suggest_tags(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    k: int = 3,
) -> DataFrame:
    """Suggest ``k`` tags for each post published on or after ``cutoff``, training on earlier posts.

    The quality report includes the hit rate: the share of tagged posts for which at least one
    suggestion matches an actual tag.
    """
    platform = open_platform(spark, source)
    is_train = col("published_at") < timestamp_ntz_literal(
        datetime.combine(cutoff, time.min)
    )
    train_df = platform.posts.where(is_train)
    test_df = platform.posts.where(~is_train)

    model = materialize(
        _fit(_with_features(platform, train_df), post_tag_names(platform, train_df), k)
    )
    features = _with_features(platform, test_df).select("post_id", _explode_features())
    scores = (
        features.join(model, "clue")
        .groupBy("post_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    top_tags = top_per_group(
        scores, ["post_id"], [desc("score"), "tag"], k, "pick_rank"
    )
    return store_with_quality(
        top_tags.select("post_id", "pick_rank", "tag", "score"),
        partial(_quality, post_tag_names(platform, test_df)),
        SUGGESTIONS_TABLE,
        output_dir,
    )


def _with_features(platform: Platform, posts: DataFrame) -> DataFrame:
    """Return each post's feature array as ``clues``.

    The category and bias features contain a space, so they cannot collide with title words.
    """
    extra_features = array(
        concat_ws(" ", lit("in category"), "category_id"), lit("any post")
    )
    features = concat(words("title"), extra_features)
    return posts.join(platform.creators, "creator_id", "left").select(
        "post_id", features.alias("clues")
    )


def _explode_features() -> Column:
    """Explode the feature array into one row per feature.

    The array is never empty. ``explode_outer`` avoids the filter Spark infers for ``explode``,
    which would tokenize each title two more times.
    """
    return explode_outer("clues").alias("clue")


def _fit(posts: DataFrame, tags: DataFrame, k: int) -> DataFrame:
    """Score the top ``k`` tags per feature. No other tag can rank in a post's top ``k``."""
    tags = materialize(tags)
    feature = _explode_features()
    tagged_post_features = posts.join(
        tags.select("post_id").distinct(), "post_id"
    ).select(feature)
    feature_counts = tagged_post_features.groupBy("clue").agg(count("*").alias("posts"))
    cooccurrences = (
        tags.join(posts, "post_id")
        .select(feature, "tag")
        .groupBy("clue", "tag")
        .count()
    )
    return (
        top_per_group(cooccurrences, ["clue"], [desc("count"), "tag"], k)
        .join(feature_counts, "clue")
        .select(
            "clue", "tag", (col("count") / (col("posts") + SMOOTHING)).alias("score")
        )
    )


def _quality(own_tags: DataFrame, suggestions: DataFrame) -> DataFrame:
    return (
        own_tags.join(suggestions, ["post_id", "tag"], "left")
        .groupBy("post_id")
        .agg((count("pick_rank") > 0).cast("int").alias("hit"))
        .agg(count("*").alias("tagged_posts"), avg("hit").alias("hit_rate"))
    )
