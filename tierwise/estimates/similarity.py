"""Approximate similarity join of creators by subscriber overlap.

Candidate pairs come from prefix filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008): two audiences that overlap by half must share one of their
lowest-degree members, where degree is the number of creators a user subscribes to. Joining on these
members has no false negatives, but only limits the number of pairs when their degree is low.
Creators whose audience is largely high-degree users are therefore paired with MinHash LSH instead.
Theta sketches then estimate each candidate's similarity without joining the two audiences.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tierwise.operators.audience import audiences
from tierwise.operators.cooccurrence import pairs_in_groups
from tierwise.operators.joins import splittable_join, with_group_totals
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize

# Sketches are exact for audiences under 2**12 users. Above that, the similarity's standard error
# is below 0.008, and the margin retains pairs up to six standard errors below the threshold.
_SKETCH_PRECISION = 12
_MARGIN = 0.05

# Users who follow more creators than this are excluded from the prefix self-join.
MAX_LOW_DEGREE_FOLLOWS = 64

# LSH band count, and the maximum probability that a pair exactly at the threshold matches no band.
_BANDS = 128
_FALSE_NEGATIVE_RATE = 0.02


def approx_similar_creators(
    spark: SparkSession, source: Source, threshold: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Find creator pairs whose audience Jaccard similarity is roughly ``threshold`` or higher."""
    fans = materialize(audiences(open_platform(spark, source)).drop("since"))
    candidates = materialize(find_candidate_pairs(fans, threshold, min_audience))

    creators = candidates.select(
        explode(array("creator_a", "creator_b")).alias("creator_id")
    )
    sketches = (
        splittable_join(fans, creators.distinct(), "creator_id", "left_semi")
        .groupBy("creator_id")
        .agg(count("*"), theta_sketch_agg("user_id", _SKETCH_PRECISION))
    )
    for side in "ab":
        side_sketches = sketches.toDF(
            f"creator_{side}", f"audience_{side}", f"sketch_{side}"
        )
        candidates = splittable_join(candidates, side_sketches, f"creator_{side}")
    union = theta_union("sketch_a", "sketch_b", _SKETCH_PRECISION)
    # Also intersect with the union so that both estimates use the same sample of users.
    intersection = theta_intersection(theta_intersection("sketch_a", "sketch_b"), union)
    similarity = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return candidates.select(
        "creator_a",
        "creator_b",
        "audience_a",
        "audience_b",
        similarity.alias("similarity"),
    ).where(col("similarity") >= threshold - _MARGIN)


def find_candidate_pairs(
    fans: DataFrame, threshold: float, min_audience: int
) -> DataFrame:
    """Return creator pairs that could reach ``threshold``. ``fans`` should be materialized."""
    members = materialize(
        with_group_totals(fans, ["user_id"], count("*").alias("follows"))
    )
    levels = materialize(_compute_prefix_levels(members, threshold, min_audience))
    pairs = _pair_by_low_degree_members(members, levels, threshold)
    lsh_creators = levels.where(col("follows") > MAX_LOW_DEGREE_FOLLOWS).select(
        "creator_id"
    )
    if not lsh_creators.isEmpty():
        lsh_fans = splittable_join(
            fans, lsh_creators.distinct(), "creator_id", "left_semi"
        )
        pairs = pairs.union(_pair_by_lsh_bands(lsh_fans, threshold))
    return pairs.distinct()


def _pair_by_low_degree_members(
    members: DataFrame, levels: DataFrame, threshold: float
) -> DataFrame:
    """Self-join prefixes, with at most ``MAX_LOW_DEGREE_FOLLOWS`` rows per user on each side."""
    low_degree_members = members.where(
        col("follows").between(2, MAX_LOW_DEGREE_FOLLOWS)
    )
    prefixes = (
        splittable_join(low_degree_members, levels, ["creator_id", "follows"])
        .withColumn("creator", struct("audience", "creator_id"))
        .select("user_id", "creator", "as_smaller")
    )
    smaller = prefixes.where("as_smaller").select(
        "user_id", col("creator").alias("smaller")
    )
    larger = prefixes.select("user_id", col("creator").alias("larger"))
    id_cols = ("smaller.creator_id", "larger.creator_id")
    return (
        smaller.join(larger, "user_id")
        .where(col("smaller") < col("larger"))
        .where(col("smaller.audience") >= floor(threshold * col("larger.audience")))
        .select(
            least(*id_cols).alias("creator_a"), greatest(*id_cols).alias("creator_b")
        )
    )


def _pair_by_lsh_bands(fans: DataFrame, threshold: float) -> DataFrame:
    """Pair creators whose audience MinHash signatures match in at least one LSH band."""
    band_match_prob = 1 - _FALSE_NEGATIVE_RATE ** (1 / _BANDS)
    rows_per_band = max(1, math.floor(math.log(band_match_prob, min(threshold, 0.8))))
    minhashes = (
        F.min(xxhash64("band", lit(seed), "user_id")) for seed in range(rows_per_band)
    )
    buckets = materialize(
        fans.hint("rebalance", "creator_id")
        .withColumn("band", explode(sequence(lit(1), lit(_BANDS))))
        .groupBy(col("creator_id").alias("item"), "band")
        .agg(xxhash64(*minhashes).alias("group"))
        .drop("band")
    )
    return pairs_in_groups(buckets)


def _compute_prefix_levels(
    members: DataFrame, threshold: float, min_audience: int
) -> DataFrame:
    """Return the degrees (``follows`` values) in the prefix of each creator's audience.

    If two audiences share n users, at least n members have a degree at or above the lowest shared
    member's. A similar pair shares at least ``threshold`` of the larger audience, and more of the
    smaller. Using a histogram of ``follows`` avoids ranking the members of a very large audience.
    """
    creator_window = Window.partitionBy("creator_id")
    suffix_size = F.sum("count").over(creator_window.orderBy(desc("follows")))
    levels = (
        members.groupBy("creator_id", "follows")
        .count()
        .withColumns(
            {
                "audience": F.sum("count").over(creator_window),
                "no_choosier": suffix_size,
            }
        )
    )

    def is_in_prefix(min_overlap: float):
        return col("no_choosier") >= min_overlap * col("audience") - 1e-6

    return levels.where(
        (col("audience") >= min_audience) & is_in_prefix(threshold)
    ).select(
        "creator_id",
        "follows",
        "audience",
        is_in_prefix(2 * threshold / (1 + threshold)).alias("as_smaller"),
    )
