"""Exact top-k item co-occurrence for any number of groups of any size.

The input has one row per ``group`` and ``item``. Only small groups are exploded into item pairs,
which bounds the number of pairs per row. Items that belong to the same large groups form an
equivalence class, called a *kind*, and co-occurrence in large groups is counted between kinds. Each
task counts all co-occurrences for a bucket of kinds and prunes to the top matches before the next
shuffle.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tierwise.operators.cooccurrence import (
    BLOCK_SIZE,
    count_pairs,
    explode_block_range,
    split_into_blocks,
    collect_item_lists,
    explode_pairs,
    repartition_fixed,
    find_large_groups,
)
from tierwise.operators.joins import splittable_join, with_group_totals
from tierwise.operators.ranking import top_per_group
from tierwise.sources.scratch import materialize


def top_cooccurring_items(
    memberships: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``item``'s top ``k`` ``other`` items by ``shared`` groups, with their ``rank``.

    Ties are broken by lowest item. ``memberships`` is read several times, so materialize it first.
    """
    large_groups = materialize(find_large_groups(memberships, block_size))
    small_group_members = splittable_join(
        memberships, large_groups, "group", "left_anti"
    )
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    pairs = count_pairs(
        explode_pairs(collect_item_lists(small_group_members, "group"), "items")
    ).select(inline(array(struct("item", "other"), reversed_pair)), "shared")
    if not large_groups.isEmpty():
        large_group_members = materialize(
            splittable_join(memberships, large_groups, "group", "left_semi")
        )
        pairs = _add_large_group_counts(pairs, large_group_members, k, block_size)
    return top_per_group(pairs, ["item"], [desc("shared"), "other"], k)


def _add_large_group_counts(
    pairs: DataFrame, large_group_members: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Add large-group counts to ``pairs``, plus candidates that co-occur only in large groups.

    Items of the same kind tie, so only the lowest ``k + 1`` are needed. The extra one allows for an
    item appearing among its own candidates.
    """
    kinds = materialize(_kinds(large_group_members))
    pairs = splittable_join(pairs, kinds, "item", "left")
    pairs = materialize(
        splittable_join(pairs, kinds.toDF("other", "other_kind"), "other", "left")
    )
    join_keys = ["kind", "other_kind"]
    representatives = kinds.where(col("item") == col("kind"))
    counts = materialize(
        _count_shared_large_groups(
            splittable_join(large_group_members, representatives, "item", "left_semi"),
            wanted=pairs.select(*join_keys).dropna().distinct(),
            best=k + 1,
            buckets=ceil(representatives.count() / block_size),
            block_size=block_size,
        )
    )
    pair_totals = splittable_join(pairs, counts, join_keys, "left").select(
        "item", "other", (col("shared") + coalesce("wide", lit(0))).alias("shared")
    )
    lowest_items = top_per_group(kinds, ["kind"], ["item"], k + 1).drop("rank")
    candidates = splittable_join(
        counts.where("is_best"), lowest_items.toDF("other", "other_kind"), "other_kind"
    )
    top_candidates = top_per_group(candidates, ["kind"], [desc("wide"), "other"], k + 1)
    large_group_pairs = splittable_join(kinds, top_candidates, "kind").where(
        col("item") != col("other")
    )
    return (
        pair_totals.union(large_group_pairs.select("item", "other", "wide"))
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _kinds(large_group_members: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``kind``: the lowest item with the same 128-bit digest of groups."""
    digest_halves = [
        bit_xor(xxhash64(lit(half), "group")).alias(half) for half in ("high", "low")
    ]
    digests = large_group_members.groupBy("item").agg(*digest_halves)
    kinds = with_group_totals(digests, ["high", "low"], F.min("item").alias("kind"))
    return kinds.select("item", "kind")


def _count_shared_large_groups(
    memberships: DataFrame, wanted: DataFrame, best: int, buckets: int, block_size: int
) -> DataFrame:
    """Count shared large groups (``wide``) for ``wanted`` pairs and each kind's top ``best``."""
    blocks = materialize(split_into_blocks(memberships, block_size))
    members = blocks.select("group", "block_count", explode("items").alias("item"))
    bucketed = members.withColumn("bucket", pmod(xxhash64("item"), lit(buckets)))
    replicated_buckets = collect_item_lists(
        bucketed, "group", "block_count", "bucket"
    ).select(
        "group",
        explode_block_range("block_count"),
        "bucket",
        col("items").alias("kinds"),
    )
    cooccurrences = replicated_buckets.join(blocks, ["group", "block"]).select(
        "bucket", "kinds", "items", lit(False).alias("asked")
    )
    requested_pairs = wanted.select(
        pmod(xxhash64("kind"), lit(buckets)),
        array("kind"),
        array("other_kind"),
        lit(True),
    )
    rank_window = Window.partitionBy("bucket", "kind").orderBy(
        desc("wide"), "other_kind"
    )
    return (
        repartition_fixed(cooccurrences.union(requested_pairs), "bucket")
        .select("bucket", "asked", "items", explode("kinds").alias("kind"))
        .select("bucket", "asked", "kind", explode("items").alias("other_kind"))
        .groupBy("bucket", "kind", "other_kind")
        .agg(count_if(~col("asked")).alias("wide"), bool_or("asked").alias("asked"))
        .where(col("wide") > 0)
        .withColumn("is_best", row_number().over(rank_window) <= best)
        .where(col("asked") | col("is_best"))
        .select("kind", "other_kind", "wide", "is_best")
    )
