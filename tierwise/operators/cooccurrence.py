"""Item co-occurrence within groups. The input has one row per ``group`` and ``item``.

Large groups are split into blocks of bounded size, so tasks can generate pairs independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tierwise.operators.joins import splittable_join
from tierwise.sources.scratch import materialize

BLOCK_SIZE = 128

_MASK_BITS = 63


def frequent_pairs(
    memberships: DataFrame, at_least: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs (``item`` < ``other``) with ``at_least`` or more ``shared`` groups.

    A qualifying pair still co-occurs after excluding any ``at_least - 1`` groups, so up to that
    many of the largest groups are never expanded into pairs. Their contribution to ``shared`` is
    computed from a bitmask per item instead. ``memberships`` is read several times, so pass a
    materialized DataFrame.
    """
    large_groups = find_large_groups(memberships, block_size).orderBy(
        desc("count"), "group"
    )
    masked_groups = [
        row.group
        for row in large_groups.limit(min(max(at_least - 1, 0), _MASK_BITS)).collect()
    ]
    is_masked = col("group").isin(masked_groups)
    pairs = count_pairs(pairs_in_groups(memberships.where(~is_masked), block_size))
    if masked_groups:
        bits = (
            when(col("group") == group, 1 << n) for n, group in enumerate(masked_groups)
        )
        masks = (
            memberships.where(is_masked).groupBy("item").agg(bit_or(coalesce(*bits)))
        )
        masks = materialize(masks.toDF("item", "mask"))
        for side in ("item", "other"):
            pairs = splittable_join(
                pairs, masks.toDF(side, f"{side}_mask"), side, "left"
            )
        mask_overlap = bit_count(col("item_mask").bitwiseAND(col("other_mask")))
        pairs = pairs.withColumn(
            "shared", col("shared") + coalesce(mask_overlap, lit(0))
        )
    return pairs.where(col("shared") >= at_least).select("item", "other", "shared")


def pairs_in_groups(memberships: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each pair (``item`` < ``other``) once per group that contains both items.

    ``memberships`` should be materialized.
    """
    if find_large_groups(memberships, block_size).isEmpty():
        return explode_pairs(collect_item_lists(memberships, "group"), "items")
    blocks = materialize(split_into_blocks(memberships, block_size))
    replicated_blocks = blocks.where(col("block") > 0).select(
        "group", explode_block_range("block"), col("items").alias("others")
    )
    cross_block_pairs = (
        repartition_fixed(replicated_blocks, "group", "block")
        .join(blocks.where(col("block_count") > 1), ["group", "block"])
        .select(explode("items").alias("a"), "others")
        .select("a", explode("others").alias("b"))
        .select(least("a", "b").alias("item"), greatest("a", "b").alias("other"))
    )
    return explode_pairs(blocks, "items").unionByName(cross_block_pairs)


def explode_pairs(df: DataFrame, items_column: str) -> DataFrame:
    """Pair each ``item`` in a bounded-size array column with every later element as ``other``."""
    exploded = df.select(items_column, posexplode(items_column).alias("place", "item"))
    remaining_items = F.slice(items_column, col("place") + 2, size(items_column))
    return exploded.select("item", explode(remaining_items).alias("other"))


def count_pairs(pairs: DataFrame) -> DataFrame:
    """Count the occurrences of each (``item``, ``other``) pair as ``shared``."""
    return pairs.groupBy("item", "other").agg(count("*").alias("shared"))


def find_large_groups(memberships: DataFrame, block_size: int) -> DataFrame:
    """Return each ``group`` with more than ``block_size`` items, along with its item ``count``."""
    return memberships.groupBy("group").count().where(col("count") > block_size)


def split_into_blocks(memberships: DataFrame, block_size: int) -> DataFrame:
    """Hash each group's items into ``block_count`` blocks and collect ``items`` per ``block``."""
    with_group_size = splittable_join(
        memberships, find_large_groups(memberships, block_size), "group", "left"
    )
    with_block_count = with_group_size.withColumn(
        "block_count", ceil(coalesce("count", lit(1)) / block_size)
    )
    with_block = with_block_count.withColumn(
        "block", pmod(xxhash64("item"), "block_count")
    )
    return collect_item_lists(with_block, "group", "block_count", "block")


def collect_item_lists(memberships: DataFrame, *keys: str) -> DataFrame:
    """Collect a sorted ``items`` array per key. The number of items per key must be bounded."""
    return memberships.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def explode_block_range(column: str) -> Column:
    """Generate one row per ``block`` index in ``[0, column)``. The value must be positive."""
    return explode(sequence(lit(0), col(column) - 1)).alias("block")


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions.

    A small input can expand into many pairs, so sizing partitions by bytes gives too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
