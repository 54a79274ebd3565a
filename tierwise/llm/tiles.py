"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each group is hash-partitioned into *blocks*. A *tile* is a pair of blocks to compare, or a block
paired with itself. It is stored as one row and expanded into pairs only by the task that reads it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# Member kinds. INNER-INNER and OUTER-OUTER pairs do not need to be compared.
INNER, MIDDLE, OUTER = KINDS = range(3)


def assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``block`` and emit one row per ``other`` block to compare it with.

    Each member has a ``kind`` and a ``blocks`` array with its group's block count for each kind.
    """
    inner_blocks, middle_blocks, outer_blocks = (col("blocks")[kind] for kind in KINDS)
    kind = col("kind")
    block_offset = array(lit(0), inner_blocks, inner_blocks + middle_blocks)[kind]
    first_block = when(kind == INNER, inner_blocks).otherwise(0)
    last_block = (
        inner_blocks
        + middle_blocks
        + when(kind == OUTER, 0).otherwise(outer_blocks)
        - 1
    )
    return (
        members.where(first_block <= last_block)
        .withColumn("block", block_offset + pmod(xxhash64("node"), col("blocks")[kind]))
        .withColumn("other", explode(sequence(first_block, last_block)))
    )


def group_into_tiles(
    block_pairs: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    size: Column,
) -> DataFrame:
    """Return one row per tile, with the given ``fields`` of its ``members`` and their total ``size``.

    The first ``split`` members belong to the first block, and any remaining ones to the second.
    """
    tile_keys = [*group_cols, "low", "high"]
    is_low = col("block") == col("low")
    pair_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    sides = (collect_list(when(side, struct(*fields))) for side in (is_low, ~is_low))
    has_both_sides = col("split").between(1, F.size("members") - 1)
    return (
        block_pairs.withColumns(pair_cols)
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            concat(*sides).alias("members"),
            count_if(is_low).alias("split"),
            F.sum(size).alias("size"),
        )
        .where((col("low") == col("high")) | has_both_sides)
        .drop("low", "high")
    )
