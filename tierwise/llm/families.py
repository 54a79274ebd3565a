"""Compute exact similarity links within large groups of similar texts using pivot-based bounds.

Nodes that share large MinHash buckets form a *family*. Its *pivot* is the set of shingles found in
most members, and each member is compared with it once. The symmetric difference of two members
equals the symmetric difference of their diffs against the pivot. This gives three kinds of member:

- *Inner* members are so close to the pivot that any two are linked, even with disjoint diffs.
- *Outer* members have so many unique differences that no two of them can be linked.
- *Middle* members are neither.

Inner-inner and outer-outer pairs are therefore resolved without comparison. For the other pairs,
only the differences a member shares with another are shuffled, not its text. Any pivot gives the
same links; a good one needs fewer comparisons. Shingles are compared by their 64-bit hashes.
"""

import math
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from tierwise.llm.arrays import to_list_array, lengths_to_offsets
from tierwise.llm.minhash import MinHashScheme, shingle_hashes
from tierwise.llm.overlaps import Sets, overlap_matrix, merge_components
from tierwise.llm.tasks import map_chunks, with_computed_columns
from tierwise.llm.tiles import (
    INNER,
    KINDS,
    MIDDLE,
    OUTER,
    group_into_tiles,
    assign_block_pairs,
)
from tierwise.llm.words import Words
from tierwise.operators.joins import splittable_join, with_group_totals
from tierwise.operators.ranking import top_per_group
from tierwise.sources.scratch import keeps_only_result, materialize

_PIVOT_SAMPLE_SIZE = 31
_BLOCK_DIFFERENCES = 1 << 20
_SMALL_BLOCK_MEMBERS = 256
_MAX_SMALL_BLOCKS = 8
_STRIP_MEMBERS = 1024


@keeps_only_result
def compare_with_pivots(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Replace each ``node``'s ``text`` with a pivot comparison, keeping ``family`` and ``copies``.

    Adds ``n_shingles``, the ``distance`` from the pivot, the differences ``shared`` with other
    members, and the ``kind``, which is null if the node cannot link to any member. A member is
    ``misplaced`` if it shares so many differences that it is a near-duplicate of something other
    than the pivot.
    """
    members = _diff_against_pivots(texts, scheme.shingle_words)
    threshold = scheme.threshold
    size = col("n_shingles")
    distance = F.size("differences")
    unique_diffs = coalesce("own", array())
    can_link = size / (size + F.size(unique_diffs)) >= threshold
    kind = (
        when(_jaccard_similarity(size, distance) >= threshold, INNER)
        .when(_jaccard_similarity(size, F.size(unique_diffs)) >= threshold, MIDDLE)
        .when(can_link, OUTER)
    )
    comparison_cols = {
        "kind": kind,
        "distance": distance,
        "shared": when(can_link, array_except("differences", unique_diffs)),
        "misplaced": can_link
        & (distance - F.size(unique_diffs) > size * (1 - threshold**2)),
    }
    with_unique_diffs = members.join(_find_unique_differences(members), "node", "left")
    return with_unique_diffs.withColumns(comparison_cols).drop("differences", "own")


@keeps_only_result
def family_links(members: DataFrame, threshold: float, block_members: int) -> DataFrame:
    """Return (``node``, ``root``) edges whose ``partners`` sum to the node's in-family link count.

    ``members`` can be any subset of the output of :func:`compare_with_pivots`.
    """
    is_inner = col("kind") == INNER
    with_totals = with_group_totals(
        members.where(col("kind").isNotNull()),
        ["family"],
        array(*(_num_blocks(kind, block_members) for kind in KINDS)).alias("blocks"),
        F.min(when(is_inner, col("node"))).alias("root"),
        F.sum(when(is_inner, col("copies"))).alias("inner_copies"),
    )
    n_partners = (col("inner_copies") - col("copies")).alias("partners")
    inner_links = (
        with_totals.where(is_inner)
        .select("node", "root", n_partners)
        .where(col("partners") > 0)
    )

    fields = ["node", "copies", "n_shingles", "distance", "shared"]
    tiles = group_into_tiles(
        assign_block_pairs(with_totals), ["family"], fields, 8 * (F.size("shared") + 4)
    )
    find_links = partial(_link_tiles, threshold=threshold)
    return inner_links.union(
        map_chunks(tiles, find_links, "node long, root long, partners long", "size")
    )


@keeps_only_result
def _diff_against_pivots(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each member's ``n_shingles`` and its symmetric ``differences`` from the pivot."""

    def hash_shingles(batch: pa.Array) -> list:
        hashes, counts = shingle_hashes(Words(pc.utf8_lower(batch)), shingle_words)
        return [to_list_array(hashes.view(np.int64), lengths_to_offsets(counts))]

    member_cols = ["node", "family", "copies"]
    hashed = with_computed_columns(
        texts, hash_shingles, ["text"], "shingles array<long>"
    )
    shingle_sets = materialize(
        hashed.select(*member_cols, array_distinct("shingles").alias("shingles"))
    )
    differences = concat(
        array_except("shingles", "pivot"), array_except("pivot", "shingles")
    )
    return splittable_join(
        shingle_sets, materialize(_compute_pivots(shingle_sets)), "family"
    ).select(
        *member_cols,
        F.size("shingles").alias("n_shingles"),
        differences.alias("differences")
    )


def _compute_pivots(shingle_sets: DataFrame) -> DataFrame:
    """Return each family's pivot: the shingles found in a majority of its sampled members."""
    sample = top_per_group(
        shingle_sets, ["family"], [xxhash64("node")], _PIVOT_SAMPLE_SIZE
    )
    has_majority = 2 * col("count") > col("voters")
    return (
        sample.withColumn("voters", count("*").over(Window.partitionBy("family")))
        .select("family", "voters", explode("shingles").alias("shingle"))
        .groupBy("family", "voters", "shingle")
        .count()
        .groupBy("family")
        .agg(collect_list(when(has_majority, col("shingle"))).alias("pivot"))
    )


def _find_unique_differences(members: DataFrame) -> DataFrame:
    """Collect differences unique to a ``node`` in its family as ``own``; omit nodes with none."""
    return (
        members.select("family", "node", explode("differences").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("node")
        .agg(collect_list("shingle").alias("own"))
    )


def _jaccard_similarity(
    total_size: Column | np.ndarray, diff_size: Column | np.ndarray
) -> Column | np.ndarray:
    """Compute Jaccard similarity from two sets' summed sizes and their symmetric difference size.

    If both arguments are sums of two parts, the result lies between the results for each part.
    """
    return (total_size - diff_size) / (total_size + diff_size)


def _num_blocks(kind: int, block_members: int) -> Column:
    """Return a block count that bounds block size and also parallelizes smaller families."""
    is_kind = col("kind") == kind
    block_fraction = greatest(
        lit(1 / block_members), F.size("shared") / _BLOCK_DIFFERENCES
    )
    # Sum as integers so that block assignment is deterministic across task retries.
    size_blocks = (
        F.sum(when(is_kind, ceil(block_fraction * 10**6)).otherwise(0)) / 10**6
    )
    parallel_blocks = least(
        count_if(is_kind) / _SMALL_BLOCK_MEMBERS, lit(_MAX_SMALL_BLOCKS)
    )
    return ceil(greatest(size_blocks, parallel_blocks))


def _link_tiles(tiles: pa.RecordBatch, threshold: float) -> list:
    tile_rows = zip(tiles["members"], tiles["split"].to_pylist())
    results = (
        _link_tile(members.values, split, threshold) for members, split in tile_rows
    )
    return [np.concatenate(column) for column in zip(*results)]


def _link_tile(
    members: pa.StructArray, split: int, threshold: float
) -> tuple[np.ndarray, ...]:
    def build_chunks(start: int, stop: int) -> list[tuple[np.ndarray, Sets]]:
        chunks = np.array_split(
            np.arange(start, stop), math.ceil((stop - start) / _STRIP_MEMBERS)
        )
        return [
            (chunk, Sets.of(members.field("shared").take(chunk))) for chunk in chunks
        ]

    nodes, copies, sizes, distances = (
        members.field(name).to_numpy()
        for name in ("node", "copies", "n_shingles", "distance")
    )
    if split == len(members):
        chunk_pairs = combinations_with_replacement(build_chunks(0, split), 2)
    else:
        chunk_pairs = product(build_chunks(0, split), build_chunks(split, len(members)))
    n_partners = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for (left, left_sets), (right, right_sets) in chunk_pairs:
        diff_sizes = (
            distances[left, None]
            + distances[right]
            - 2 * overlap_matrix(left_sets, right_sets)
        )
        linked = (
            _jaccard_similarity(sizes[left, None] + sizes[right], diff_sizes)
            >= threshold
        )
        linked &= left[:, None] < right
        n_partners[left] += linked @ copies[right]
        n_partners[right] += copies[left] @ linked
        rows, columns = np.nonzero(linked & (roots[left, None] != roots[right]))
        roots = merge_components(roots, left[rows], right[columns])
    return (
        nodes[n_partners > 0],
        nodes[roots[n_partners > 0]],
        n_partners[n_partners > 0],
    )
