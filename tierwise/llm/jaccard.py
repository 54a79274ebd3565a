"""Self-join documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into one weighted *node*, so they generate no pairs.
2. Nodes that share an LSH band of their MinHash signatures become candidate pairs.
3. Candidate signatures are compared incrementally, and a pair is pruned once its posterior
   probability of reaching the threshold is negligible.
4. Only the remaining pairs are verified exactly against their words.
5. The links are merged into duplicate classes (connected components).

A large group of near-duplicates would produce a quadratic number of pairs. Nodes in hot buckets are
therefore grouped into families, whose internal links :mod:`tierwise.llm.families` verifies through
a pivot. Only pairs that are not within one family go through steps 3 and 4.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tierwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)
from tierwise.llm.buckets import (
    find_buckets_larger_than,
    assign_families,
    filter_similar_to_min_node,
    get_bucket_members,
    find_mixed_buckets,
)
from tierwise.llm.documents import ROW_KEY, pack_with_row_key, text_column, unpack_rows
from tierwise.llm.families import compare_with_pivots, family_links
from tierwise.llm.minhash import MinHashScheme, build_shingle_sets
from tierwise.llm.overlaps import Sets, merge_components, pairwise_overlap_counts
from tierwise.llm.tasks import map_chunks, with_computed_columns
from tierwise.llm.tiles import INNER, MIDDLE, group_into_tiles, assign_block_pairs
from tierwise.llm.words import Words
from tierwise.operators.components import connected_components
from tierwise.operators.joins import (
    split_by_keys,
    splittable_join,
    union_all,
    with_group_totals,
)
from tierwise.operators.ranking import number_rows, top_per_group
from tierwise.sources.scratch import keeps_only_result, materialize, releasing_shuffles

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TOLERANCE = 1e-6
HOT_BUCKET_NODES = 256
BLOCK_NODES = 1024
BLOCK_BYTES = 2 << 20

_PAIRS_PER_BATCH = 1 << 16

# Diffs against a pivot are much smaller than full texts, so more of them fit in a block.
_FAMILY_BLOCK_FACTOR = 8


def jaccard_join(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
    block_nodes: int = BLOCK_NODES,
    crowd_nodes: int = HOT_BUCKET_NODES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold``. ``n_links`` counts a document's matches, including exact duplicates. A class is a
    connected component, identified by its lowest id. Words are split on ASCII whitespace and
    lowercased; a text with fewer than ``shingle_words`` words is a single shingle.

    There are no false positives. The false negative rate is a few times ``tolerance`` at the
    threshold, and far lower for more similar pairs. ``block_nodes`` bounds the work per task, and a
    bucket with more than ``crowd_nodes`` distinct texts is treated as hot; neither reduces recall.

    Null texts and texts without words have no links. Repeated rows count as exact duplicates, and
    null ids sort last. Empty input gives an empty result. Other columns are ignored. Very long
    texts are processed whole, using about 20 times their size in memory.
    """
    scheme = MinHashScheme.reaching(threshold, tolerance, shingle_words)
    with releasing_shuffles(documents.sparkSession):
        classes = _assign_duplicate_classes(
            pack_with_row_key(documents), scheme, block_nodes, crowd_nodes
        )
    return classes.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the lowest id in each :func:`jaccard_join` class, with all its columns.

    Ties between rows with the same id are broken by content. Texts without words are always kept.
    """
    rows = pack_with_row_key(documents)
    scheme = MinHashScheme.reaching(threshold, TOLERANCE, shingle_words)
    with releasing_shuffles(documents.sparkSession):
        classes = _assign_duplicate_classes(rows, scheme, BLOCK_NODES, HOT_BUCKET_NODES)
        duplicate_keys = materialize(
            classes.where(col("n_links") > 0)
            .groupBy(*ROW_KEY, "leads")
            .count()
            .where(~col("leads") | (col("count") > 1))
        )
    candidate_rows, unmatched_rows = split_by_keys(rows, duplicate_keys, ["row_id"])
    unique_rows = unmatched_rows.union(
        splittable_join(candidate_rows, duplicate_keys, ROW_KEY, "left_anti")
    )
    tied_keys = materialize(duplicate_keys.where("leads"))
    if tied_keys.isEmpty():
        return unpack_rows(unique_rows)
    tied_rows = splittable_join(candidate_rows, tied_keys, ROW_KEY, "left_semi")
    deduplicated_rows = top_per_group(
        tied_rows, ROW_KEY, [xxhash64(text_column("row"))], 1
    ).drop("rank")
    return unpack_rows(unique_rows.unionByName(deduplicated_rows))


@keeps_only_result
def _assign_duplicate_classes(
    rows: DataFrame, scheme: MinHashScheme, block_nodes: int, crowd_nodes: int
) -> DataFrame:
    """Return each row's class and link count, with ``leads`` marking class representatives."""
    text = make_valid_utf8(text_column("row.text"))
    texts = rows.select(
        *ROW_KEY,
        col("row.doc_id").cast("long").alias("doc_id"),
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("size"),
        text.alias("text"),
    )
    signatures = with_computed_columns(
        texts, partial(_compute_signatures, scheme=scheme), ["text"], "signature binary"
    )
    signatures = materialize(signatures.drop("text"))
    distinct_texts = (
        signatures.where(col("signature").isNotNull())
        .groupBy("digest", "size", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    nodes = number_rows(distinct_texts, [asc_nulls_last("first_id"), "digest"], "node")

    classes = _assign_node_classes(
        nodes, _find_links(nodes, texts, scheme, block_nodes, crowd_nodes)
    )
    return splittable_join(signatures, classes, "digest", "left").select(
        *ROW_KEY,
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (col("is_root") & col("doc_id").eqNullSafe(col("class_id"))).alias("leads"),
    )


@keeps_only_result
def _find_links(
    nodes: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    block_nodes: int,
    crowd_nodes: int,
) -> DataFrame:
    """Return edges from each linked ``node`` to a ``root``, with partial ``partners`` counts."""
    buckets = materialize(find_buckets_larger_than(nodes, scheme, 1))
    families = nodes.select("node", col("node").alias("family")).limit(0)
    intra_family_links = []
    hot_buckets = buckets.where(col("members") > crowd_nodes)
    if not hot_buckets.isEmpty():
        family_members = _find_family_members(
            materialize(hot_buckets), nodes, texts, scheme, crowd_nodes
        )
        families = family_members.select("node", "family")
        intra_family_links.append(
            family_links(
                family_members, scheme.threshold, _FAMILY_BLOCK_FACTOR * block_nodes
            )
        )
    mixed_buckets = find_mixed_buckets(buckets, nodes.join(families, "node"), scheme)
    candidates = _find_candidates(mixed_buckets, nodes, families, scheme, block_nodes)
    return union_all(
        [*intra_family_links, _verify_candidates(candidates, nodes, texts, scheme)]
    )


def _find_family_members(
    hot_buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    crowd_nodes: int,
) -> DataFrame:
    """Group the nodes in hot buckets into families and compare each member with its pivot.

    Boilerplate also creates hot buckets, which can merge unrelated duplicate groups into one
    family. Those groups are removed, and large ones get their own families in a second pass.
    """

    def assign_and_compare(members: DataFrame, attempt: int) -> DataFrame:
        families = assign_families(materialize(members))
        renumbered = families.withColumn("family", 2 * col("family") + attempt)
        return compare_with_pivots(_spelled(renumbered, nodes, texts), scheme)

    first_pass = assign_and_compare(get_bucket_members(hot_buckets, nodes, scheme), 0)
    assigned_members = first_pass.where(~col("misplaced"))
    misplaced_nodes = nodes.join(first_pass.where("misplaced"), "node", "left_semi")
    remaining_hot_buckets = materialize(
        find_buckets_larger_than(misplaced_nodes, scheme, crowd_nodes)
    )
    if remaining_hot_buckets.isEmpty():
        return assigned_members
    members = materialize(
        get_bucket_members(remaining_hot_buckets, misplaced_nodes, scheme)
    )
    return assigned_members.union(
        assign_and_compare(
            filter_similar_to_min_node(members, misplaced_nodes, scheme), 1
        )
    )


@keeps_only_result
def _find_candidates(
    buckets: DataFrame,
    nodes: DataFrame,
    families: DataFrame,
    scheme: MinHashScheme,
    block_nodes: int,
) -> DataFrame:
    """Return one row per ``node``, its ``home`` block and each ``other`` block with its candidates.

    Each pair that passes pruning is listed once, in the ``partners`` of one of its nodes. Members
    of a bucket's host family (its ``residents``) are not compared with each other.
    """
    members = materialize(get_bucket_members(buckets, nodes, scheme))
    non_host_count = col("members") - col("residents")
    block_counts = array(
        *(ceil(n / block_nodes) for n in (col("residents"), non_host_count)), lit(0)
    )
    kind = when(col("family") == col("host"), INNER).otherwise(MIDDLE)
    home_blocks = _assign_home_blocks(members, nodes, block_nodes).join(
        families, "node", "left"
    )
    # Treat a node without a family as a singleton family.
    home_blocks = home_blocks.withColumn("family", coalesce("family", -col("node")))
    members_with_blocks = splittable_join(members, home_blocks, "node")
    tiles = group_into_tiles(
        assign_block_pairs(
            members_with_blocks.withColumns({"blocks": block_counts, "kind": kind})
        ),
        ["bucket", "band"],
        ["node", "home", "family", "signature"],
        length("signature"),
    )
    output_schema = "node long, home long, other long, partners array<long>"
    candidates = map_chunks(
        tiles, partial(_prune_tiles, scheme=scheme), output_schema, "size"
    )
    partners = flatten(collect_list("partners")).alias("partners")
    return candidates.groupBy("node", "home", "other").agg(partners)


def _assign_home_blocks(
    members: DataFrame, nodes: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign each node to a size-bounded block that co-locates it with most of its candidates.

    A pair is verified in the tile of its two home blocks, so a text is shuffled once per candidate
    block instead of once per candidate.
    """
    nodes_with_hub = (
        members.groupBy("node").agg(F.min("lowest").alias("hub")).join(nodes, "node")
    )
    num_blocks = ceil(greatest(count("*") / block_nodes, F.sum("size") / BLOCK_BYTES))
    with_block_counts = with_group_totals(
        nodes_with_hub, ["hub"], num_blocks.alias("blocks")
    )
    home_block = xxhash64("hub", pmod(xxhash64("node"), col("blocks")))
    return with_block_counts.select("node", home_block.alias("home"), "signature")


def _spelled(
    selected_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join ``text`` and ``copies`` onto ``selected_nodes``, which has one row per node."""
    first_row_id = coalesce("first_id", lit(0)).alias("row_id")
    lookup_keys = materialize(
        selected_nodes.join(
            nodes.select("node", "digest", "copies", first_row_id), "node"
        )
    )
    candidate_texts, _ = split_by_keys(texts, lookup_keys, ["row_id"])
    # Include the id in the join key to avoid skew from duplicates of the same text.
    return splittable_join(
        candidate_texts, lookup_keys, ["digest", "row_id"]
    ).dropDuplicates(["node"])


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return each linked node's weighted match count and lowest connected node, per tile."""
    node_texts = _spelled(candidates.select("node").distinct(), nodes, texts)
    tile_members = node_texts.join(
        candidates.withColumnRenamed("home", "block"), "node"
    )
    fields = ["node", "copies", "text", "partners"]
    tiles = group_into_tiles(tile_members, [], fields, octet_length("text"))
    output_schema = "node long, root long, partners long"
    return map_chunks(
        tiles, partial(_verify_tiles, scheme=scheme), output_schema, "size"
    )


def _assign_node_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    class_ids = nodes.select("node", "first_id").toDF("component", "class_id")
    partner_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    return (
        nodes.join(partner_counts, "node", "left")
        .join(splittable_join(components, class_ids, "component"), "node", "left")
        .select(
            "digest",
            coalesce("class_id", "first_id").alias("class_id"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
            col("component").isNull().alias("is_root"),
        )
    )


def _compute_signatures(texts: pa.Array, scheme: MinHashScheme) -> list:
    words = Words(pc.utf8_lower(texts))
    values = scheme.signatures(words)
    signatures = to_binary_array(
        values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    )
    return [pc.if_else(words.counts > 0, signatures, None)]


def _prune_tiles(tiles: pa.RecordBatch, scheme: MinHashScheme) -> list:
    """Generate and prune pairs across the two sides of each tile, or within a one-sided tile."""
    members, offsets = flatten_lists(tiles["members"])
    steps = scheme.in_steps(flatten_bytes(members.field("signature"))[0])
    nodes, home_blocks, families = (
        members.field(name).to_numpy() for name in ("node", "home", "family")
    )
    member_idx = np.arange(len(members))
    tile_idx = np.repeat(np.arange(len(tiles)), np.diff(offsets))
    split = (offsets[:-1] + tiles["split"].to_numpy())[tile_idx]
    stop = offsets[1:][tile_idx]
    first_partner = np.where(
        split == stop, member_idx + 1, np.where(member_idx < split, split, stop)
    )
    partner_counts = stop - first_partner
    band = tiles["band"].to_numpy()[tile_idx]

    results = []
    for batch in batch_slices(partner_counts, _PAIRS_PER_BATCH):
        left = np.repeat(member_idx[batch], partner_counts[batch])
        right = concat_ranges(first_partner[batch], partner_counts[batch])
        is_cross_family = families[left] != families[right]
        pairs = scheme.prune(steps, left[is_cross_family], right[is_cross_family], band)
        results.append(_group_by_home_block(nodes, home_blocks, *pairs))
    return [pa.concat_arrays(column) for column in zip(*results)]


def _group_by_home_block(
    nodes: np.ndarray, home_blocks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list:
    """Return one row per member and partner home block, listing each pair under its left member."""
    src = np.append(left, right)
    dst = np.append(right, left)
    order = np.lexsort([home_blocks[dst], src])
    src = src[order]
    dst = dst[order]
    is_left = order < len(left)
    group_starts = np.flatnonzero(
        np.diff(src, prepend=-1) | np.diff(home_blocks[dst], prepend=0)
    )
    partners = to_list_array(
        nodes[dst[is_left]],
        lengths_to_offsets(is_left)[np.append(group_starts, len(order))],
    )
    columns = (
        nodes[src[group_starts]],
        home_blocks[src[group_starts]],
        home_blocks[dst[group_starts]],
    )
    return [*map(pa.array, columns), partners]


def _verify_tiles(tiles: pa.RecordBatch, scheme: MinHashScheme) -> list:
    results = (
        _verify_tile(tile.values.sort(by="node"), scheme) for tile in tiles["members"]
    )
    return [np.concatenate(column) for column in zip(*results)]


def _verify_tile(
    members: pa.StructArray, scheme: MinHashScheme
) -> tuple[np.ndarray, ...]:
    nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
    partner_ids, offsets = flatten_lists(members.field("partners"))
    left = np.repeat(np.arange(len(nodes)), np.diff(offsets))
    right = np.searchsorted(nodes, partner_ids.to_numpy())
    texts = pc.utf8_lower(members.field("text"))
    shingle_sets = Sets(*build_shingle_sets(texts, scheme.shingle_words), len(nodes))
    overlaps = pairwise_overlap_counts(shingle_sets, left, right)
    sizes = np.bincount(shingle_sets.holders)
    is_linked = overlaps / (sizes[left] + sizes[right] - overlaps) >= scheme.threshold
    left, right = left[is_linked], right[is_linked]
    partner_counts = np.zeros(len(nodes), np.int64)
    roots = merge_components(np.arange(len(nodes)), left, right)
    np.add.at(partner_counts, np.append(left, right), copies[np.append(right, left)])
    return (
        nodes[partner_counts > 0],
        nodes[roots[partner_counts > 0]],
        partner_counts[partner_counts > 0],
    )
