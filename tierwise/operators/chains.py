"""Resolve parent links to their roots using pointer doubling.

Each iteration replaces a node's ancestor pointer with that ancestor's own pointer, so chains of
depth d take about log2(d) joins. Only unresolved nodes are rewritten.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tierwise.operators.joins import splittable_join, union_all
from tierwise.sources.scratch import materialize


@dataclass(frozen=True)
class ResolvedChains:
    """The roots and jump tables computed from a set of parent links.

    ``ends`` maps each ``node`` with a parent to its root (``end``) and its depth (``steps``); both
    are null if the chain enters a cycle. ``jumps[k]`` maps each ``node`` to its ``ancestor``
    exactly 2**k levels up, where one exists.
    """

    ends: DataFrame
    jumps: list[DataFrame]

    def descendants(self) -> DataFrame:
        """Count the ``descendants`` at any depth of each non-leaf ``node``.

        Every distance is a unique sum of distinct powers of two, so propagating counts up through
        each jump table counts every descendant exactly once, without enumerating ancestor pairs.
        Counts are undefined for nodes in or below a cycle.
        """
        counts = (
            self.jumps[0]
            .select("node", lit(0).cast("long").alias("descendants"))
            .limit(0)
        )
        current_count = coalesce("descendants", lit(0))
        node_row = struct(col("node"), current_count.alias("descendants"))
        ancestor_row = struct(
            col("ancestor").alias("node"), (current_count + 1).alias("descendants")
        )
        for jump_table in reversed(self.jumps):
            counts = (
                jump_table.join(counts, "node", "full")
                .select(inline(array(node_row, ancestor_row)))
                .where(col("node").isNotNull() & (col("descendants") > 0))
                .groupBy("node")
                .agg(F.sum("descendants").alias("descendants"))
            )
        return counts


def resolve_chains(links: DataFrame) -> ResolvedChains:
    """Resolve each node to its root, with no depth limit.

    ``links`` must be materialized and have one row per ``node`` that has a ``parent``.
    """
    unresolved = links.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("long").alias("steps"),
        lit(False).alias("arrived"),
    )
    resolved, jumps = [], []
    while True:
        jumps.append(unresolved.select("node", "ancestor"))
        updated = materialize(
            _jump_pointers(unresolved, union_all([unresolved, *resolved]))
        )
        resolved.append(updated.where("arrived"))
        unresolved = updated.where(~col("arrived"))
        max_resolved_depth, all_resolved = updated.agg(
            F.max(when(col("arrived"), col("steps"))), bool_and("arrived")
        ).first()
        # Depths are contiguous: if no node resolved at the maximum depth this iteration can reach,
        # there are no deeper nodes, and every unresolved node leads into a cycle.
        if all_resolved or max_resolved_depth != 2 ** len(jumps) - 1:
            break
    roots = union_all(resolved).select("node", col("ancestor").alias("end"), "steps")
    return ResolvedChains(
        roots.unionByName(unresolved.select("node"), allowMissingColumns=True), jumps
    )


def find_reachable_nodes(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and every ``node`` reachable from them via materialized ``links``.

    Each iteration doubles the distance covered. The search stops when it finds no new nodes, so
    it also terminates on cycles.
    """
    visited = materialize(start_nodes.distinct())
    while True:
        candidates = links.join(visited, "node", "left_semi").select(
            col("parent").alias("node")
        )
        new_nodes = materialize(
            candidates.distinct().join(visited, "node", "left_anti")
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.union(new_nodes)
        two_hop_links = splittable_join(links, links.toDF("parent", "beyond"), "parent")
        links = materialize(two_hop_links.select("node", col("beyond").alias("parent")))


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.toDF(
        "ancestor", "next_ancestor", "next_steps", "next_arrived"
    )
    return unresolved.join(ancestors, "ancestor", "left").select(
        "node",
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
        coalesce("next_arrived", lit(True)).alias("arrived"),
    )
