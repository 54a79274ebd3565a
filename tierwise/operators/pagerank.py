"""PageRank for graphs in which few nodes have incoming edges.

Each iteration gives every node the same *base score* (the teleport share plus the mass
redistributed from dangling nodes); all other mass propagates along edges. A node's final score is
therefore the sum over k of the base score from k iterations earlier times the weight of the k-edge
walks that end at it. Walk weights do not depend on the base scores, and after the first edge a walk
only visits nodes with incoming edges. The full graph is thus aggregated once, the iterations run on
that small core subgraph, and no iteration blocks on a global sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from tierwise.operators.joins import splittable_join, union_all, with_group_totals
from tierwise.sources.scratch import materialize

CHECKPOINT_INTERVAL = 4


def pagerank(
    edges: DataFrame, node_count: int, iterations: int, damping: float
) -> tuple[DataFrame, float]:
    """Compute PageRank over distinct ``source``-``target`` edges, initializing every node to 1.

    Returns ``node``, ``in_degree`` and ``value`` for the nodes that have incoming edges, and the
    base score shared by all other nodes.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    weighted_edges = materialize(
        with_group_totals(edges, ["source"], (damping / count("*")).alias("share"))
    )
    first_hop = materialize(
        weighted_edges.groupBy(col("target").alias("node")).agg(
            F.sum("share").alias("weight"), count("*").alias("in_degree")
        )
    )
    core_nodes = first_hop.select(col("node").alias("source"))
    core_edges = materialize(weighted_edges.join(core_nodes, "source", "left_semi"))
    walks = _compute_walk_weights(first_hop.drop("in_degree"), core_edges, iterations)

    weight_by_length = dict(walks.groupBy("length").agg(F.sum("weight")).collect())
    base_scores = [1.0]
    for _ in range(iterations):
        # Scores always average 1, so the base score is the mass not propagated along edges.
        edge_mass = sum(
            base * weight_by_length.get(lag, 0.0)
            for lag, base in enumerate(base_scores, 1)
        )
        base_scores.insert(0, 1 - edge_mass / node_count)

    contributions = F.sum(col("weight") * get(lit(base_scores), "length"))
    scores = walks.groupBy("node").agg((base_scores[0] + contributions).alias("value"))
    return first_hop.select("node", "in_degree").join(scores, "node"), base_scores[0]


def _compute_walk_weights(
    first_hop: DataFrame, core_edges: DataFrame, max_length: int
) -> DataFrame:
    """Compute the total ``weight`` of the walks of each ``length`` that end at each ``node``."""
    frontier = first_hop.withColumn("length", lit(1))
    checkpoints, pending = [frontier], []
    # Otherwise the next join adds this filter to only one use of each hop, preventing shuffle reuse.
    core_edges = core_edges.where(col("target").isNotNull())
    for length in range(2, max_length + 1):
        frontier = (
            splittable_join(
                core_edges, frontier.withColumnRenamed("node", "source"), "source"
            )
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("weight") * col("share")).alias("weight"))
            .withColumn("length", lit(length))
        )
        pending.append(frontier)
        if len(pending) == CHECKPOINT_INTERVAL or length == max_length:
            checkpoints.append(materialize(union_all(pending)))
            frontier = checkpoints[-1].where(col("length") == length)
            pending = []
    return union_all(checkpoints)
