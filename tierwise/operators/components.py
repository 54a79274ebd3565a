"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tierwise.operators.chains import resolve_chains
from tierwise.operators.joins import splittable_join
from tierwise.sources.scratch import delete_materialized, keeps_only_result, materialize


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component``.

    A component is identified by its minimum node id, and that node is omitted from the result.
    Each iteration links every node to its smallest neighbour with a lower id, then contracts the
    resulting trees to their roots. The node count at least halves every two iterations, regardless
    of graph diameter, and the edge count never increases.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        mapping = _merge_trees(edges)
        previous_edges = edges
        mappings.append(mapping)
        edges = materialize(
            _canonicalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        delete_materialized(previous_edges)
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components).unionByName(components)
        )
    return components


@keeps_only_result
def _merge_trees(edges: DataFrame) -> DataFrame:
    links = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
    return resolve_chains(materialize(links)).ends.select(
        "node", col("end").alias("component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher to the lower node id, dropping self-loops and duplicates."""
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return oriented.where(col("a") != col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = splittable_join(df, mapping.toDF(column, "_merged_into"), column, "left")
    return joined.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )
