"""LSH buckets, which group nodes whose MinHash signatures have an identical band."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    mode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tierwise.llm.arrays import flatten_bytes
from tierwise.llm.minhash import MinHashScheme
from tierwise.llm.tasks import with_computed_columns
from tierwise.operators.joins import splittable_join


def bands(nodes: DataFrame, scheme: MinHashScheme, *extra_cols: str) -> DataFrame:
    """Return one row per ``node`` and ``band``, with the band hashed to a ``bucket``."""
    band = explode(sequence(lit(0), lit(scheme.bands - 1)))
    band_values = substring(
        "signature", col("band") * scheme.band_bytes + 1, scheme.band_bytes
    )
    return nodes.withColumn("band", band).select(
        "node", "band", xxhash64("band", band_values).alias("bucket"), *extra_cols
    )


def find_buckets_larger_than(
    nodes: DataFrame, scheme: MinHashScheme, size: int
) -> DataFrame:
    """Return each ``bucket`` over ``size`` nodes with its ``members`` count and ``lowest`` node."""
    return (
        bands(nodes, scheme)
        .groupBy("bucket")
        .agg(count("*").alias("members"), F.min("node").alias("lowest"))
        .where(col("members") > size)
    )


def get_bucket_members(
    buckets: DataFrame, nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return one row per ``node`` in each given bucket, with its ``band`` and bucket columns."""
    return splittable_join(bands(nodes, scheme), buckets, "bucket")


def filter_similar_to_min_node(
    members: DataFrame, nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Keep the members whose full signature is similar to that of their bucket's minimum node."""

    def compare_signatures(*signatures: pa.Array) -> list:
        return [scheme.resemble(*(flatten_bytes(column)[0] for column in signatures))]

    pair_keys = ["node", "lowest"]
    signatures = nodes.select("node", "signature")
    pairs = members.select(*pair_keys).distinct().join(signatures, "node")
    pairs = splittable_join(pairs, signatures.toDF("lowest", "other"), "lowest")
    compared = with_computed_columns(
        pairs, compare_signatures, ["signature", "other"], "alike boolean"
    )
    return members.join(compared.where("alike"), pair_keys, "left_semi")


def assign_families(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``family``, labeled with a low node id, by label propagation.

    The minimum label propagates two bucket hops, enough to group near-duplicates without merging a
    long chain of increasingly different texts. A final round takes the most frequent label, which
    repairs any group split by the hop limit.
    """
    families = members.groupBy("node").agg(F.min("lowest").alias("family"))
    for label_agg in (F.min("family"), mode("family", deterministic=True)):
        bucket_labels = (
            members.join(families, "node")
            .groupBy("bucket")
            .agg(label_agg.alias("family"))
        )
        labeled_members = splittable_join(members, bucket_labels, "bucket")
        families = labeled_members.groupBy("node").agg(label_agg.alias("family"))
    return families


def find_mixed_buckets(
    buckets: DataFrame, family_nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the buckets whose members do not all belong to a single ``family``.

    ``host`` is the bucket's largest family, and ``residents`` is its node count in that bucket.
    """
    largest = F.max(
        struct(col("count").alias("residents"), col("family").alias("host"))
    )
    family_counts = (
        bands(family_nodes, scheme, "family").groupBy("bucket", "family").count()
    )
    top_families = (
        family_counts.groupBy("bucket")
        .agg(largest.alias("largest"))
        .select("bucket", "largest.*")
    )
    joined = buckets.join(top_families, "bucket", "left").fillna(0, ["residents"])
    return joined.where(col("residents") < col("members"))
