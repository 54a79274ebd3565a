"""Deduplication that avoids shuffling the many rows that are already unique."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tierwise.operators.joins import split_by_keys
from tierwise.sources.scratch import materialize


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a stored table. Optimized for wide rows with few duplicates.

    A row whose hash occurs once must be unique, so only the remaining rows are compared in full.
    """
    hashed = df.withColumn("_hash", xxhash64(*df.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where(col("count") > 1)
    )
    candidates, unique_rows = (
        part.drop("_hash")
        for part in split_by_keys(hashed, duplicate_hashes, ["_hash"])
    )
    return candidates.distinct().union(unique_rows)
