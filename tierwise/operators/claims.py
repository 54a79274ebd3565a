"""First-write-wins resolution of unique key conflicts within a batch of requests.

Only the first valid request for a key can claim it, so conflicts are detected from the minimum
``request_id`` per key, without replaying requests in order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit

from tierwise.operators.joins import splittable_join
from tierwise.sources.scratch import materialize


def mark_taken(requests: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Add ``taken``: whether the key already exists or was claimed by an earlier valid request.

    The columns of ``existing_keys`` define the key, and its rows are the keys in use before the
    batch. ``requests`` also needs ``request_id`` and ``fault`` (null if otherwise valid).
    """
    requests = materialize(requests)
    key_columns = existing_keys.columns
    valid_claims = requests.where(col("fault").isNull()).select(
        *key_columns, "request_id"
    )
    first_claims = (
        valid_claims.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            bool_or(isnull("request_id")).alias("_held"),
            F.min("request_id").alias("_first"),
        )
    )
    is_taken = coalesce(col("_held") | (col("_first") < col("request_id")), lit(False))
    return splittable_join(requests, first_claims, key_columns, "left").select(
        *requests.columns, is_taken.alias("taken")
    )
