"""Skew-tolerant joins for data with hot keys.

Adaptive query execution (AQE) detects skew by compressed size, so it misses skew caused by
duplicate rows. Deduplicate before joining, unless a count has shown that no row occurs more than
``DUPLICATE_SKEW_THRESHOLD`` times, or use :func:`padded_skew_join`.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType

DUPLICATE_SKEW_THRESHOLD = 10_000

# Maximum size of the bitmap key filter in 64-bit words. Below this cap it uses 16 bits per key.
MAX_FILTER_WORDS = 1 << 22


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which AQE can always split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Splitting is silently skipped when
    ``right`` was just aggregated or joined on the same key, or when the result is grouped by it
    next. This join uses its own partitioning to avoid both cases. A small side is still broadcast.
    """
    return _join_on_equivalent_key(left, right, _to_column_names(on), how, variant=1)


def padded_skew_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Perform a splittable join on one id column for raw rows that may be heavily duplicated.

    Each row is padded with a byte of noise so that duplicates do not compress away in the shuffle
    and AQE can detect the skew. An always-true predicate stops the optimizer pruning the padding.
    """
    noise = pmod(F.hash(monotonically_increasing_id()), lit(256))
    noise_predicate = greatest("_noise", F.hash(f"_other_{on}")) >= col("_noise")
    padded = left.withColumn("_noise", noise)
    return _join_on_equivalent_key(padded, right, [on], how, 1, noise_predicate).drop(
        "_noise"
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put a group in one task.

    Rows with a null key get null aggregates.
    """
    return splittable_join(df, df.groupBy(*by).agg(*aggregates), by, "left")


def with_duplicate_counts(
    df: DataFrame, columns: Sequence[str], id_column: str, how: str = "inner"
) -> DataFrame:
    """Return duplicates on ``columns`` with their count (``holders``) and min id (``first_holder``).

    Rows with a null in ``columns`` are never duplicates. A left join also keeps non-duplicate rows,
    with nulls in the added columns.
    """
    duplicate_counts = (
        df.groupBy(*columns)
        .agg(count("*").alias("holders"), F.min(id_column).alias("first_holder"))
        .where(col("holders") > 1)
    )
    return splittable_join(df, duplicate_counts, columns, how)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys present in a batch, which is usually much smaller.

    If the batch is materialized and small, its keys are broadcast and the table is not shuffled.
    An outer or anti join from the batch would shuffle the whole table regardless of size.
    """
    keys = _to_column_names(on)
    # Use a separate variant because the result usually feeds a splittable join on the same key.
    return _join_on_equivalent_key(
        table, batch.select(*keys).distinct(), keys, "left_semi", variant=2
    )


def split_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows whose key may be in a materialized batch and rows whose key is not.

    This lets wide rows in the second part skip the shuffle of a join with the batch. Key hashes are
    broadcast as a bitmap of bounded size, whose false positive rate rises as it fills.
    """
    num_words = min(batch.count() // 4 + 1, MAX_FILTER_WORDS)
    bit_index = pmod(xxhash64(*on), lit(64 * num_words))
    word_index = shiftright(bit_index, 6)
    bit_offset = bit_index.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmap = broadcast(
        batch.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_get("_bits", bit_offset) == 1)
    return table.join(bitmap, is_set, "left_semi"), table.join(
        bitmap, is_set, "left_anti"
    )


def filter_new_rows(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized batch whose key is not yet in a large table."""
    return splittable_join(
        batch, filter_by_batch_keys(table.select(key), batch, key), key, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Every union analyses both inputs, so a balanced tree is much cheaper than a linear chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def _join_on_equivalent_key(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    variant: int,
    *extra_conditions: Column,
) -> DataFrame:
    """Join on a condition that is equivalent to key equality but has a different partitioning.

    A single long key is XORed with ``variant``, which preserves the broadcast join fast path for
    one numeric key. Any other key gets an additional hash comparison.
    """
    right_keys = [f"_other_{key}" for key in keys]
    if len(keys) == 1 and left.schema[keys[0]].dataType == LongType():
        condition = [
            col(*keys).bitwiseXOR(variant) == col(*right_keys).bitwiseXOR(variant)
        ]
    else:
        condition = [
            col(key) == col(right_key) for key, right_key in zip(keys, right_keys)
        ]
        condition.append(
            F.hash(lit(variant), *keys) == F.hash(lit(variant), *right_keys)
        )
    renamed = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed, [*condition, *extra_conditions], how).drop(*right_keys)


def _to_column_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
