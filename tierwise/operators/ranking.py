"""Ranking and gapless row numbering that never send a whole table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tierwise.functions import ColumnOrName
from tierwise.operators.joins import with_group_totals
from tierwise.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33

_SALT_BUCKETS = 4096


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Filtering directly on the row number lets each task prune to its local top ``k`` per group
    before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= k)


def top_with_ties(
    df: DataFrame, by: Sequence[str], score_column: str, id_column: str
) -> DataFrame:
    """Return all rows tied for the highest ``score_column`` in their group.

    Any number of rows may tie, so each group is first ranked within salted buckets. The top rows of
    each bucket are then compared with the maximum score across the group's buckets.
    """
    salted_window = Window.partitionBy(
        *by, pmod(xxhash64(id_column), lit(_SALT_BUCKETS))
    )
    ranked = df.withColumn(
        "_rank", rank().over(salted_window.orderBy(desc(score_column)))
    )
    candidates = materialize(ranked.where(col("_rank") == 1))
    with_max_score = with_group_totals(
        candidates, by, F.max(score_column).alias("_best")
    )
    return with_max_score.where(col(score_column) == col("_best")).select(*df.columns)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str, after: int = 0
) -> DataFrame:
    """Number rows ``after + 1``, ``after + 2``, ... by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their offset within the partition.
    Adding the sizes of the preceding partitions gives the row number; only those sizes, one per
    partition, are collected. The result reads the materialized rows, so it is cheap to reuse.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    partition_starts = ", ".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=after + 1)
    )
    row_offset = col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_number = get(expr(f"array({partition_starts})"), partition_id) + row_offset
    return indexed.withColumn(output_column, row_number).drop("_place")


def with_preceding_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add each amount's exclusive prefix sum per group, ordered by ``order_by``.

    A plain window would put a whole group in one task. Here one window covers only the group's rows
    in a single materialized range partition, and a second sums the totals of the preceding ranges,
    at most one per partition. ``order_by`` must have no ties and ``by`` must not be null.
    """

    def build_prefix_sums(
        partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: zeroifnull(F.sum(name).over(window)) for name in amounts}

    partitioned = df.repartitionByRange(*by, *order_by)
    with_range_id = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), **amounts})
    )
    range_keys = [*by, "_range"]
    offset_columns = {name: f"_carried_{name}" for name in amounts}
    totals = with_range_id.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = totals.withColumns(build_prefix_sums(by, ["_range"])).withColumnsRenamed(
        offset_columns
    )
    sums = {
        name: local_sum + col(offset_columns[name])
        for name, local_sum in build_prefix_sums(range_keys, order_by).items()
    }
    return (
        with_range_id.join(offsets, range_keys)
        .withColumns(sums)
        .select(*df.columns, *amounts)
    )


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if there is none."""
    return df.agg(F.max(column)).first()[0] or 0
