"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

The lookup table has a prime number of slots. Each shard has its own permutation of the slots,
derived only from its id, and shards take turns claiming the first free slot in their permutation.
Slots are distributed evenly, or in proportion to weight, and adding or removing a shard moves few
rows between the others.
"""

import heapq
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tierwise.llm.documents import unpack_rows

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22

Shards = int | Mapping[int, float]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> np.ndarray:
    """Build the slot-to-shard table from a shard count or a mapping of shard id to weight.

    ``size`` must be prime and should be 100 times the number of shards. Assignments are only
    consistent between tables of the same size.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )
    if not len(weights) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"The size must be a prime from {len(weights)} to {MAX_TABLE_SIZE}"
        )
    next_slot = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, 0) % size for shard in weights
    }
    steps = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, 1) % (size - 1) + 1
        for shard in weights
    }
    table = [None] * size
    turn_heap = [(0.0, shard, 1) for shard in sorted(weights)]
    for _ in range(size):
        _, shard, turn = turn_heap[0]
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + steps[shard]) % size
        table[next_slot[shard]] = shard
        heapq.heapreplace(turn_heap, (turn / weights[shard], shard, turn + 1))
    return np.array(table, np.int32)


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add a ``shard`` column by hashing ``key`` and joining to the broadcast lookup table.

    The shard depends only on the value of ``key``, so duplicate rows share a shard, as do all rows
    with a null key. Empty input produces an empty result. An existing ``shard`` column is replaced
    and other columns pass through. Text is never inspected, so its length does not matter.
    """
    lookup_data = {
        "slot": np.arange(table_size),
        "shard": build_lookup_table(shards, table_size),
    }
    lookup = df.sparkSession.createDataFrame(pa.table(lookup_data))
    slot = pmod(xxhash64(df[key].cast("string")), lit(table_size))
    with_slot = df.select(slot.alias("slot"), struct("*").alias("row"))
    return unpack_rows(
        with_slot.join(broadcast(lookup), "slot", "left"), shard=col("shard")
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to a new directory as Parquet partitioned by ``shard``, and read it back.

    Rows are assigned by :func:`assign_shards` and sorted by key. Range partitioning splits large
    shards across tasks and limits the file count to the number of shards plus the number of tasks.
    """
    sharded = assign_shards(df, shards, key, table_size)
    packed = sharded.select(
        struct("*").alias("row"), spark_partition_id().alias("origin")
    )
    range_keys = [col("row.shard"), col("row")[key]]
    repartitioned = unpack_rows(packed.repartitionByRange(*range_keys, "origin"))
    repartitioned.sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
