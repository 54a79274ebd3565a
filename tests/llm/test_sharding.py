"""Tests that consistent hashing balances shards and keeps assignments stable as the shard set changes."""

from collections import Counter
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pytest
import xxhash

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_clashing_columns,
)
from tierwise.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def assign_slots_round_robin(shards, size):
    """Build a reference Maglev table: assign each shard, round-robin, the next free slot in its permutation."""
    permutations, shard_by_slot = {}, {}
    for shard in shards:
        offset, step = (xxhash.xxh64_intdigest(b"%d" % shard, seed) for seed in (0, 1))
        permutations[shard] = [
            (offset + n * (step % (size - 1) + 1)) % size for n in range(size)
        ]
        assert sorted(permutations[shard]) == list(range(size))
    slot_iterators = {shard: iter(slots) for shard, slots in permutations.items()}
    for shard in islice(cycle(shards), size):
        shard_by_slot[
            next(slot for slot in slot_iterators[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


@pytest.mark.parametrize("shards, size", [([0], 2), (range(7), 7), ([3, 40, 41], 101)])
def test_lookup_table_matches_round_robin_reference(shards, size):
    assert build_lookup_table(
        dict.fromkeys(shards, 1), size
    ).tolist() == assign_slots_round_robin(shards, size)


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (3, 101), (256, TABLE_SIZE)])
def test_slot_counts_differ_by_at_most_one(shards, size):
    slot_counts = np.bincount(build_lookup_table(shards, size))
    assert (len(slot_counts), slot_counts.sum()) == (shards, size)
    assert slot_counts.max() - slot_counts.min() <= 1


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_lookup_table({4: 1, 9: 3}, 10_007).tolist())
    assert slot_counts[9] / slot_counts[4] == pytest.approx(3, abs=0.01)


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1 for shard in range(50) if shard != 17})
    assert 17 not in after
    assert np.mean((before != after) & (before != 17)) < 0.01


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (3, 100), (11, 7), ({1: 0}, 7), (2, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_rows_to_shards_by_hash_slot(spark):
    lookup_table = assign_slots_round_robin(range(16), TABLE_SIZE)
    assignments = collect_sorted_rows(
        assign_shards(spark.range(-50, 4000).toDF("doc_id"), 16)
    )
    for doc_id, shard in assignments:
        digest = xxhash.xxh64_digest(b"%d" % doc_id, seed=42)
        assert shard == lookup_table[int.from_bytes(digest, signed=True) % TABLE_SIZE]
    assert (
        max(Counter(shard for _, shard in assignments).values())
        < 1.25 * len(assignments) / 16
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        (None, "a"),
        (None, "b"),
        (3, "one"),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    written_df = write_shards(documents_df, str(tmp_path / "shards"), 4)
    assert Counter(collect_sorted_rows(written_df, "doc_id", "text")) == Counter(rows)
    assert set(collect_sorted_rows(written_df, "slot", "row")) == {
        ("own slot", "own row")
    }
    assignments = set(collect_sorted_rows(written_df, "doc_id", "shard"))
    assert len(assignments) == len(dict(rows))
    partition_dirs = {Path(file).parent.name for file in written_df.inputFiles()}
    assert partition_dirs == {f"shard={shard}" for _, shard in assignments}
