"""Tests that hard negative mining with the multi-index matches brute-force search."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import read_sample_rows, with_clashing_columns
from tierwise.llm import queries
from tierwise.llm.multi_index import (
    Codebooks,
    WindowTopK,
    MultiIndex,
    Shard,
    ScoreWindows,
    multi_sequence,
)
from tierwise.llm.negatives import mine_hard_negatives
from tierwise.llm.tasks import rebatch
from tierwise.llm.vectors import Vectors

DESCENDING = st.lists(st.integers(-9, 9), min_size=1, max_size=6).map(
    lambda x: sorted(x)[::-1]
)


def create_vectors_df(spark, rows, label_type="long"):
    schema = f"vec_id long, label {label_type}, vector array<long>"
    return create_dataframe(spark, rows, schema).repartition(4)


def brute_force(anchors, rows, num_positives=5, num_negatives=10, window=(30, 90)):
    triples = []
    for anchor_id, anchor_label, anchor in (
        row for row in anchors if row[1] is not None
    ):
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id and label is not None
        )
        negatives = [
            (-score, vec_id) for score, vec_id, same_label in scored if not same_label
        ]
        for positive_score, positive_id in [
            (-score, n) for score, n, same_label in scored if same_label
        ][:num_positives]:
            in_window = [
                row
                for row in negatives
                if window[0] * positive_score
                <= 100 * row[0]
                <= window[1] * positive_score
            ]
            ranked = enumerate(in_window[:num_negatives], 1)
            triples += [
                (anchor_id, positive_id, rank, n, positive_score, score)
                for rank, (score, n) in ranked
            ]
    return sorted(triples)


def expected_triples(embeddings):
    rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in embeddings
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return brute_force([row for row in rows if row[0] % 100 == 0], rows)


@given(DESCENDING, DESCENDING)
def test_multi_sequence_yields_each_cell_once_by_descending_sum(first, second):
    cells = list(multi_sequence(first, second))
    index_pairs = product(range(len(first)), range(len(second)))
    assert sorted(cells) == sorted((first[i] + second[j], i, j) for i, j in index_pairs)
    assert cells == sorted(cells, key=lambda cell: -cell[0])


@pytest.mark.parametrize("shard_rows", [20_000, 3000])
def test_search_is_exact_and_prunes_most_clustered_vectors(shard_rows):
    rng, count = np.random.default_rng(2), 20_000
    subvectors = (
        rng.integers(-99, 99, (16, 12))[rng.integers(0, 16, count)] for _ in range(2)
    )
    matrix = np.hstack(list(subvectors)) + rng.integers(-4, 5, (count, 24))
    vectors = Vectors(np.arange(count), matrix)
    labels = rng.integers(0, 4, count)
    codebooks = Codebooks.fit(vectors[:2000], 16)
    batch = pa.record_batch(
        {"vec_id": vectors.ids, "label": labels, "vector": matrix.tolist()}
    )
    scores = matrix[:50] @ matrix.T
    upper_bounds = scores.diagonal()[:, None] * [95, 80] // 100
    top_k = WindowTopK(
        ScoreWindows(
            vectors[:50],
            pa.array(labels[:50]),
            False,
            upper_bounds // 3,
            upper_bounds,
            10,
        )
    )
    for shard in rebatch([codebooks.assign(batch)], shard_rows):
        Shard(shard, codebooks, top_k).search()

    expected = []
    for (query, window), upper in np.ndenumerate(upper_bounds):
        order = np.argsort(-scores[query], kind="stable")
        eligible = (
            (labels != labels[query])
            & (upper // 3 <= scores[query])
            & (scores[query] <= upper)
        )
        expected += [
            (query, window, n, scores[query, n]) for n in order[eligible[order]][:10]
        ]
    assert list(zip(*top_k.columns())) == expected
    assert top_k.rows_scored < scores.size / 10


@pytest.mark.parametrize(
    "magnitude, counts, window, centroids, block_anchors",
    [
        (0, (2, 3), (30, 90), 16, 99),
        (2, (5, 10), (30, 90), 4, 6),
        (60, (200, 200), (0, 100), 1, 99),
        (8 * 10**8, (3, 4), (50, 75), 16, 99),
    ],
)
def test_mining_handles_ties_window_bounds_multiple_blocks_and_large_scores(
    spark, magnitude, counts, window, centroids, block_anchors
):
    rng = random.Random(magnitude)
    labels = ["cat", "dog", "eel", None]

    def random_vector():
        return [rng.randint(-magnitude, magnitude) for _ in range(7)]

    rows = [(n, rng.choice(labels), random_vector()) for n in range(-9, 140)]
    rows += [(n, rng.choice(labels), rows[0][2]) for n in range(140, 210)]
    rows += [
        (300, "cat", []),
        (301, "dog", random_vector()[:2]),
        (302, "eel", random_vector() * 2),
    ]
    rows += [(303, "alone", random_vector()), rows[0], rows[1]]
    anchors = [*rows[::30], *rows[-6:]]
    triples_df = mine_hard_negatives(
        *(create_vectors_df(spark, table, "string") for table in (anchors, rows)),
        *counts,
        window,
        centroids,
        sample_rows=40,
        block_anchors=block_anchors,
    )
    assert (
        collect_sorted_rows(triples_df)
        == brute_force(anchors, rows, *counts, window)
        != []
    )


def test_indexes_all_rows_regardless_of_sample_size(spark):
    rows = [(n, 0, [n % 13, n % 7, -n]) for n in range(500)]
    index = MultiIndex.build(
        create_vectors_df(spark, rows), centroids=4, sample_rows=10
    )
    assert collect_sorted_rows(index.rows, "vec_id", "label", "vector") == rows


def test_anchors_without_positives_or_negatives_produce_no_rows(spark):
    rows = [(1, 0, [4]), (2, 0, [-3]), (3, 1, [-2]), (4, 2, [2])]
    assert (
        mine_hard_negatives(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        mine_hard_negatives(
            create_vectors_df(spark, rows), create_vectors_df(spark, [])
        ).collect()
        == []
    )


def test_excludes_invalid_embeddings(spark):
    rows = [
        (0, 1, [1.0, 0.5]),
        (1, 1, [1.0, 0.0]),
        (2, 2, [0.5, 0.25]),
        (3, None, [0.5, 0.0]),
    ]
    rows += [
        (4, 2, None),
        (5, 2, [0.5, None]),
        (100, 1, [1.0, math.nan]),
        (None, 2, [0.5, 0.0]),
    ]
    embeddings_df = create_dataframe(
        spark, rows, "vec_id long, label int, embedding array<float>"
    )
    triples_df = queries.build_training_triples(with_clashing_columns(embeddings_df))
    assert (
        collect_sorted_rows(triples_df)
        == expected_triples(rows)
        == [(0, 1, 1, 2, 65_536, 40_960)]
    )


def test_hard_negatives_match_brute_force_on_sample_data(spark):
    expected = expected_triples(
        read_sample_rows("sf0.1", "embeddings", "vec_id", "label", "embedding")
    )
    assert (
        collect_sorted_rows(queries.hard_negatives(spark, sample_export_path("sf0.1")))
        == expected
        != []
    )
