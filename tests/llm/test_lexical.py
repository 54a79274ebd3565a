"""Tests that BM25 ranking with norm-bucket pruning matches brute-force scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tierwise.llm import queries
from tierwise.llm.arrays import lengths_to_offsets
from tierwise.llm.lexical import BLOCK_BYTES, Bm25, rank_documents
from tierwise.llm.norm_buckets import TopKSearch, SparseVectors

VALUES = st.sampled_from([0, 0, 1, 2, 3, 40, 10**9 + 7])
MATRICES = st.lists(
    st.lists(VALUES, min_size=5, max_size=5), min_size=1, max_size=30
).map(np.array)


def create_items_df(spark, rows, id_type="long"):
    return create_dataframe(spark, rows, f"item_id {id_type}, text string")


def terms_of(text):
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").encode().lower()))


def brute_force(documents, items, k, k1=12, b=25):
    doc_terms = [
        (doc_id, terms) for doc_id, text in documents if (terms := terms_of(text))
    ]
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def score(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * len(doc_terms) // total_terms
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms.keys() & terms.keys()
        )

    results = Counter()
    for item_id, query_terms in ((item_id, terms_of(text)) for item_id, text in items):
        scored = sorted(
            (-score(query_terms, terms), doc_id)
            for doc_id, terms in doc_terms
            if doc_id is not None
        )
        results.update(
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(scored[:k], 1)
            if s
        )
    return results


def to_sparse_vectors(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseVectors(
        columns, matrix[rows, columns], lengths_to_offsets((matrix > 0).sum(axis=1))
    )


def assert_finds_top_k(query_vectors, vectors, k, batch_size):
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1))
    batches = np.split(order, range(batch_size, len(order), batch_size))
    search = TopKSearch(to_sparse_vectors(query_vectors), vectors.shape[1], k)
    actual = search.run((ids, to_sparse_vectors(vectors[ids])) for ids in batches)
    assert list(zip(*actual)) == [
        (query_id, vec_id, scores[vec_id])
        for query_id, scores in enumerate(query_vectors @ vectors.T)
        for vec_id in np.argsort(-scores, kind="stable")[:k]
        if scores[vec_id]
    ]
    return search


@settings(deadline=None, max_examples=300)
@given(MATRICES, MATRICES, st.integers(1, 4), st.integers(1, 30))
def test_pruning_preserves_top_k_including_ties(query_vectors, vectors, k, batch_size):
    assert_finds_top_k(query_vectors, vectors, k, batch_size)


def test_prunes_buckets_by_norm_and_candidates_by_coordinate():
    rng = np.random.default_rng(1)

    def random_vectors(count, density):
        return rng.integers(1, 100, (count, 200)) * (rng.random((count, 200)) < density)

    query_vectors = random_vectors(20, 0.1)
    vectors = random_vectors(5000, 0.2) * 2 ** rng.integers(0, 12, (5000, 1))
    search = assert_finds_top_k(query_vectors, vectors, 3, 500)
    assert search.pairs_filtered < 20 * 5000 / 4
    assert search.pairs_scored < search.pairs_filtered / 4


@pytest.mark.parametrize(
    "k, scoring, block_bytes",
    [(3, (12, 25), BLOCK_BYTES), (999, (20, 100), 500), (8, (0, 0), BLOCK_BYTES)],
)
def test_ranking_handles_ties_multiple_blocks_and_edge_cases(
    spark, k, scoring, block_bytes
):
    rng = random.Random(k)

    def random_text(size):
        return " ".join(random_words(rng, size, 12) + random_words(rng, size, 400))

    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randrange(60)) for _ in range(200)),
        random_text(150_000),
    ]
    rows = list(enumerate(texts + [texts[20].upper()] * 90, -30))
    rng.shuffle(rows)
    rows += [(None, texts[20]), rows[0], (rows[1][0], texts[21])]
    items = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *map(random_text, range(1, 12)), texts[20], "unheard of"]
        )
    )
    items += [
        (None, texts[21]),
        items[12],
        (12, "w1 w1 w1 W1"),
        (99, random_text(3000)),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    items_df = with_clashing_columns(create_items_df(spark, items))
    ranked_df = rank_documents(documents_df, items_df, k, Bm25(*scoring), block_bytes)
    assert Counter(collect_sorted_rows(ranked_df)) == brute_force(
        rows, items, k, *scoring
    )


def test_score_matches_hand_computed_value(spark):
    documents_df = create_documents_df(
        spark, [(1, "Cat, cat & dog"), (2, "dog"), (3, "?!")]
    )
    ranked_df = rank_documents(
        documents_df, create_items_df(spark, [("pets", "cat cat")], "string"), 5
    )
    # The IDF is 1000 ln 2. With three terms and a mean length of two, the length normalization is 75 + 37.
    assert collect_sorted_rows(ranked_df) == [
        ("pets", 1, 1, 2 * 693 * (2 * 10**9 // (2000 + 12 * 112)))
    ]


def test_returns_no_rows_for_zero_idf_term_or_empty_items(spark):
    documents_df = create_documents_df(spark, [(n, "the") for n in range(600)])
    assert (
        rank_documents(documents_df, create_items_df(spark, [(1, "the")]), 5).collect()
        == []
    )
    assert rank_documents(documents_df, create_items_df(spark, []), 5).collect() == []


def test_impacts_do_not_overflow_for_large_corpus():
    term_counts = SparseVectors(np.array([0]), np.array([3]), np.array([0, 1]))
    impacts = Bm25().impacts(term_counts, np.array([10**8]), 10**11, 10**14)
    assert impacts.values.tolist() == [3 * 10**9 // (3000 + 12 * (75 + 25 * 10**5))]


def test_ranked_documents_match_brute_force_on_sample_data(spark):
    documents = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    expected = brute_force(
        documents, read_sample_rows("sf0.01", "benchmark", "item_id", "text"), 20
    )
    assert (
        Counter(
            collect_sorted_rows(
                queries.ranked_documents(spark, sample_export_path("sf0.01"))
            )
        )
        == expected
    )
