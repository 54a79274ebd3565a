"""Tests that the Jaccard join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.metering import metered
from tierwise.llm import jaccard, queries
from tierwise.llm.families import family_links
from tierwise.llm.jaccard import TOLERANCE, drop_near_duplicates, jaccard_join
from tierwise.llm.minhash import MinHashScheme, fewest_agreements
from tierwise.llm.overlaps import Sets, overlap_matrix, pairwise_overlap_counts
from tierwise.llm.tiles import INNER
from tierwise.llm.words import Words
from tierwise.sources.scratch import materialize

SET_LISTS = st.lists(st.sets(st.integers(-3, 12)), min_size=1, max_size=8)


def build_shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(rows, threshold=0.8):
    shingle_sets = [build_shingles(text) for _, text in rows]
    bit_index = {}
    bitsets = [
        sum(1 << bit_index.setdefault(shingle, len(bit_index)) for shingle in shingles)
        for shingles in shingle_sets
    ]
    classes = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = (bitsets[a] & bitsets[b]).bit_count()
        if overlap and overlap / (len(left) + len(right) - overlap) >= threshold:
            link_counts.update([a, b])
            if classes[a] is not classes[b]:
                merged = classes[a] | classes[b]
                for member in merged:
                    classes[member] = merged
    class_ids = (
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    )
    return Counter(
        (rows[n][0], class_id, link_counts[n]) for n, class_id in enumerate(class_ids)
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(
    "threshold, block_nodes, crowd_nodes",
    [(0.8, 1024, 256), (0.8, 16, 256), (0.8, 2, 3), (0.5, 64, 64)],
)
def test_join_handles_clusters_chains_duplicates_and_edge_cases(
    spark, threshold, block_nodes, crowd_nodes
):
    rng = random.Random(3)
    template = random_words(rng, 120)
    chain = [random_words(rng, 80)]
    long_text = random_words(rng, 120_000)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    exactly_at_threshold = random_words(rng, 14)
    texts = [
        apply_random_edits(rng, template, rng.randrange(5)) for _ in range(150)
    ] + chain
    texts += [template[:50] + random_words(rng, 30) for _ in range(40)]
    texts += [exactly_at_threshold[:size] for size in (14, 12, 10)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 900),
        ["ONE"],
        ["two", "words"],
        ["words", "two"],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(rng.choice(" \n").join(words) for words in texts),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, " ".join(template)),
        (None, "alone"),
        (5, "shares an id"),
    ]
    rows += [(999, "a repeated row")] * 2
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    joined_df = jaccard_join(
        documents_df, threshold, block_nodes=block_nodes, crowd_nodes=crowd_nodes
    )
    assert Counter(collect_sorted_rows(joined_df)) == brute_force(rows, threshold)


def test_join_finds_all_links_between_templated_documents(spark):
    rng = random.Random(6)
    clique, hub, unlinked, borderline = (
        random_words(rng, size) for size in (60, 34, 34, 12)
    )
    # Four cases: linked directly, linked only via the base template, unlinked, and exactly at the threshold.
    texts = [clique + [f"a{n}"] for n in range(40)] + [
        apply_random_edits(rng, clique, 1) for _ in range(150)
    ]
    texts += [hub] + [hub + [f"b{n}-{m}" for m in range(5)] for n in range(40)]
    texts += [unlinked + [f"c{n}-{m}" for m in range(5)] for n in range(40)]
    texts += [borderline + [f"d{n}"] for n in range(40)]
    # These texts share an otherwise unique shingle with another text, or repeat one internally.
    texts += [
        clique[12:] + ["a7"],
        clique[13:] + ["a9"],
        clique + ["x"] * 9,
        clique + ["y"] * 7,
    ]
    texts += [[f"{' ' * n}Two", "words"] for n in range(12)] + rng.sample(texts, 60)
    rng.shuffle(texts)
    rows = [(n or None, " ".join(words)) for n, words in enumerate(texts)]
    joined_df = jaccard_join(
        create_documents_df(spark, rows), block_nodes=8, crowd_nodes=8
    )
    assert Counter(collect_sorted_rows(joined_df)) == brute_force(rows)


def test_join_handles_large_cluster_with_pairs_above_and_below_threshold(spark):
    rng = random.Random(7)
    template = random_words(rng, 150)
    variant = apply_random_edits(rng, template, 6)
    texts = [
        apply_random_edits(rng, template, rng.randrange(1, 6)) for _ in range(2000)
    ]
    texts += [apply_random_edits(rng, variant, rng.randrange(3)) for _ in range(300)]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 100)]
    rows = [
        (n, " ".join(words)) for n, words in enumerate(rng.sample(texts, len(texts)))
    ]
    assert Counter(
        collect_sorted_rows(jaccard_join(create_documents_df(spark, rows)))
    ) == brute_force(rows)


def test_clusters_sharing_boilerplate_get_separate_pivots(spark, monkeypatch):
    rng, family_sizes = random.Random(8), []
    boilerplate = random_words(rng, 100)
    pages = [boilerplate + random_words(rng, 100) for _ in range(400)]
    copy_counts = [200, 200, 200, *[2] * 200, *[1] * 197]
    texts = [
        apply_random_edits(rng, page, 1)
        for page, count in zip(pages, copy_counts)
        for _ in range(count)
    ]
    rows = [
        (n, " ".join(words)) for n, words in enumerate(rng.sample(texts, len(texts)))
    ]

    def family_links_spy(members_df, *args):
        family_sizes.extend(
            members_df.where(f"kind = {INNER}").groupBy("family").count().collect()
        )
        return family_links(members_df, *args)

    monkeypatch.setattr(jaccard, "family_links", family_links_spy)
    joined_df = jaccard_join(create_documents_df(spark, rows), crowd_nodes=8)
    assert Counter(collect_sorted_rows(joined_df)) == brute_force(rows)
    assert [count for _, count in family_sizes if count > 2] == [200, 200, 200]


@pytest.mark.parametrize("edits", [3, 5])
def test_shuffle_bytes_scale_linearly_with_near_duplicate_count(
    spark, configure, edits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, shuffled_bytes = random.Random(edits), {}
    template = random_words(rng, 300)
    for count in (4000, 16_000):
        rows = [
            (n, " ".join(apply_random_edits(rng, template, edits)))
            for n in range(count)
        ]
        documents_df = materialize(create_documents_df(spark, rows))
        with metered(spark) as metrics:
            classes = collect_sorted_rows(
                jaccard_join(documents_df).groupBy("class_id", "n_links").count()
            )
        shuffled_bytes[count] = metrics.shuffled_bytes
        # Two texts that differ by six edits have a similarity of at least 266 / 326.
        assert edits > 3 or classes == [(0, count - 1, count)]
    print(f"Shuffled bytes by number of texts: {shuffled_bytes}")
    assert shuffled_bytes[16_000] < 5 * shuffled_bytes[4000]


@given(SET_LISTS, SET_LISTS, st.sampled_from([0, 200]))
def test_counts_overlaps_for_rare_and_common_values(left, right, num_empty_sets):
    right = right + [set()] * num_empty_sets
    sets = [
        Sets.of(pa.array(set_list, pa.list_(pa.int64())))
        for set_list in (left, right, left + right)
    ]
    expected = [[len(a & b) for b in right] for a in left]
    assert overlap_matrix(*sets[:2]).tolist() == expected
    rows, columns = np.indices(np.shape(expected)).reshape(2, -1)
    assert pairwise_overlap_counts(sets[2], rows, columns + len(left)).tolist() == sum(
        expected, []
    )


def test_near_duplicate_classes_match_brute_force_on_sample_data(spark):
    expected = brute_force(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    classes_df = queries.near_duplicate_classes(spark, sample_export_path("sf0.01"))
    assert Counter(collect_sorted_rows(classes_df)) == expected


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = " ".join(random_words(random.Random(4), 100))
    rows = [(7, text, "a"), (3, text + " more", "b"), (None, text, "c"), (9, text, "d")]
    rows += [
        (4, "twice", "e"),
        (4, "twice", "e"),
        (4, "same id", "f"),
        (5, "", "g"),
        (6, "", "h"),
    ]
    rows += [(8, None, "i"), (None, "no id", "j"), (None, "No ID", "j")]
    deduplicated_df = drop_near_duplicates(
        create_dataframe(spark, rows, "doc_id long, text string, rank string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "rank"]
    assert (
        "".join(rank for rank, in collect_sorted_rows(deduplicated_df, "rank"))
        == "befghij"
    )


@pytest.mark.parametrize("compared", [24, 96, 288])
def test_agreement_cutoff_is_where_posterior_crosses_tolerance(compared):
    similarity = np.linspace(0, 1, 400_001)[1:-1]

    def posterior_above_threshold(agreements):
        log_density = agreements * np.log(similarity) + (
            compared - agreements
        ) * np.log(1 - similarity)
        return np.exp(log_density)[similarity >= 0.8].sum() / np.exp(log_density).sum()

    cutoff = fewest_agreements(compared, 0.8, TOLERANCE)
    assert (
        posterior_above_threshold(cutoff - 1)
        < TOLERANCE
        <= posterior_above_threshold(cutoff)
    )


@pytest.mark.parametrize("shared_words, survivors", [(84, 500), (44, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    rng = random.Random(5)
    scheme = MinHashScheme.reaching(0.8, TOLERANCE, 5)
    originals = [random_words(rng, 104) for _ in range(500)]
    texts = [
        " ".join(words[:size]) for size in (104, shared_words) for words in originals
    ]
    steps = scheme.in_steps(scheme.signatures(Words(pa.array(texts))).view(np.uint8))
    left, _ = scheme.prune(
        steps, np.arange(500), np.arange(500, 1000), np.zeros(1000, int)
    )
    assert len(left) == survivors
