"""Tests that the suffix automaton finds exactly the same windows as a brute-force search."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast, SparkContext

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    sha256,
    with_clashing_columns,
)
from tierwise.llm import queries
from tierwise.llm.automaton import SuffixAutomaton
from tierwise.llm.decontamination import AUTOMATON_BYTES, decontaminate

WORD_LISTS = st.lists(st.integers(0, 2), max_size=14)


def create_benchmark_df(spark, items):
    return create_dataframe(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.tuples(WORD_LISTS, st.integers(1, 5)), max_size=5), WORD_LISTS)
def test_automaton_finds_all_matching_windows(items, words):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [size for _, size in items]
    )
    matches = {
        (start, stop, index)
        for start, stop, item_indices in automaton.windows_in(words)
        for index in item_indices
    }
    assert matches == {
        (start, start + size, index)
        for index, (item, size) in enumerate(items)
        for start, window in enumerate(sliding_windows(words, size))
        if window in sliding_windows(item, size)
    }


@pytest.mark.parametrize(
    "coverage, automaton_bytes", [(1, AUTOMATON_BYTES), (1, 400), (0.5, 9999)]
)
def test_injected_passages_and_edge_cases_match_brute_force(
    spark, coverage, automaton_bytes
):
    rng = random.Random(2)
    passages = [
        random_words(rng, size, 40) for size in (1, 3, 9, 10, 11, 30, 30, 60, 60)
    ]
    items = [(index + 5, " ".join(words)) for index, words in enumerate(passages)]
    items += [
        items[4],
        (100, items[5][1]),
        (None, "Naïve ÅNGSTRÖM"),
        (None, "ONE"),
        (1, None),
    ]
    items += [(2, "..."), (3, "it s we")]
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 250_000) + passages[6])]
    for _ in range(60):
        sampled = rng.sample(passages, 2)
        first, second = (
            words[rng.randrange(3) :][: rng.randrange(40)] for words in sampled
        )
        texts.append(
            ", ".join(first + random_words(rng, rng.randrange(3), 45) + second).upper()
        )
    rows = [*enumerate(texts), (None, texts[-1]), (len(texts) - 1, texts[-1])]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    benchmark_df = with_clashing_columns(create_benchmark_df(spark, items))
    results = decontaminate(
        documents_df, benchmark_df, 10, coverage, automaton_bytes
    ).collect()

    item_ids_by_window = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for window in sliding_windows(
            words, max(1, min(10, math.ceil(coverage * len(words))))
        ):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    assert len(results) == len(rows)
    for row in results:
        words, hit_positions, item_ids = split_words(row.text), set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(sliding_windows(words, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_window[window] - {None}
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted(map(str, item_ids))
        assert {pos for span in row.hit_spans for pos in range(*span)} == hit_positions
        assert split_words(row.kept_text) == [
            w for pos, w in enumerate(words) if pos not in hit_positions
        ]
        assert hit_positions or row.kept_text == row.text


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark):
    item_ids_by_window, expected = {}, []
    for item_id, text in read_sample_rows("sf0.01", "benchmark", "item_id", "text"):
        for window in sliding_windows(
            split_words(text), max(1, min(10, len(split_words(text))))
        ):
            item_ids_by_window.setdefault(window, set()).add(str(item_id))
    sizes = set(map(len, item_ids_by_window))
    for doc_id, text in sorted(
        read_sample_rows("sf0.01", "documents", "doc_id", "text")
    ):
        words = split_words(text)
        candidates = (
            pair for size in sizes for pair in enumerate(sliding_windows(words, size))
        )
        matches = [
            (start, window)
            for start, window in candidates
            if window in item_ids_by_window
        ]
        hit_positions = {
            pos
            for start, window in matches
            for pos in range(start, start + len(window))
        }
        item_ids = sorted(
            {item_id for _, window in matches for item_id in item_ids_by_window[window]}
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                bool(hit_positions),
            )
        )
    assert (
        collect_sorted_rows(
            queries.benchmark_overlap(spark, sample_export_path("sf0.01"))
        )
        == expected
    )


def test_removes_only_matching_passage(spark):
    documents_df = create_documents_df(
        spark, [(1, "Intro.\nWhat is  two PLUS two? Outro!")]
    )
    result_df = decontaminate(
        documents_df, create_benchmark_df(spark, [(7, "what is two plus two")])
    )
    assert collect_sorted_rows(result_df, "kept_text", "item_ids") == [
        ("Intro.\nOutro!", ["7"])
    ]


def test_only_one_automaton_is_broadcast_at_a_time(spark, monkeypatch):
    events = []
    real_broadcast = SparkContext.broadcast
    real_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or real_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: events.append("freed") or real_destroy(*args),
    )
    benchmark_df = create_benchmark_df(spark, [(1, "a b"), (2, "x y"), (3, "e f")])
    result_df = decontaminate(
        create_documents_df(spark, [(1, "a b c d e f")]),
        benchmark_df,
        automaton_bytes=1,
    )
    assert events == ["sent", "freed", "sent", "freed", "sent"]
    assert collect_sorted_rows(result_df, "kept_text", "item_ids") == [
        ("c d ", ["1", "3"])
    ]


def test_empty_benchmark_leaves_documents_unchanged(spark):
    result_df = decontaminate(
        create_documents_df(spark, [(1, "a b"), (2, None)]),
        create_benchmark_df(spark, []),
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit", "kept_text") == [
        (1, 0, "a b"),
        (2, 0, None),
    ]
