"""Tests for repeated passage removal against a brute-force sliding window count."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    sha256,
    with_clashing_columns,
)
from tierwise.llm import queries
from tierwise.llm.substrings import remove_repeated_passages


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def assert_matches_brute_force(rows, results, size):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), size)
    )
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        words = split_words(row.text)
        starts = (
            i
            for i, window in enumerate(sliding_windows(words, size))
            if counts[window] > 1
        )
        removed = {
            position for start in starts for position in range(start, start + size)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.kept_text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert removed or row.kept_text == row.text


@pytest.mark.parametrize(
    "size, bucket_runs", [(1, 2048), (9, 2048), (9, 3), (14, 30), (35, 1)]
)
def test_small_vocabulary_matches_brute_force_across_bucket_sizes(
    spark, size, bucket_runs
):
    rng = random.Random(size)
    vocab_size = {1: 3000, 9: 3, 14: 2, 35: 2}[size]
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(120), vocab_size)))
        for n in range(60)
    ]
    rows.append((60, rows[0][1] + " " + rows[1][1]))
    results = remove_repeated_passages(
        create_documents_df(spark, rows), size, bucket_runs
    ).collect()
    assert (
        0 < sum(row.n_removed for row in results) < sum(row.n_words for row in results)
    )
    assert_matches_brute_force(rows, results, size)


def test_handles_boilerplate_periodic_long_and_edge_case_texts(spark):
    rng = random.Random(1)
    boilerplate = random_words(rng, 60)
    short_passage = random_words(rng, 34)
    repeated_passage = random_words(rng, 35)
    texts = [
        random_words(rng, 20) + boilerplate + random_words(rng, n % 40)
        for n in range(200)
    ]
    texts += [
        random_words(rng, 9) + short_passage + random_words(rng, 9) for _ in range(2)
    ]
    texts += [
        repeated_passage + random_words(rng, 200_000) + repeated_passage,
        ["la"] * 36,
        ["do"] * 35,
        ["a", "b", "c"] * 900,
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(rng.choice(" \n\t").join(text) for text in texts)]
        )
    )
    duplicate_row = (-1, " ".join(random_words(rng, 40)))
    duplicate_id_row = (20, " ".join(random_words(rng, 90)))
    rows += [
        duplicate_row,
        duplicate_row,
        duplicate_id_row,
        (None, rows[30][1]),
        (None, "alone"),
    ]
    documents = with_clashing_columns(create_documents_df(spark, rows))
    results = remove_repeated_passages(documents, bucket_runs=50).collect()
    assert_matches_brute_force(rows, results, 35)
    assert {row.row_id for row in results} == {"own row_id"}


def test_query_matches_brute_force_on_sample_documents(spark):
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    expected = []
    counts = Counter(
        window for _, text in rows for window in sliding_windows(split_words(text), 35)
    )
    for doc_id, words in sorted((doc_id, split_words(text)) for doc_id, text in rows):
        starts = (
            i
            for i, window in enumerate(sliding_windows(words, 35))
            if counts[window] > 1
        )
        removed = {
            position for start in starts for position in range(start, start + 35)
        }
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        expected.append((doc_id, len(words), len(removed), sha256(kept_text)))
    assert (
        collect_sorted_rows(
            queries.repeated_passages(spark, sample_export_path("sf0.01"))
        )
        == expected
    )


def test_preserves_whitespace_in_kept_text(spark):
    rows = [(1, "First  line\nsame old words\n\nLast\tline "), (2, "same old words")]
    results = remove_repeated_passages(create_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(results, "doc_id", "kept_text") == [
        (1, "First  line\nLast\tline "),
        (2, ""),
    ]


def test_shuffles_texts_only_once(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxPlanStringLength": "1m",
        }
    )
    rows = [
        (n, " ".join(random_words(random.Random(min(n // 2, 1)), 50))) for n in range(9)
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    result = remove_repeated_passages(documents, bucket_runs=3)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
