"""Tests line deduplication against an in-memory reference implementation. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    sha256,
    with_clashing_columns,
)
from tests.metering import metered
from tierwise.llm import bitmaps, queries
from tierwise.llm.arrays import lengths_to_offsets
from tierwise.llm.lines import (
    apply_keep_bitmaps,
    drop_repeated_lines,
    compute_keep_bitmaps,
)
from tierwise.sources.scratch import materialize

RUNS = st.lists(
    st.tuples(st.booleans(), st.sampled_from([1, 2, 127, 128, 16_384])), max_size=5
)


def split_lines(text):
    return (text or "").split("\n")


def brute_force(rows, min_key_length=10):
    """Return the per-line keep flags for each row."""

    def get_line_keys(text):
        return [line.encode().strip().lower().decode() for line in split_lines(text)]

    first_doc_by_key = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for key in get_line_keys(text):
            first_doc_by_key.setdefault(key, doc_id)
    return [
        [
            len(key) < min_key_length or first_doc_by_key[key] == doc_id
            for key in get_line_keys(text)
        ]
        for doc_id, text in rows
    ]


def expected_rows(rows, min_key_length=10):
    for (doc_id, text), flags in zip(rows, brute_force(rows, min_key_length)):
        kept_text = "\n".join(
            line for line, keep in zip(split_lines(text), flags) if keep
        )
        yield doc_id, len(flags), flags.count(False), text if all(flags) else kept_text


def collect_cleaned_rows(documents_df, *args):
    cleaned_df = drop_repeated_lines(documents_df, *args)
    return Counter(
        collect_sorted_rows(cleaned_df, "doc_id", "n_lines", "n_dropped", "kept_text")
    )


@settings(deadline=None)
@given(st.lists(RUNS, max_size=4))
def test_bitmap_compression_round_trip(runs_per_doc):
    flags_per_doc = [
        [flag for flag, length in runs for _ in range(length)] for runs in runs_per_doc
    ]
    flags = np.array(sum(flags_per_doc, []), bool)
    offsets = lengths_to_offsets(np.array(list(map(len, flags_per_doc)), int))
    compressed = bitmaps.compress(flags, offsets)
    assert [part.tolist() for part in bitmaps.decompress(compressed)] == [
        list(flags),
        list(offsets),
    ]
    assert all(len(bitmap) <= 17 for bitmap in compressed.to_pylist())


def test_keys_are_ascii_lowercased_trimmed_and_measured_in_characters(spark):
    first_text = "Accept cookies\nnine char\nññññññññña\nñññññññña\nÑandú común\nAccept cookies\n"
    kept_text = "nine char\nñññññññña\nñandú común\n\xa0accept cookies\n"
    rows = [
        (7, f" \tACCEPT COOKIES\r\nññññññññña\n{kept_text}"),
        (-3, first_text),
        (8, "accept cookies"),
    ]
    assert set(collect_cleaned_rows(create_documents_df(spark, rows))) == {
        (-3, 7, 0, first_text),
        (7, 7, 2, kept_text),
        (8, 1, 1, ""),
    }


@pytest.mark.parametrize(
    "partitions, batch_rows, shortest_key", [(1, 7, 10), (61, 3, 1)]
)
def test_deduplicates_lines_across_batches_and_partitions(
    spark, configure, partitions, batch_rows, shortest_key
):
    rng = random.Random(partitions)
    line_pool = (
        [f"line number {n}" for n in range(40)]
        + ["a very common line"] * 60
        + EDGE_CASE_TEXTS[1:]
    )
    ids = [None, *range(-20, 100)]
    rows = [
        (rng.choice(ids), "\n".join(rng.choices(line_pool, k=rng.randrange(9))))
        for _ in range(120)
    ]
    documents_df = materialize(create_documents_df(spark, rows).repartition(8))
    configure(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    assert collect_cleaned_rows(documents_df, shortest_key) == Counter(
        expected_rows(rows, shortest_key)
    )


def test_handles_long_duplicate_and_edge_case_rows(spark):
    long_text = "\n".join(f"numbered line {n % 70_000}" for n in range(100_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (49, long_text[:300_000]),
        (51, "x" * 3_000_000),
    ]
    rows += [
        (52, f"{'X' * 3_000_000}\n"),
        (None, "only without an id"),
        (None, long_text[-90:]),
    ]
    rows += [
        (None, "Only without an id\n"),
        *[(60, f"a repeated row\n{long_text[:15]}")] * 2,
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    assert collect_cleaned_rows(documents_df) == Counter(expected_rows(rows))


def test_computes_keep_bitmap_for_every_document(spark):
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    bitmap_table = (
        compute_keep_bitmaps(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .toArrow()
    )
    flags, offsets = bitmaps.decompress(bitmap_table["keep"].combine_chunks())
    assert [flags[a:b].tolist() for a, b in pairwise(offsets)] == brute_force(
        sorted(rows)
    )
    assert sum(map(len, bitmap_table["keep"].to_pylist())) < 4 * len(rows)


def test_shuffles_only_documents_with_dropped_lines(spark, configure):
    rows = [
        (n, f"a line of its own, {n}" + "\na shared line" * (n < 20))
        for n in range(2000)
    ]
    documents_df = materialize(with_clashing_columns(create_documents_df(spark, rows)))
    bitmaps_df = compute_keep_bitmaps(documents_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with metered(spark) as metrics:
        cleaned_rows = collect_sorted_rows(
            apply_keep_bitmaps(documents_df, bitmaps_df), "n_dropped", "keep"
        )
    assert Counter(cleaned_rows) == {(0, "own keep"): 1981, (1, "own keep"): 19}
    assert metrics.shuffled < len(rows) / 5


def test_repeated_lines_match_brute_force_on_sample_data(spark):
    expected = expected_rows(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    digests = sorted(
        (*fields, sha256(kept_text or "")) for *fields, kept_text in expected
    )
    assert (
        collect_sorted_rows(queries.repeated_lines(spark, sample_export_path("sf0.01")))
        == digests
    )
