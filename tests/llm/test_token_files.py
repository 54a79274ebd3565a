"""Tests that length-limited Huffman codes are optimal and token files round-trip losslessly."""

import random
import string
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    tokenizer_file,
    with_clashing_columns,
)
from tierwise.llm import queries, tokenizing
from tierwise.llm.arrays import lengths_to_offsets
from tierwise.llm.huffman import HuffmanCode, compute_code_lengths
from tierwise.llm.token_files import read_token_files, write_token_files
from tierwise.llm.tokenizing import pack_ids, tokenize


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def read_back(spark, path):
    """Validate the start offsets and return (doc_id, token ids) pairs in stored order."""
    rows = read_token_files(spark, str(path)).orderBy("start", "n_tokens").collect()
    *expected_starts, _ = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == expected_starts
    return [(row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist()) for row in rows]


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = compute_code_lengths(np.array([*counts, 0]), limit)
    candidates = product(range(1, limit + 1), repeat=len(counts))
    valid_lengths = [
        candidate
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    ]
    assert lengths[-1] == 0 and tuple(lengths[:-1]) in valid_lengths
    assert lengths[:-1] @ counts == (np.array(valid_lengths) @ counts).min()


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical_and_checkpoints_are_bit_offsets():
    code = HuffmanCode([3, 1, 0, 3, 2], block_ids=2)
    (data, offsets), (checkpoints, _) = code.encode(
        np.array([1, 4, 0, 3, 1]), np.array([0, 5])
    )
    bits = np.unpackbits(data[slice(*offsets)])
    assert "".join(map(str, bits)) == "0 10 110 111 0 000000".replace(" ", "")
    assert checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize("limit", [6, 24])
def test_blocks_decode_independently(limit):
    ids = np.random.default_rng(1).integers(0, 40, 800)
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), limit), block_ids=16)
    assert code.lengths.max() == limit
    (data, _), (checkpoints, _) = code.encode(
        ids, lengths_to_offsets(np.array([len(ids)]))
    )
    for start, block in zip(checkpoints, ids.reshape(-1, 16), strict=True):
        assert np.array_equal(
            code.decode_blocks(data, np.array([start]), np.array([16])), block
        )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order(spark, configure, tmp_path, name, by_word):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, size)) for size in [200_000, *range(60)]),
    ]
    texts += ["".join(rng.choices("aZİé1's.,  \n", k=3000)), "a delete \x7f character"]
    rows = sorted([*enumerate(texts, -3), *[(0, texts[3])] * 30]) + [(None, "no id")]
    documents = with_clashing_columns(
        create_documents_df(spark, rng.sample(rows, len(rows)))
    )
    write_token_files(
        tokenize(documents, tokenizer_file(name), 2, by_word), str(tmp_path)
    )
    doc_ids, texts = zip(*rows)
    assert read_back(spark, tmp_path) == list(
        zip(doc_ids, reference_token_ids(name, texts))
    )
    files = sorted((tmp_path / "documents").glob("*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and tuple(stored_doc_ids) == doc_ids


@pytest.mark.parametrize("memory", ["ample", "full", "clashing hashes"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, memory):
    if memory == "full":
        monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 60_000)
    if memory == "clashing hashes":
        monkeypatch.setattr(
            tokenizing, "hashes_of", lambda words: np.uint64([*map(len, words)])
        )
    fragments = [
        *string.punctuation,
        *"aAsSJjtTWΣİéÉ日1\x7f\xa0\n",
        *" " * 12,
        "re",
        "LL",
    ]
    fragments += [
        "\N{COMBINING CARON}",
        "\N{COMBINING DIAERESIS}",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    name = queries.WORD_TOKENIZER_FILE
    rng = random.Random(3)
    encoder = tokenizing._Encoder(
        Path(tokenizer_file(name)).read_text("utf-8"), 2, by_word=True
    )
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
        *EDGE_CASE_TEXTS,
    ]
    batches = [texts[:2], *(texts[i : i + 100] for i in range(2, len(texts), 100))]
    packed = pa.concat_arrays(
        [encoder.encode(pa.array(batch))[0] for batch in batches]
    ).to_pylist()
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in packed
    ] == reference_token_ids(name, texts)


@pytest.mark.parametrize(
    "id_lists", [[[7, 7, 7]], [[]], [[1, 2], [], [70_000, 3], [65_535]]]
)
def test_single_distinct_id_empty_lists_and_large_ids_round_trip(
    spark, tmp_path, id_lists
):
    tokens = create_dataframe(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    ).repartition(4)
    write_token_files(pack_ids(tokens).repartition(1), str(tmp_path))
    assert read_back(spark, tmp_path) == list(enumerate(id_lists))


def test_null_lists_and_null_or_negative_ids_produce_no_tokens(spark, tmp_path):
    rows = [(0, None), (1, [4, None, 5]), (2, [-1]), (3, [6])]
    write_token_files(
        pack_ids(create_dataframe(spark, rows, "doc_id long, ids array<int>")),
        str(tmp_path),
    )
    assert read_back(spark, tmp_path) == [(0, []), (1, [4, 5]), (2, []), (3, [6])]


def test_query_reports_offsets_and_checksums_of_compressed_ids(spark):
    doc_ids, texts = zip(
        *sorted(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    )
    id_lists = reference_token_ids(queries.WORD_TOKENIZER_FILE, texts)
    token_counts = list(map(len, id_lists))
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in id_lists)
    rows = collect_sorted_rows(
        queries.token_file_round_trip(spark, sample_export_path("sf0.01"))
    )
    expected = zip(
        doc_ids, accumulate(token_counts, initial=0), token_counts, checksums
    )
    assert [row[:4] for row in rows] == list(expected)
    assert sum(row[4] for row in rows) < 1.3 * sum(token_counts)
