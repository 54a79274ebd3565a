"""Tests that byte-level BPE produces the same token ids as tiktoken and decodes losslessly."""

import base64
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    sha256,
    tokenizer_file,
    with_clashing_columns,
)
from tierwise.llm import bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_vocabulary()


@pytest.fixture(scope="module")
def library():
    lines = Path(tokenizer_file(queries.BYTE_RANKS_FILE)).read_bytes().splitlines()
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def build_tiktoken_encoding(ranks):
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_locally(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("aab \n'st1é", max_size=300), max_size=6))
def test_encode_matches_tiktoken_on_arbitrary_text(vocabulary, library, texts):
    assert encode_locally(vocabulary, texts) == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_handles_merge_ties_and_unreachable_tokens_in_short_and_long_pieces(seed):
    rng = random.Random(seed)
    random_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))): None for _ in range(30)
    }
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *random_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=size)) for size in range(300)] + [
        "a" * 99,
        "b" * 999,
    ]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert encode_locally(bpe.Vocabulary(ranks), texts) == expected


def test_encode_matches_tiktoken_across_unicode_range(vocabulary, library):
    code_points = (
        cp for cp in range(0, sys.maxunicode, 11) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"a{chr(cp)}'s  {chr(cp)}." for cp in code_points)
    assert encode_locally(vocabulary, [text]) == [library.encode_ordinary(text)]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 400_000, "ab" * 10_000]),
        (None, "x"),
        (3, "one"),
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(create_documents_df(spark, rows)), vocabulary
    )
    results = bpe.decode(encoded_df, vocabulary).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.ids), (row.text or "").encode())
        assert row.score == "own score"


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, library):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    assert bpe.encode(invalid_df, vocabulary).first().ids == library.encode_ordinary(
        "a�b"
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary, library):
    valid_ids = library.encode_ordinary("hi")
    ids_df = create_dataframe(
        spark, [(None,), ([],), ([-1, None, *valid_ids, 10**6],)], "ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(ids_df, vocabulary), "decoded") == [
        (b"",),
        (b"",),
        (b"hi",),
    ]


def test_round_trip_query_hashes_ids_and_decoded_text(spark, library):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in sorted(
            read_sample_rows("sf0.01", "documents", "doc_id", "text")
        )
        for ids in [library.encode_ordinary(text)]
    ]
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, sample_export_path("sf0.01")))
        == expected
    )


def test_vectorized_split_matches_regex_for_default_pattern(vocabulary, monkeypatch):
    rng = random.Random(4)
    fragments = [*"  '''stmdlrvS1.é字\n\t\xa0\x1c\x85", "re", "ve", "ll"]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(50_000)]
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    expected_pieces, expected_bounds = bpe.Vocabulary(
        byte_ranks, f"(?:{bpe.SPLIT_PATTERN})"
    )._pieces_of(texts)
    monkeypatch.delattr(bpe.Vocabulary, "_split")
    pieces, bounds = vocabulary._pieces_of(texts)
    assert pieces.equals(expected_pieces) and np.array_equal(bounds, expected_bounds)
