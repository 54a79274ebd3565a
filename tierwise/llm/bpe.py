"""Byte-level BPE encoding and decoding based on a file of merge ranks.

Each task pre-tokenizes its texts and encodes each distinct pre-token once. Pre-tokens of similar
length are batched into a padded matrix, where every row merges its leftmost lowest-rank pair at
each step. No shuffle is needed, and only the vocabulary is broadcast.
"""

import base64
import heapq
import sys
from collections.abc import Mapping
from functools import cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tierwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
)
from tierwise.llm.documents import text_column
from tierwise.llm.tasks import with_computed_columns

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in the width, so longer pre-tokens are merged one by one with a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128)

_ENCODED = "ids array<int>, n_tokens long"
_NO_MERGE = np.iinfo(np.int32).max
_FREE_SLOT = -1

_SYMBOL, _LETTER, _DIGIT, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PairRanks:
    """An open-addressing hash table that maps a pair of adjacent token ids to their merged id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, _FREE_SLOT, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        while len(keys):
            slots = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._merged[self._probe(keys.ravel())].reshape(keys.shape)

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is absent."""
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = (hashes >> np.uint64(64 - self._bits)).view(np.int64)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _FREE_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _FREE_SLOT)]
        return slots


class Vocabulary:
    """Maps byte strings to ranks, which double as token ids. All 256 bytes must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _letters_and_digits_unknown_to_arrow()
        self._kinds = _character_classes() if pattern == SPLIT_PATTERN else None
        self._pairs = PairRanks(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._padding = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self._padding + 1)), pa.large_binary()
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file, which has one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        pretokens, text_offsets = self._pieces_of(texts)
        pretokens = pretokens.dictionary_encode()
        ids, starts, lengths = self._encode_pieces(pretokens.dictionary)
        indices = pretokens.indices.to_numpy()
        return (
            ids[concat_ranges(starts[indices], lengths[indices])],
            lengths_to_offsets(lengths[indices])[text_offsets],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, list_offsets = flatten_lists(id_lists)
        ids = ids.fill_null(self._padding).to_numpy()
        ids = np.where((ids < 0) | (ids > self._padding), self._padding, ids)
        data, byte_offsets = flatten_bytes(self._tokens.take(ids))
        return to_binary_array(data, byte_offsets[list_offsets])

    def _pieces_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and each text's offsets into them."""
        if self._kinds is not None:
            data, offsets = flatten_bytes(texts)
            boundaries = _find_pretoken_offsets(data, offsets, self._kinds)
            return to_binary_array(data, boundaries), np.searchsorted(
                boundaries, offsets
            )
        matches = [self._split(text) for text in to_python_list(texts.fill_null(""))]
        pretokens = pa.array(list(chain.from_iterable(matches)), pa.large_string())
        return pretokens.cast(pa.large_binary()), lengths_to_offsets(
            np.fromiter(map(len, matches), np.int64)
        )

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            is_unknown = self._too_new.take(code_points)
            if is_unknown.any():
                masked = (
                    np.where(is_unknown, 0xFFFD, code_points)
                    .tobytes()
                    .decode("utf-32-le")
                )
                return [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
        return self._pattern.findall(text)

    def _encode_pieces(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, and each pre-token's start and length within them."""
        data, offsets = flatten_bytes(pretokens)
        sizes = np.diff(offsets)
        exact_match_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            exact_match_ids < 0, np.searchsorted(BUCKET_WIDTHS, sizes), -1
        )
        ids = [np.empty(0, np.int32)]
        order = np.argsort(buckets, kind="stable")
        lengths = np.ones(len(pretokens), np.int64)
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            if bucket < 0:
                ids.append(exact_match_ids[rows])
            elif bucket < len(BUCKET_WIDTHS):
                mask = np.arange(BUCKET_WIDTHS[bucket] + 1) < sizes[rows, None]
                matrix = np.full(mask.shape, self._padding, np.int32)
                matrix[mask] = self._byte_ids[
                    data[concat_ranges(offsets[rows], sizes[rows])]
                ]
                matrix = self._merge_matrix(matrix)
                ids.append(matrix[matrix != self._padding])
                lengths[rows] = (matrix != self._padding).sum(axis=1)
            else:
                for row in rows:
                    ids.append(self._merge_long(pretokens[row].as_py()))
                    lengths[row] = len(ids[-1])
        starts = np.empty_like(lengths)
        starts[order] = lengths_to_offsets(lengths[order])[:-1]
        return np.concatenate(ids), starts, lengths

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE to rows that all end in padding. Each step drops finished rows and a column."""
        result = np.full_like(ids, self._padding)
        ranks = self._pairs.lookup(ids, np.roll(ids, -1, axis=1))
        rows = np.arange(len(ids))
        while len(rows):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), pos]
            active = merged != _NO_MERGE
            result[rows[~active], : ids.shape[1]] = ids[~active]
            rows, ids, ranks, pos, merged = (
                arr[active] for arr in (rows, ids, ranks, pos, merged)
            )
            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = merged
            ranks[row_idx, pos] = self._pairs.lookup(merged, ids[row_idx, pos + 1])
            # At column 0, pos - 1 wraps to the last column, which is padding and never merges.
            ranks[row_idx, pos - 1] = self._pairs.lookup(ids[row_idx, pos - 1], merged)
        return result

    def _merge_long(self, pretoken: bytes) -> np.ndarray:
        """Apply BPE to a single pre-token of any length in O(n log n) time, using a heap."""
        size = len(pretoken)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pair_ranks, heap = [None] * size, []

        def push_pair(start: int) -> None:
            stop = next_start[next_start[start]]
            pair_ranks[start] = (
                self._ranks.get(pretoken[start:stop]) if stop <= size else None
            )
            if pair_ranks[start] is not None:
                heapq.heappush(heap, pair_ranks[start] * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                right = next_start[start]
                next_start[start], prev_start[next_start[right]] = (
                    next_start[right],
                    start,
                )
                next_start[right] = pair_ranks[right] = None
                push_pair(start)
                if start:
                    push_pair(prev_start[start])
        tokens = (
            pretoken[start:stop] for start, stop in enumerate(next_start[:size]) if stop
        )
        return np.fromiter(map(self._ranks.get, tokens), np.int32)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full, adding its token ``ids`` and their count, ``n_tokens``.

    No special tokens are added. Null or empty text produces no ids, and invalid UTF-8 is treated
    as replacement characters. Rows are processed independently, so duplicates are kept and empty
    input gives empty output. Other columns pass through unless an output column has the same name.

    Long texts are not chunked and need about 25 times their size in memory. A single unbroken
    pre-token needs about 120 times its size and takes a few seconds per megabyte.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    text = make_valid_utf8(text_column())
    return with_computed_columns(
        documents, partial(_encode_batch, vocabulary=vocab_bc), [text], _ENCODED
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into the binary column ``decoded``, replacing it if it exists.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """
    vocab_bc = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    ids = col("ids").cast("array<int>")
    return with_computed_columns(
        tokens, lambda ids: [vocab_bc.value.decode(ids)], [ids], "decoded binary"
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode` in one Python worker, not two."""
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> tuple:
        ids, counts = _encode_batch(texts, vocab_bc)
        return ids, counts, vocab_bc.value.decode(ids)

    text = make_valid_utf8(text_column())
    return with_computed_columns(
        documents, round_trip, [text], f"{_ENCODED}, decoded binary"
    )


def _encode_batch(
    texts: pa.Array, vocabulary: Broadcast
) -> tuple[pa.Array, np.ndarray]:
    ids, offsets = vocabulary.value.encode(texts)
    return to_list_array(ids, offsets), np.diff(offsets)


def _find_pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all ``SPLIT_PATTERN`` matches, vectorized across texts.

    A match is a contraction or a run of one character class. The last whitespace character before
    another class is matched on its own or, if it is a space, as a prefix of the next run.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, offsets)] = True
    classes = class_table[code_points]
    is_split = is_text_boundary.copy()
    transitions = (classes[:-1] != classes[1:]) & ~is_text_boundary[1:-1]
    is_split[1:-1] |= transitions & (code_points[:-1] != ord(" "))
    is_split[:-2] |= transitions & (classes[:-1] == _BLANK)
    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + step]]
            starts = starts[code_points[starts + step] == ord(letter)]
        is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
    return char_offsets[np.flatnonzero(is_split)]


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = _all_characters()
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            classes[slice(*match.span())] = char_class
    classes[_letters_and_digits_unknown_to_arrow()] = _SYMBOL
    return classes


def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def _letters_and_digits_unknown_to_arrow() -> np.ndarray:
    """Return a mask of code points that are letters or digits in ``regex`` but unknown to Arrow.

    ``regex`` adopts new Unicode versions before Arrow and common tokenizers do. They treat these
    characters as symbols, and pre-tokenization must match their behavior.
    """
    alnum_chars = regex.findall(r"[\p{L}\p{N}]", _all_characters())
    is_known = pc.utf8_is_printable(pa.array(alnum_chars)).to_numpy(
        zero_copy_only=False
    )
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[np.fromiter(map(ord, alnum_chars), np.int64)[~is_known]] = True
    return mask
