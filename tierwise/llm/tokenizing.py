"""Tokenize documents into packed token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tierwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    to_python_list,
)
from tierwise.llm.documents import text_column
from tierwise.llm.tasks import CHUNK_BYTES, with_computed_columns
from tierwise.llm.words import Words, hashes_of

REMEMBERED_BYTES = 48 << 20

_PACKED_SCHEMA = "packed_ids binary, n_tokens long"

# Words are deduplicated per chunk, so larger chunks need fewer lookups per word.
_BY_WORD_CHUNK_BYTES = 6 << 20
_WORDS_PER_CALL = 64
_SEPARATOR = " \x7f "


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    by_word: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``packed_ids`` for each full text, appending ``eos_id`` if given.

    Ids are packed as little-endian uint16, or uint32 if they do not fit. No other special tokens
    are added. Set ``by_word`` for a tokenizer that splits on whitespace and discards it. The ids
    are identical, but each worker caches them and tokenizes each distinct word only once, ignoring
    case and trailing punctuation where these do not affect the word's tokens.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through unless they share a name with an
    output column. Long texts are not split; with ``by_word``, a text needs about 10 times its size
    in memory.
    """
    encoder = _Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), eos_id, by_word
    )
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)
    return with_computed_columns(
        documents,
        lambda texts: encoder_bc.value.encode(texts),
        [make_valid_utf8(text_column())],
        _PACKED_SCHEMA,
        _BY_WORD_CHUNK_BYTES if by_word else CHUNK_BYTES,
    )


def pack_ids(tokens: DataFrame) -> DataFrame:
    """Add ``packed_ids`` and ``n_tokens`` from an ``ids`` array column, such as BPE encoder output.

    A null array is treated as empty. Null and negative ids are dropped, as they are in decoding.
    """

    def pack(id_lists: pa.Array) -> tuple:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids, offsets = ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]
        return to_binary_array(
            ids.astype(_id_type(ids.max(initial=0))), offsets
        ), np.diff(offsets)

    return with_computed_columns(tokens, pack, ["ids"], _PACKED_SCHEMA)


def unpack_ids(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Unpack all rows into a flat id array, inferring each row's id width from its size and count."""
    data, offsets = flatten_bytes(packed)
    uint16s = data.view("<u2")
    if len(uint16s) == counts.sum():
        return uint16s
    is_uint32 = np.repeat(np.diff(offsets) > 2 * counts, counts)
    starts = lengths_to_offsets(1 + is_uint32)[:-1]
    return (
        uint16s[starts]
        | (uint16s[starts + is_uint32] * is_uint32).astype(np.uint32) << 16
    )


class _WordCache:
    """Cache of packed ids by word. Lookups binary-search the hashes, then verify the word itself."""

    def __init__(self):
        # Sentinel entry that keeps every search in bounds. It never matches, as no word is empty.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = ~np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed ids of distinct ``words``, calling ``encode`` on cache misses.

        Frequent words appear early, so a full cache stops adding entries instead of evicting.
        """
        hashes = hashes_of(to_python_list(words))
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        cache_indices = self._places[positions]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        misses = order[is_miss[order]]
        cache_indices[misses] = np.arange(len(misses)) + len(self._words)
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, encode(new_words)])
        cache_arrays = (self._hashes, self._places, self._words, new_words, ids)
        if sum(array.nbytes for array in cache_arrays) <= REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._places = np.insert(
                self._places, positions[misses], cache_indices[misses]
            )
        return ids.take(cache_indices)


class _Encoder:
    """Tokenizer wrapper that each worker reuses, along with its word cache, across a job's tasks."""

    def __init__(self, tokenizer_json: str, eos_id: int | None, by_word: bool):
        self._definition = tokenizer_json
        self._end_id = eos_id
        self._by_word = by_word
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = _id_type(max(*tokenizer.get_vocab().values(), eos_id or 0))
        self._word_ends = _word_ends(tokenizer)
        self._ignores_case = _ignores_case(tokenizer)
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self._by_word:
            words = Words(texts, cuts=self._punctuation_after_letters)
            dict_array = words.strings().dictionary_encode()
            data, byte_offsets = flatten_bytes(
                self._recall(dict_array.dictionary).take(dict_array.indices)
            )
            byte_offsets = byte_offsets[words.bounds]
        else:
            data, byte_offsets = flatten_bytes(
                self._encode_each(to_python_list(texts.fill_null("")))
            )
        ids = data.view(self._id_type)
        offsets = byte_offsets // self._id_type.itemsize
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_binary_array(ids, offsets), np.diff(offsets)

    def _punctuation_after_letters(self, data: np.ndarray) -> np.ndarray:
        """Return the positions of word-ending punctuation that follows an ASCII letter.

        Other letters may normalize to end in a combining mark that attaches to the punctuation.
        """
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._word_ends), bool)
        )
        prev_lower = data[positions - 1] | 0x20
        return positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._ignores_case:
            # Lowercase only alphabetic words: a combining mark may compose with just one letter case.
            texts = words.cast(pa.large_string())
            words = pc.if_else(pc.utf8_is_alpha(texts), pc.ascii_lower(texts), texts)
        dict_array = words.cast(pa.large_binary()).dictionary_encode()
        return self._memory.ids_of(dict_array.dictionary, self._encode_words).take(
            dict_array.indices
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in separator-delimited batches.

        Falls back to one call per word if, for example, a word contains the separator token itself.
        """
        texts = to_python_list(words.cast(pa.large_string()))
        separator_ids = self._ids(_SEPARATOR)
        batches = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        encoded = self._encode_each(
            [_SEPARATOR.join(batch) + _SEPARATOR for batch in batches]
        )
        ids = flatten_bytes(encoded)[0].view(self._id_type)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(ends) != len(texts):
            return self._encode_each(texts)
        return to_binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        id_lists = list(map(self._ids, texts))
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        return to_binary_array(
            ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _word_ends(tokenizer: Tokenizer) -> bytes:
    """Build a byte lookup table of punctuation that splits words and occurs in no added token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_chars = "".join(_get_added_tokens(tokenizer))
    delimiters = [
        ord(char)
        for char in string.punctuation
        if char not in added_chars
        and pre_tokenizer
        and len(pre_tokenizer.pre_tokenize_str(f"a{char}a")) > 1
    ]
    return bytes(byte in delimiters for byte in range(256))


def _ignores_case(tokenizer: Tokenizer) -> bool:
    """Check whether A-Z can be lowercased in alphabetic words. Added tokens are case-sensitive."""
    if not tokenizer.normalizer or any(map(str.isalpha, _get_added_tokens(tokenizer))):
        return False
    return (
        tokenizer.normalizer.normalize_str(string.ascii_letters)
        == string.ascii_letters.lower()
    )


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _id_type(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")
