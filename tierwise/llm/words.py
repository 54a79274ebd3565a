"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    to_python_list,
    find_true_runs,
)

# Lookup tables marking which byte values are part of a word. Both include all non-ASCII bytes.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    Word ``w`` is ``data[starts[w]:stops[w]]``, and text ``t`` covers the word indices
    ``bounds[t]:bounds[t + 1]``. The optional ``cuts`` callback returns additional byte offsets at
    which to split words.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NOT_WHITESPACE,
        cuts: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        breaks = (
            np.append(self.text_offsets, cuts(self.data)) if cuts else self.text_offsets
        )
        self.starts, self.stops = find_true_runs(self._inside, breaks)
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, fold_ascii: bool = False) -> pa.Array:
        """Return the words as a binary array, lowercasing ASCII letters if ``fold_ascii``."""
        word_data = self.data[self._inside]
        if fold_ascii:
            word_data = np.frombuffer(word_data.tobytes().lower(), np.uint8)
        return to_binary_array(word_data, lengths_to_offsets(self.stops - self.starts))

    def numbered(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words, returning their indices and the distinct words."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), to_python_list(encoded.dictionary)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each ASCII-lowercased word in ``vocabulary``, or -1 if absent."""
        return (
            pc.index_in(self.strings(fold_ascii=True), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across machines."""
        indices, distinct_words = self.numbered()
        return hashes_of(distinct_words)[indices]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words with a space after each, returning the bytes and word offsets."""
        offsets = lengths_to_offsets(self.stops - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        buffer[is_word_byte] = self.data[self._inside]
        return buffer.tobytes(), offsets

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Remove the words in ``drop_mask`` and their trailing separators from each text.

        Returns null for texts with nothing to remove.
        """
        run_starts, run_stops = find_true_runs(drop_mask, self.bounds)
        text_ends = self.text_offsets[self.text_of(run_starts) + 1]
        byte_starts = self.starts[run_starts]
        byte_stops = np.minimum(
            np.append(self.starts, len(self.data))[run_stops], text_ends
        )
        edges = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(self.data)]]
        )
        retained_bytes = self.data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        offset_shifts = lengths_to_offsets(byte_stops - byte_starts)[
            np.searchsorted(run_starts, self.bounds)
        ]
        filtered_texts = to_binary_array(
            retained_bytes, self.text_offsets - offset_shifts
        )
        return pc.if_else(np.diff(offset_shifts) > 0, filtered_texts, None)


def hashes_of(words: list[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each complete window of ``ngram_size`` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        hashes += word_hashes[shift : shift + count]
        hashes *= _ODD_MULTIPLIER
    return hashes
