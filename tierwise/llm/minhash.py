"""MinHash signatures of word shingles, and Bayesian pruning of candidate pairs.

Two signatures match at each position with a probability equal to the texts' Jaccard similarity.
After ``m`` matches in ``n`` values, a uniform prior gives the similarity a Beta(m + 1, n - m + 1)
posterior, and a pair is pruned once its probability of reaching the threshold is negligible. This
is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tierwise.llm.arrays import lengths_to_offsets, concat_ranges, batch_slices
from tierwise.llm.words import Words, ngram_hashes

BANDS_PER_STEP = 4

# (values per band, bytes per value), most selective first. A band fits in eight bytes.
_BAND_SHAPES = ((8, 1), (7, 1), (6, 1), (4, 2), (3, 2), (2, 4), (1, 4))
_MAX_SIGNATURE_LENGTH = 320
_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class MinHashScheme:
    """LSH scheme for signatures of ``bands`` times ``rows`` values, truncated to ``value_bytes``.

    Truncated values can collide, which adds false positives but never false negatives.
    """

    threshold: float
    tolerance: float
    shingle_words: int
    bands: int
    rows: int
    value_bytes: int

    @classmethod
    def reaching(
        cls, threshold: float, tolerance: float, shingle_words: int
    ) -> "MinHashScheme":
        """Choose bands that miss a pair at ``threshold`` with probability at most ``tolerance``."""
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and shingle_words > 0):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 < tolerance < 1 and shingle_words > 0"
            )
        for rows, value_bytes in _BAND_SHAPES:
            min_bands = math.log(tolerance) / math.log(
                max(1 - threshold**rows, tolerance)
            )
            bands = BANDS_PER_STEP * math.ceil(min_bands / BANDS_PER_STEP)
            if bands * rows <= _MAX_SIGNATURE_LENGTH:
                break
        return cls(threshold, tolerance, shingle_words, bands, rows, value_bytes)

    @property
    def band_bytes(self) -> int:
        return self.rows * self.value_bytes

    def signatures(self, words: Words) -> np.ndarray:
        """Compute the MinHash signatures, one row per text."""
        hashes, counts = shingle_hashes(words, self.shingle_words)
        shingles = (hashes >> 32).astype(np.uint32)
        multipliers = _hash_multipliers(self.bands * self.rows)
        offsets = lengths_to_offsets(counts)
        min_hashes = np.empty((len(multipliers), len(counts)), np.uint32)
        for text_slice in batch_slices(counts, _SHINGLES_IN_CACHE):
            batch = shingles[offsets[text_slice.start] : offsets[text_slice.stop]]
            starts = offsets[text_slice] - offsets[text_slice.start]
            permuted = np.empty_like(batch)
            for multiplier, values in zip(multipliers, min_hashes[:, text_slice]):
                np.minimum.reduceat(
                    np.multiply(batch, multiplier, out=permuted), starts, out=values
                )
        mixed = (min_hashes * np.uint32(0x9E3779B1)) >> (32 - 8 * self.value_bytes)
        return np.ascontiguousarray(mixed.T, f"<u{self.value_bytes}")

    def in_steps(self, signature_bytes: np.ndarray) -> np.ndarray:
        """Pack each signature band into an integer, indexed by (step, text, band within step)."""
        bands = signature_bytes.reshape(-1, self.bands, self.band_bytes)
        padded = np.zeros((len(bands), self.bands, 8), np.uint8)
        padded[:, :, : self.band_bytes] = bands
        packed_bands = padded.view(np.uint64).reshape(len(bands), -1, BANDS_PER_STEP)
        return np.ascontiguousarray(packed_bands.transpose(1, 0, 2))

    def resemble(
        self, signature_bytes: np.ndarray, other_bytes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the signature pairs similar enough to plausibly survive pruning."""
        n_values = self.bands * self.rows
        min_match_rate = (
            fewest_agreements(n_values, self.threshold, self.tolerance) / n_values
        )
        differences = (signature_bytes ^ other_bytes).view(f"u{self.value_bytes}")
        n_matches = (differences.reshape(-1, n_values) == 0).sum(axis=1)
        return n_matches >= fewest_agreements(n_values, min_match_rate, self.tolerance)

    def prune(
        self, steps: np.ndarray, left: np.ndarray, right: np.ndarray, band: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs that collided in ``band[left]`` to those that may reach the threshold.

        A pair that also collides in an earlier band is handled by that band instead.
        """
        padding = BANDS_PER_STEP * (8 // self.value_bytes - self.rows)
        n_matches = np.zeros(len(left), np.int32)
        for step, packed_bands in enumerate(steps):
            if not len(left):
                break
            differences = packed_bands.take(left, axis=0) ^ packed_bands.take(
                right, axis=0
            )
            n_matches += (
                _count_per_row(differences.view(f"u{self.value_bytes}") == 0) - padding
            )
            compared = (step + 1) * BANDS_PER_STEP * self.rows
            keep = n_matches >= fewest_agreements(
                compared, self.threshold, self.tolerance
            )
            is_earlier_band = (
                np.arange(BANDS_PER_STEP) + step * BANDS_PER_STEP < band[:, None]
            )
            if is_earlier_band.any():
                keep &= (
                    _pack_flags(differences == 0) & _pack_flags(is_earlier_band)[left]
                ) == 0
            left = left[keep]
            right = right[keep]
            n_matches = n_matches[keep]
        return left, right


@cache
def fewest_agreements(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches for a posterior P(similarity >= threshold) >= ``tolerance``."""
    trials = compared + 1
    # The upper tail of the beta posterior equals the lower tail of this binomial distribution.
    pmf = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(compared)
    )
    passing_counts = (k for k, cdf in enumerate(accumulate(pmf)) if cdf >= tolerance)
    return next(passing_counts, compared)


def build_shingles(
    word_values: np.ndarray, words: Words, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded word values, the shingle start offsets, and the shingle count per text.

    A text with fewer than ``size`` words is zero-padded to form one shingle.
    """
    lengths = np.maximum(words.counts, size)
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros(offsets[-1], word_values.dtype)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_values
    return padded, concat_ranges(offsets[:-1], lengths - size + 1), lengths - size + 1


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle, including duplicates, and the count per text."""
    padded, starts, counts = build_shingles(words.hashes(), words, size)
    return ngram_hashes(padded, size)[starts], counts


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct (shingle, text) pairs. Shingles are dictionary-encoded, not hashed."""
    words = Words(texts)
    word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
    padded, starts, counts = build_shingles(word_ids, words, size)
    ngrams = np.lib.stride_tricks.sliding_window_view(padded, size)[starts]
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(size * ngrams.itemsize), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    shingle_ids = shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_keys = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts))


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit hash space."""
    return np.array(
        [xxhash.xxh32_intdigest(b"%d" % n) | 1 for n in range(count)], np.uint32
    )


def _count_per_row(flags: np.ndarray) -> np.ndarray:
    """Count set flags per row, eight at a time, which is much faster than summing short rows."""
    return sum(np.bitwise_count(flags.view(np.uint64)).T)


def _pack_flags(step_flags: np.ndarray) -> np.ndarray:
    return step_flags.view(f"u{BANDS_PER_STEP}").ravel()
