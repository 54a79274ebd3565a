"""Classify text as toxic or ordinary by its compressed size under two zstandard dictionaries.

Toxic documents are mostly ordinary prose, so dictionaries of each class's *frequent* strings are
too similar to discriminate well. Each dictionary is therefore trained against the other class:

- The toxic dictionary holds strings that are significantly more frequent in toxic text.
- The ordinary dictionary holds their benign substrings, which also occur in ordinary text.

The toxic dictionary ends with the same benign substrings, so an ordinary window compresses to the
same size under both, and any saving is evidence of toxicity. The minimum saving, and the evidence
required for a given document size, are calibrated on the labelled sample. Scoring needs no shuffle
and compresses only windows containing a string that is missing from the ordinary dictionary.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, make_valid_utf8, xxhash64

from tierwise.llm.arrays import concat_ranges
from tierwise.llm.documents import text_column
from tierwise.llm.tasks import with_computed_columns
from tierwise.llm.toxic_strings import (
    SHORTEST,
    SelectionCriteria,
    NormalizedText,
    find_benign_substrings,
    select_discriminative_strings,
)
from tierwise.operators.joins import union_all
from tierwise.sources.scratch import materialize, releasing_shuffles, scratch_scope

SAMPLE_PER_CLASS = 4000

# Short enough that zstandard does not entropy-code the literals, which would mask small savings.
WINDOW_BYTES = 60

# Zstandard stores incompressible input raw and ignores matches at the very end. Padding each window
# with this many leading and trailing zero bytes avoids both.
MARGINS = (32, 12)

SAVING_THRESHOLDS = range(4)

_PRIOR_BYTES = (64, 256, 1024, 1 << 14, 1 << 30)
_RIDGE = 0.1
_MAX_INTERCEPT = -0.1
_SEPARATOR = b"\x01"

# Zstandard's lazy strategy never uses a shorter match, regardless of the min_match setting.
_MIN_MATCH_BYTES = 4
_MULTIPLIER, _SLOT_SHIFT = 0x9E3779B1, 12
_IN_BOTH, _ONLY_TOXIC = 1, 2


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries, and the sliding window stride."""

    toxic: bytes
    ordinary: bytes
    stride: int

    @classmethod
    def of(cls, toxic: set[bytes], ordinary: set[bytes]) -> "Dictionaries":
        """Build equal-length dictionaries whose shared content has the same match offsets in both.

        Windows overlap by the length of the longest toxic string, capped at half a window.
        """
        toxic_only = _build_dictionary(toxic)
        shared = _build_dictionary(ordinary) + _SEPARATOR * 8
        overlap = min(max(map(len, toxic), default=0), WINDOW_BYTES // 2)
        return cls(
            toxic_only + shared,
            _SEPARATOR * len(toxic_only) + shared,
            WINDOW_BYTES - overlap,
        )

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's compression savings under the toxic dictionary, and its size.

        For each threshold, the bytes saved in excess of it are summed over the text's windows.
        """
        text = NormalizedText(texts)
        sizes = np.diff(text.edges)
        n_windows = np.maximum(sizes - WINDOW_BYTES + self.stride, 0) // self.stride + 1
        doc_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = (
            text.edges[doc_indices]
            + concat_ranges(np.zeros_like(n_windows), n_windows) * self.stride
        )
        lengths = np.minimum(text.edges[doc_indices + 1] + 1 - starts, WINDOW_BYTES)
        totals = np.zeros((len(texts), len(SAVING_THRESHOLDS)), np.int64)
        positions = _find_toxic_matches(text.data, _build_match_table(self))
        has_match = np.searchsorted(positions, starts) < np.searchsorted(
            positions, starts + lengths
        )
        if not has_match.any():
            return totals, sizes
        doc_indices = doc_indices[has_match]
        windows = _build_window_buffer(text.data, starts[has_match], lengths[has_match])
        saved = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        np.add.at(
            totals,
            doc_indices[saved > 0],
            (saved[saved > 0, None] - SAVING_THRESHOLDS).clip(0),
        )
        return totals, sizes


@dataclass(frozen=True)
class Calibration:
    """Converts savings above ``threshold`` bytes per window into a probability.

    ``prior_bytes`` is a smoothing term added to the text size. A small value stops one word from
    dominating a short text; a very large one effectively disables length normalization, so an
    insult has the same weight regardless of how much benign text surrounds it.
    """

    threshold: int
    prior_bytes: int
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        scale = (100 + self.prior_bytes / 16) / (sizes + self.prior_bytes)
        return np.sqrt(savings[:, self.threshold] * scale)

    def probability(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.slope * self.evidence(savings, sizes))


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    calibration: Calibration


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
    selection: SelectionCriteria = SelectionCriteria(),
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (doc_id, toxic as 0 or 1).

    Up to ``sample_per_class`` documents per class are sampled by id hash and reweighted to match
    the class distribution of all labels. Training uses only the text, in full, whether or not it
    contains spaces. ``selection`` controls which strings enter a dictionary. Null ids, labels and
    texts are ignored. Duplicate ids count once, as toxic if any of their labels is toxic. If either
    class has no examples, the model never predicts toxic.
    """
    texts = documents.select("doc_id", make_valid_utf8(text_column()).alias("text"))
    with scratch_scope(), releasing_shuffles(documents.sparkSession):
        doc_labels = materialize(_aggregate_labels(texts, labels))
        class_counts = dict(doc_labels.groupBy("toxic").count().collect())
        sample = materialize(_sample_by_class(texts, doc_labels, sample_per_class))
        toxic_strings = select_discriminative_strings(sample, selection)
        dictionaries = Dictionaries.of(
            toxic_strings, find_benign_substrings(sample, toxic_strings)
        )

        def compute_features(texts: pa.Array) -> tuple:
            savings, sizes = dictionaries.savings(texts)
            return savings.tolist(), sizes

        features_df = with_computed_columns(
            sample, compute_features, ["text"], "savings array<long>, size long"
        )
        examples = sorted(features_df.select("savings", "size", "toxic").collect())
    return ToxicityModel(dictionaries, _calibrate(examples, class_counts))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted`` (1 if ``score >= 0.5``).

    Text with no evidence, including null or empty text, gets the minimum score, which is below 0.5.
    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through unless they share a name with an output column. Long texts
    are not split and need about 15 times their size in memory.
    """

    def score_chunk(texts: pa.Array) -> tuple:
        scores = model.calibration.probability(*model.dictionaries.savings(texts))
        return scores, (scores >= 0.5).astype(np.int32)

    text = make_valid_utf8(text_column())
    return with_computed_columns(
        documents, score_chunk, [text], "score double, predicted int"
    )


def compressor_with(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that finds short matches anywhere in the raw dictionary ``content``."""
    table_log = max(14, len(content).bit_length() + 1)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=SHORTEST,
        window_log=table_log + 4,
        hash_log=table_log,
        chain_log=table_log,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _aggregate_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def _sample_by_class(
    texts: DataFrame, doc_labels: DataFrame, per_class: int
) -> DataFrame:
    shuffled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = union_all(
        shuffled.where(predicate).limit(per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    sample = texts.where(col("text").isNotNull()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        sample.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def _build_dictionary(strings: set[bytes]) -> bytes:
    """Concatenate the strings with a separator after each, skipping any contained in another."""
    content = bytearray()
    for string in sorted(strings, key=lambda string: (-len(string), string)):
        if string not in content:
            content += string + _SEPARATOR
    return bytes(content)


@lru_cache(maxsize=4)
def _build_match_table(dictionaries: Dictionaries) -> np.ndarray:
    """Build a hash table that flags the shortest toxic-only matches and their shared prefixes."""
    table = np.zeros(1 << (32 - _SLOT_SHIFT), np.uint8)
    ordinary = dictionaries.ordinary.lstrip(_SEPARATOR)
    toxic_only = (
        string
        for string in dictionaries.toxic.split(_SEPARATOR)
        if string not in ordinary
    )
    for suffix in {
        string[start:] for string in toxic_only for start in range(len(string))
    }:
        if suffix in ordinary:
            continue
        prefix_hash = 0
        for length, byte in enumerate(suffix, 1):
            prefix_hash = (prefix_hash + byte) * _MULTIPLIER & 0xFFFFFFFF
            if length < _MIN_MATCH_BYTES:
                continue
            if suffix[:length] not in ordinary:
                table[prefix_hash >> _SLOT_SHIFT] |= _ONLY_TOXIC
                break
            table[prefix_hash >> _SLOT_SHIFT] |= _IN_BOTH
    return table


def _find_toxic_matches(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the sorted positions where the toxic dictionary may have the longer match.

    Elsewhere, both dictionaries give the same match. Hash collisions can cause false positives but
    never false negatives.
    """
    hashes = np.zeros(max(len(data) - _MIN_MATCH_BYTES + 1, 0), np.uint32)
    for shift in range(_MIN_MATCH_BYTES):
        hashes += data[shift : shift + len(hashes)]
        hashes *= np.uint32(_MULTIPLIER)
    positions = np.flatnonzero(table.take(hashes >> _SLOT_SHIFT) > 0)
    hashes = hashes[positions]
    length = _MIN_MATCH_BYTES
    is_match = np.zeros(len(data), bool)
    while len(positions):
        flags = table.take(hashes >> _SLOT_SHIFT)
        is_match[positions[flags >= _ONLY_TOXIC]] = True
        can_extend = (flags == _IN_BOTH) & (positions + length < len(data))
        positions = positions[can_extend]
        hashes = (hashes[can_extend] + data[positions + length]) * np.uint32(
            _MULTIPLIER
        )
        length += 1
    return np.flatnonzero(is_match)


def _build_window_buffer(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> zstandard.BufferWithSegments:
    """Pack zero-padded windows into one buffer that zstandard can compress in a single call."""
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    windows *= np.arange(WINDOW_BYTES) < lengths[:, None]
    padded = np.pad(windows, [(0, 0), MARGINS])
    segments = np.column_stack(
        [np.arange(len(padded)) * padded.shape[1], lengths + sum(MARGINS)]
    )
    return zstandard.BufferWithSegments(
        padded.tobytes(), segments.astype(np.uint64).tobytes()
    )


def _compressed_sizes(
    windows: zstandard.BufferWithSegments, content: bytes
) -> np.ndarray:
    frames = compressor_with(content).multi_compress_to_buffer(windows)
    return np.fromiter(map(len, frames), np.int64, len(frames))


def _calibrate(
    examples: Sequence[tuple[list[int], int, bool]], class_counts: Mapping[bool, int]
) -> Calibration:
    """Grid-search the threshold and prior, returning the logistic fit with the lowest log loss."""
    savings = np.array([row[0] for row in examples]).reshape(-1, len(SAVING_THRESHOLDS))
    sizes, labels = (
        np.array([row[column] for row in examples], int) for column in (1, 2)
    )
    sampling_weights = (
        np.array([class_counts[row[2]] for row in examples])
        / np.bincount(labels)[labels]
    )
    weights = sampling_weights * len(examples) / max(sampling_weights.sum(), 1)
    fits = []
    for threshold, prior_bytes in product(SAVING_THRESHOLDS, _PRIOR_BYTES):
        evidence = Calibration(threshold, prior_bytes).evidence(savings, sizes)
        loss, intercept, slope = _fit_logistic(evidence, labels, weights)
        intercept = min(intercept, _MAX_INTERCEPT)
        slope = max(slope, 0)
        fits.append((loss, threshold, prior_bytes, intercept, slope))
    return Calibration(*min(fits)[1:])


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a ridge logistic regression by damped Newton steps and return (loss, intercept, slope)."""
    features = np.column_stack([np.ones(len(values)), values])
    coefficients = np.zeros(2)
    weighted_features = features.T * weights
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        hessian = weighted_features * (
            probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, weighted_features @ (probs - labels) + _RIDGE * coefficients
        )
        coefficients -= step / max(1, np.linalg.norm(step))
    logits = features @ coefficients
    return (
        float(weights @ (np.logaddexp(0, logits) - labels * logits)),
        *coefficients.tolist(),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
