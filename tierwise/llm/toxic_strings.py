"""Select substrings that discriminate between toxic and ordinary text in a labelled sample.

Two feature types are counted: *fragments* (character n-grams within a word) and *phrases* (word
n-grams, whose individual words may be benign). Long words, such as a Chinese paragraph, are first
split into overlapping pieces by content-defined chunking. Occurrences of a word, piece or phrase
are deduplicated by their left and right context, so copies and boilerplate do not inflate counts.
A likelihood-ratio test then selects the strings that are far more frequent in toxic text.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    log,
    pmod,
    when,
)

from tierwise.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
    extract_substrings,
)
from tierwise.llm.tasks import broadcasting, map_chunks
from tierwise.llm.words import LETTERS_AND_DIGITS, Words, ngram_hashes, hashes_of
from tierwise.sources.scratch import materialize

# Lengths in bytes, including any leading and trailing spaces.
SHORTEST = 5
LONGEST_FRAGMENT = 12
LONGEST_PHRASE = 48

_LONG_WORD_BYTES = 48
_MAX_PIECE_BYTES = 256
_BOUNDARY_BITS = 4
_PAIR_SLOT_BITS = 22
_OCCURRENCES_SCHEMA = (
    "string binary, own int, context int, toxic int, ordinary int, holder long"
)


@dataclass(frozen=True)
class SelectionCriteria:
    """Thresholds and limits for selecting the strings in the toxic dictionary.

    A string must be at least ``least_rate_ratio`` times as frequent in toxic text and appear in at
    least ``least_documents`` toxic documents. Each document contributes at most
    ``uses_per_document`` occurrences of a word or phrase, regardless of position. Phrases have up
    to ``phrase_words`` words. The ``entries`` most significant strings of each type (fragments and
    phrases) are selected.
    """

    entries: int = 4096
    uses_per_document: int = 2
    least_documents: int = 3
    least_rate_ratio: float = 20
    phrase_words: int = 4


class NormalizedText:
    """Lowercased texts in one byte array, ``data``, with one space between words and at both ends.

    The space before word ``w`` is at ``offsets[w]``, and the one before text ``t`` at ``edges[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
        joined_words, self.offsets = self.words.spaced()
        self.data = np.frombuffer(b" " + joined_words, np.uint8)
        self.edges = self.offsets[self.words.bounds]


def select_discriminative_strings(
    sample: DataFrame, selection: SelectionCriteria
) -> set[bytes]:
    """Select discriminative fragments and phrases from a materialized ``sample`` (toxic, text)."""
    pieces = materialize(
        _count_occurrences(
            sample, partial(_extract_piece_occurrences, selection=selection)
        )
    )
    toxic_count, ordinary_count, _ = pieces.agg(*_occurrence_aggregates()).first()
    if not (toxic_count and ordinary_count):
        return set()
    base_rate = toxic_count / (toxic_count + ordinary_count)
    output_schema = "string binary, toxic long, ordinary long, holder long"
    fragments = (
        map_chunks(pieces, _extract_fragments, output_schema, "string")
        .groupBy("string")
        .agg(*_occurrence_aggregates())
    )
    fragments = materialize(fragments.where(col("toxic") > 0))
    selected = _select_significant_strings(
        fragments, base_rate, fragments.count(), selection
    )
    if selection.phrase_words < 2:
        return selected

    n_tests = toxic_count * (selection.phrase_words - 1)
    min_count = math.log(n_tests + 1) / -math.log(base_rate)
    with broadcasting(
        sample.sparkSession, _build_frequent_pair_bitmap(sample, min_count)
    ) as bitmap_bc:
        phrases = _count_occurrences(
            sample,
            lambda rows: _extract_phrase_occurrences(rows, bitmap_bc.value, selection),
        )
        return selected | _select_significant_strings(
            phrases, base_rate, n_tests, selection, known=selected
        )


def find_benign_substrings(sample: DataFrame, toxic_strings: set[bytes]) -> set[bytes]:
    """Find maximal substrings of ``toxic_strings`` that occur in the sample's ordinary texts.

    Matches that contain a complete toxic string are excluded.
    """
    if not toxic_strings:
        return set()
    suffixes = {
        string[i:]
        for string in toxic_strings
        for i in range(len(string) - SHORTEST + 1)
    }
    suffix_table = np.array(sorted(suffixes), f"S{LONGEST_PHRASE + 1}")
    with broadcasting(sample.sparkSession, suffix_table) as suffixes_bc:
        ordinary_df = sample.where("NOT toxic")
        matches_df = map_chunks(
            ordinary_df,
            lambda rows: _match_suffix_prefixes(rows, suffixes_bc.value),
            "string binary",
            "text",
        )
        matches = [bytes(row.string) for row in matches_df.distinct().collect()]
    return {
        match
        for match in matches
        if not any(string in match for string in toxic_strings)
    }


def _count_occurrences(
    sample: DataFrame, extract: Callable[[pa.RecordBatch], list]
) -> DataFrame:
    """Count each ``string`` per class. ``holder`` is a hashed 64-bit mask of its toxic documents."""
    bit_index = pmod(F.hash("text"), lit(64))
    doc_mask = call_function("shiftleft", col("toxic").cast("long"), bit_index)
    occurrences = map_chunks(
        sample.withColumn("holder", doc_mask), extract, _OCCURRENCES_SCHEMA, "text"
    )
    deduplicated = occurrences.groupBy(*occurrences.drop("holder").columns).agg(
        bit_or("holder").alias("holder")
    )
    return deduplicated.groupBy("string", "own").agg(*_occurrence_aggregates())


def _occurrence_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    return [*sums, bit_or("holder").alias("holder")]


def _select_significant_strings(
    counts: DataFrame,
    base_rate: float,
    n_tests: int,
    selection: SelectionCriteria,
    known: Collection[bytes] = (),
) -> set[bytes]:
    """Select strings heavily overrepresented in toxic text, correcting for ``n_tests`` comparisons.

    Strings that contain a ``known`` string are skipped as redundant.
    """
    toxic = col("toxic")
    ordinary = col("ordinary")
    toxic_rate = toxic / (toxic + ordinary)
    ordinary_term = when(
        ordinary > 0, ordinary * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + ordinary_term
    rate_ratio = (toxic / base_rate) / ((ordinary + 0.5) / (1 - base_rate))
    is_significant = (
        (rate_ratio >= selection.least_rate_ratio)
        & (log_likelihood_ratio > math.log(n_tests + 1))
        & (bit_count("holder") >= selection.least_documents)
    )
    if known:
        is_new = ~col("string").cast("string").rlike(b"|".join(sorted(known)).decode())
        is_significant = when(is_significant, is_new)
    ranked = counts.where(is_significant).orderBy(log_likelihood_ratio.desc(), "string")
    return {bytes(row.string) for row in ranked.limit(selection.entries).collect()}


def _build_frequent_pair_bitmap(sample: DataFrame, min_count: float) -> np.ndarray:
    """Build a fixed-size bitmap of word bigrams seen at least ``min_count`` times in toxic text.

    Hash collisions add a few false positives. A phrase containing any other bigram cannot be
    significant, so most phrases can be pruned before counting.
    """

    def count_pairs(rows: pa.RecordBatch) -> tuple:
        return np.unique(
            _pair_slots(NormalizedText(rows["text"]).words.hashes()), return_counts=True
        )

    counts = map_chunks(
        sample.where("toxic"), count_pairs, "slot int, uses int", "text"
    )
    totals = counts.groupBy("slot").agg(F.sum("uses").alias("uses"))
    is_frequent = np.zeros(1 << _PAIR_SLOT_BITS, bool)
    is_frequent[totals.where(col("uses") >= min_count).toArrow()["slot"].to_numpy()] = (
        True
    )
    return is_frequent


def _pair_slots(word_hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes(word_hashes, 2) >> 64 - _PAIR_SLOT_BITS).astype(np.int32)


def _extract_piece_occurrences(
    rows: pa.RecordBatch, selection: SelectionCriteria
) -> list:
    """Extract space-padded words, splitting long ones into pieces that overlap by one fragment."""
    text = NormalizedText(rows["text"])
    boundaries = _find_piece_boundaries(text)
    word_stops = (
        text.offsets[np.searchsorted(text.offsets, boundaries[:-1], "right")] + 1
    )
    pieces = extract_substrings(
        text.data,
        boundaries[:-1],
        np.minimum(boundaries[1:] + LONGEST_FRAGMENT, word_stops),
    )
    dict_array = pieces.dictionary_encode()
    piece_indices = np.arange(len(pieces))
    hashes = hashes_of(to_python_list(dict_array.dictionary))[
        dict_array.indices.to_numpy()
    ]
    doc_indices = np.searchsorted(text.edges, boundaries[:-1], "right") - 1
    contexts = _hash_contexts(hashes, doc_indices, piece_indices, piece_indices + 1)
    return _build_occurrences(
        rows,
        pieces,
        np.diff(boundaries),
        contexts,
        doc_indices,
        selection.uses_per_document,
    )


def _find_piece_boundaries(text: NormalizedText) -> np.ndarray:
    """Return the start offset of each piece, followed by the end offset of the last.

    Boundaries are content-defined, so shifted copies are split the same way.
    """
    sizes = np.diff(text.offsets)
    is_long = sizes > _LONG_WORD_BYTES
    splits = concat_ranges(
        text.offsets[:-1][is_long] + SHORTEST, sizes[is_long] - SHORTEST
    )
    splits = splits[_is_utf8_char_start(text.data[splits])]
    if len(splits):
        splits = splits[
            ngram_hashes(text.data, SHORTEST)[splits - SHORTEST] >> 64 - _BOUNDARY_BITS
            == 0
        ]
    boundaries = np.sort(np.append(text.offsets, splits))
    n_pieces = np.append((np.diff(boundaries) - 1) // _MAX_PIECE_BYTES + 1, 1)
    return (
        np.repeat(boundaries, n_pieces)
        + concat_ranges(np.zeros_like(n_pieces), n_pieces) * _MAX_PIECE_BYTES
    )


def _extract_phrase_occurrences(
    rows: pa.RecordBatch, is_frequent: np.ndarray, selection: SelectionCriteria
) -> list:
    """Extract space-padded phrases that consist only of frequent bigrams."""
    text = NormalizedText(rows["text"])
    hashes = text.words.hashes()
    doc_indices = np.repeat(np.arange(len(rows)), text.words.counts)
    can_extend = is_frequent[_pair_slots(hashes)] & (
        doc_indices[:-1] == doc_indices[1:]
    )
    break_counts = lengths_to_offsets(
        np.pad(~can_extend, (0, selection.phrase_words), constant_values=True)
    )
    starts = np.flatnonzero(can_extend)[:, None]
    starts, stops = np.broadcast_arrays(
        starts, starts + np.arange(2, selection.phrase_words + 1)
    )
    is_contiguous = break_counts[stops - 1] == break_counts[starts]
    starts = starts[is_contiguous]
    stops = stops[is_contiguous]
    within_limit = text.offsets[stops] - text.offsets[starts] < LONGEST_PHRASE
    starts = starts[within_limit]
    stops = stops[within_limit]
    phrases = extract_substrings(
        text.data, text.offsets[starts], text.offsets[stops] + 1
    )
    contexts = _hash_contexts(hashes, doc_indices, starts, stops)
    prefix_lengths = np.zeros_like(starts)
    return _build_occurrences(
        rows,
        phrases,
        prefix_lengths,
        contexts,
        doc_indices[starts],
        selection.uses_per_document,
    )


def _hash_contexts(
    hashes: np.ndarray, doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash the left and right neighbours of each span of words or pieces, within its document."""
    hashes, doc_indices = np.pad(hashes, 1), np.pad(doc_indices, 1, constant_values=-1)
    left, right = (
        hashes[idx] * (doc_indices[idx] == doc_indices[stops])
        for idx in (starts, stops + 1)
    )
    return ((left + 3 * right) >> 33).astype(np.int32)


def _build_occurrences(
    rows: pa.RecordBatch,
    strings: pa.Array,
    prefix_lengths: np.ndarray,
    contexts: np.ndarray,
    doc_indices: np.ndarray,
    max_per_document: int,
) -> list:
    """Build output columns for each string's first ``max_per_document`` occurrences per document.

    ``prefix_lengths`` becomes ``own``: the number of leading bytes in which a fragment may start.
    """
    keys = doc_indices << 32 | strings.dictionary_encode().indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    selected = order[
        np.arange(len(order)) - np.searchsorted(keys[order], keys[order])
        < max_per_document
    ]
    toxic = (
        rows["toxic"]
        .to_numpy(zero_copy_only=False)
        .astype(np.int32)[doc_indices[selected]]
    )
    doc_masks = rows["holder"].take(doc_indices[selected])
    return [
        strings.take(selected),
        prefix_lengths[selected],
        contexts[selected],
        toxic,
        1 - toxic,
        doc_masks,
    ]


def _extract_fragments(pieces: pa.RecordBatch) -> list:
    """Extract character-aligned fragments starting in a piece's first ``own`` bytes, with counts."""
    data, offsets = flatten_bytes(pieces["string"])
    prefix_lengths = pieces["own"].to_numpy()
    is_boundary = np.append(_is_utf8_char_start(data), True)
    starts, piece_indices = concat_ranges(offsets[:-1], prefix_lengths), np.repeat(
        np.arange(len(pieces)), prefix_lengths
    )
    starts, piece_indices = (
        starts[is_boundary[starts]],
        piece_indices[is_boundary[starts]],
    )
    stops = starts[:, None] + np.arange(SHORTEST, LONGEST_FRAGMENT + 1)
    piece_ends = offsets[piece_indices + 1, None]
    at_boundary = is_boundary.take(stops, mode="clip")
    rows, columns = np.nonzero(
        (stops == piece_ends) | ((stops < piece_ends) & at_boundary)
    )
    counts = (
        pieces[name].take(piece_indices[rows])
        for name in ("toxic", "ordinary", "holder")
    )
    return [extract_substrings(data, starts[rows], stops[rows, columns]), *counts]


def _match_suffix_prefixes(rows: pa.RecordBatch, suffixes: np.ndarray) -> list:
    """Find prefixes of the sorted ``suffixes`` in the texts, dropping matches inside longer ones."""
    table = suffixes.view(np.uint8).reshape(len(suffixes), -1)
    text = NormalizedText(rows["text"])
    # Give each text its own trailing space, followed by a sentinel byte that terminates any match.
    data = np.insert(
        text.data, np.repeat(text.edges[1:], 2), np.tile([ord(" "), 1], len(rows))
    )
    windows = sliding_window_view(np.pad(data, (0, table.shape[1])), table.shape[1])
    prefix_hashes = ngram_hashes(table.ravel(), SHORTEST)[:: table.shape[1]]
    is_candidate = pc.is_in(
        pa.array(ngram_hashes(data, SHORTEST)), pa.array(prefix_hashes)
    )
    starts = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    windows = windows[starts]
    positions = np.searchsorted(suffixes, windows.view(suffixes.dtype).ravel())
    neighbours = (
        table[np.clip(positions + step, 0, len(table) - 1)] for step in (-1, 0)
    )
    stops = starts + np.maximum(
        *((neighbour != windows).argmax(axis=1) for neighbour in neighbours)
    )
    is_maximal = stops > np.maximum.accumulate(np.append(0, stops))[:-1]
    return [extract_substrings(data, starts[is_maximal], stops[is_maximal]).unique()]


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
