"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A window's *minimiser* is the lowest hash among its word n-grams, so identical windows have the same
minimiser. Consecutive windows usually share one, and each such *run* is shuffled to the minimiser's
bucket as a single packed string. Within a bucket, windows are sorted and counted by their text;
hashes are only used for partitioning.

A first pass counts only the hashes to identify two special cases:

- A minimiser that occurs once guarantees that its windows are unique, so most text is never
  shuffled to a bucket.
- A skewed (``crowded``) minimiser, caused by boilerplate, would overload its bucket. Its strings
  are deduplicated before the shuffle, then counted per window across the whole cluster.

Buckets report unique windows rather than duplicates. A unique window has a single source row, whose
position is preserved by aggregation, so counts never need a high-fanout join back to the sources.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, octet_length, struct

from tierwise.llm.arrays import (
    coverage_depth,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tierwise.llm.documents import ROW_KEY, pack_with_row_key, text_column, unpack_rows
from tierwise.llm.tasks import CHUNK_BYTES, map_chunks, with_computed_columns
from tierwise.llm.words import Words, ngram_hashes
from tierwise.operators.joins import splittable_join, union_all
from tierwise.sources.scratch import keeps_only_result, materialize, releasing_shuffles

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
BUCKET_RUNS = 2048

_POSITION_SCHEMA = "row_id long, row_hash long, first int"
_PACKED_RUN_SCHEMA = f"{_POSITION_SCHEMA}, minimiser long, packed binary, copies long"


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Add ``kept_text``: the text without any words covered by a duplicated window.

    Words are split on ASCII whitespace and compared without normalisation. A window is ``window``
    consecutive words. Every occurrence of a duplicated window is removed, including repeats within
    one document. ``n_words`` and ``n_removed`` are word counts. ``bucket_runs`` limits the bucket
    size and does not affect the result.

    Text with nothing to remove, including null text, is returned unchanged. Duplicate rows count as
    repeats of each other's windows, and ids may be null or non-unique. Empty input produces an
    empty result. Other columns pass through, unless an output column has the same name. Very long
    texts are processed whole and need a few dozen times their size in memory.
    """
    rows = pack_with_row_key(documents)
    with releasing_shuffles(documents.sparkSession):
        candidates = _find_candidate_runs(rows, window, bucket_runs)
    spans = union_all(
        [
            candidates.select(*ROW_KEY, "first", "windows", lit(False).alias("unique")),
            _find_unique_bucketed_windows(rows, candidates, window).withColumn(
                "unique", lit(True)
            ),
            _find_unique_skewed_windows(rows, candidates, window).withColumn(
                "unique", lit(True)
            ),
        ]
    )
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        collect_list(struct("first", "windows", "unique")).alias("spans")
    )
    cleaned = with_computed_columns(
        splittable_join(rows, spans_by_row, ROW_KEY, "left"),
        partial(_remove_duplicate_windows, window=window),
        [text_column("row.text"), "spans"],
        "n_words long, n_removed long, rest binary",
    )
    kept_text = coalesce(text_column("rest"), text_column("row.text"))
    return unpack_rows(
        cleaned, n_words=col("n_words"), n_removed=col("n_removed"), kept_text=kept_text
    )


@keeps_only_result
def _find_candidate_runs(rows: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    """Find runs whose minimiser occurs more than once, flagging skewed ones as ``crowded``."""
    texts = rows.select(*ROW_KEY, text_column("row.text").alias("text"))
    output_schema = f"{_POSITION_SCHEMA}, windows int, minimiser long, occurrences int"
    runs = materialize(
        map_chunks(texts, partial(_find_runs, window=window), output_schema, "text")
    )
    repeated_minimisers = (
        runs.groupBy("minimiser")
        .agg(F.sum("occurrences").alias("total"))
        .where(col("total") > 1)
        .select("minimiser", (col("total") > bucket_runs).alias("crowded"))
    )
    candidates = splittable_join(runs, repeated_minimisers, "minimiser")
    return candidates.select(
        *ROW_KEY, "first", "windows", "minimiser", "crowded"
    ).distinct()


def _find_unique_bucketed_windows(
    rows: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    packed_runs = _build_packed_runs(rows, candidates.where(~col("crowded")), window)
    buckets = (
        _deduplicate_packed_runs(packed_runs.repartition("minimiser"))
        .groupBy("minimiser")
        .agg(
            collect_list(struct(*ROW_KEY, "first", "packed", "copies")).alias("runs"),
            F.sum(octet_length("packed")).alias("size"),
            F.min("copies").alias("fewest_copies"),
        )
        .where(col("fewest_copies") == 1)
    )
    find_spans = partial(_find_unique_spans, window=window)
    return map_chunks(
        buckets,
        find_spans,
        f"{_POSITION_SCHEMA}, windows int",
        "size",
        CHUNK_BYTES // 2,
    )


def _find_unique_skewed_windows(
    rows: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    distinct_runs = _deduplicate_packed_runs(
        _build_packed_runs(rows, candidates.where("crowded"), window)
    )
    unpack = partial(_unpack_runs, window=window)
    windows = _deduplicate_packed_runs(
        map_chunks(
            distinct_runs, unpack, _PACKED_RUN_SCHEMA, "packed", CHUNK_BYTES // 2
        )
    )
    return windows.where(col("copies") == 1).select(
        *ROW_KEY, "first", lit(1).alias("windows")
    )


def _build_packed_runs(rows: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Extract each run's text. Full rows are joined so that all joins reuse the same shuffle."""
    runs_by_row = runs.groupBy(*ROW_KEY).agg(
        collect_list(struct("first", "windows", "minimiser")).alias("runs")
    )
    joined = splittable_join(rows, runs_by_row, ROW_KEY)
    with_size = joined.withColumn("size", octet_length(text_column("row.text")))
    return map_chunks(
        with_size, partial(_pack_runs, window=window), _PACKED_RUN_SCHEMA, "size"
    )


def _deduplicate_packed_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate packed strings and sum ``copies``. The position is only valid for single copies."""
    position_aggs = (F.min(name).alias(name) for name in [*ROW_KEY, "first"])
    return runs.groupBy("minimiser", "packed").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _find_runs(piece: pa.RecordBatch, window: int) -> list:
    words = Words(piece["text"])
    ngram_size = min(MINIMISER_WORDS, (window + 1) // 2)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    ngrams_per_window = window - ngram_size + 1
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    minimisers = _sliding_minimum(hashes, ngrams_per_window)[starts]

    is_run_start = np.isin(starts, words.bounds, kind="table")
    is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
    # Cap the run length to bound the packed string size. Only periodic text exceeds the cap.
    index = np.arange(len(starts))
    is_run_start |= (
        index - np.maximum.accumulate(index * is_run_start)
    ) % ngrams_per_window == 0
    run_offsets = np.flatnonzero(is_run_start)
    run_starts = starts[run_offsets]
    minimisers = minimisers[run_offsets]
    n_windows = np.diff(run_offsets, append=len(starts))

    n_ngrams = n_windows + ngrams_per_window - 1
    is_minimiser = hashes[concat_ranges(run_starts, n_ngrams)] == np.repeat(
        minimisers, n_ngrams
    )
    occurrences = np.diff(
        lengths_to_offsets(is_minimiser)[lengths_to_offsets(n_ngrams)]
    )
    text_indices = words.text_of(run_starts)
    position_columns = _places(
        piece, text_indices, run_starts - words.bounds[text_indices]
    )
    return [*position_columns, n_windows, minimisers.view(np.int64), occurrences]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pack_runs(piece: pa.RecordBatch, window: int) -> list:
    words = Words(piece["row"].field("text"))
    runs, offsets = flatten_lists(piece["runs"])
    starts, n_windows, minimisers = (field.to_numpy() for field in runs.flatten())
    text_indices = np.repeat(np.arange(len(piece)), np.diff(offsets))
    packed = _extract_passages(
        words, words.bounds[text_indices] + starts, n_windows + window - 1
    )
    return [
        *_places(piece, text_indices, starts),
        minimisers,
        packed,
        np.ones(len(runs), np.int64),
    ]


def _unpack_runs(runs: pa.RecordBatch, window: int) -> list:
    windows, run_indices, starts = _extract_windows(runs, window)
    metadata = runs.select(["minimiser", "copies"]).take(run_indices)
    return [
        *_places(runs, run_indices, starts),
        metadata["minimiser"],
        windows,
        metadata["copies"],
    ]


def _find_unique_spans(buckets: pa.RecordBatch, window: int) -> list:
    """Find spans of unique windows.

    Identical windows always share a bucket, so multiple buckets can be sorted together.
    """
    runs = pa.RecordBatch.from_struct_array(buckets["runs"].flatten())
    windows, run_indices, window_starts = _extract_windows(runs, window)
    ranks = pc.rank(windows, tiebreaker="dense").to_numpy().astype(np.int64)
    counts = np.bincount(ranks, runs["copies"].to_numpy()[run_indices])
    starts, stops = find_true_runs(
        counts[ranks] == 1, np.flatnonzero(np.diff(run_indices)) + 1
    )
    return [*_places(runs, run_indices[starts], window_starts[starts]), stops - starts]


def _extract_windows(
    runs: pa.RecordBatch, window: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each window's text, run index and starting word offset in its document."""
    words = Words(runs["packed"])
    n_windows = words.counts - window + 1
    windows = _extract_passages(
        words, concat_ranges(words.bounds[:-1], n_windows), window
    )
    run_indices = np.repeat(np.arange(len(runs)), n_windows)
    return windows, run_indices, concat_ranges(runs["first"].to_numpy(), n_windows)


def _extract_passages(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    spaced_text, offsets = words.spaced()
    spans = zip(offsets[starts].tolist(), offsets[starts + lengths].tolist())
    return pa.array(
        [spaced_text[start:stop] for start, stop in spans], pa.large_binary()
    )


def _places(piece: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray) -> list:
    return [*piece.select(ROW_KEY).take(rows).columns, starts]


def _remove_duplicate_windows(
    texts: pa.Array, span_lists: pa.Array, window: int
) -> list:
    words = Words(texts)
    spans, offsets = flatten_lists(span_lists)
    local_starts, n_windows, is_unique = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    starts = local_starts + np.repeat(words.bounds[:-1], np.diff(offsets))
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[concat_ranges(starts[~is_unique], n_windows[~is_unique])] = True
    is_duplicate[concat_ranges(starts[is_unique], n_windows[is_unique])] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    is_removed = (
        coverage_depth(duplicate_starts, duplicate_starts + window, len(words)) > 0
    )
    return [words.counts, words.count_per_text(is_removed), words.without(is_removed)]
