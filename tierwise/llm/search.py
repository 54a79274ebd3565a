"""Exact top-k inner product search using distributed histogram selection.

A block of queries is broadcast and scored against each partition of candidates. Tasks return score
histograms rather than raw scores. The merged histogram identifies the bin containing each query's
k-th score, and each further scan refines that bin until it is a single value. A final scan filters
on that threshold, so neither vectors nor lower scores are ever shuffled.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tierwise.llm.arrays import smallest_k_per_group
from tierwise.llm.tasks import ResultTable, broadcasting, map_partitions
from tierwise.llm.vectors import BLOCK_ROWS, Vectors, iter_blocks, compute_vector_stats
from tierwise.operators.ranking import top_per_group
from tierwise.sources.scratch import materialize, scratch_scope

_BIN_BITS = 8
_MAX_SCORES_PER_BATCH = 1 << 19


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`tierwise.llm.vectors.quantize`. The score
    is the integer inner product, with missing components treated as zero. It is exact over the full
    range of a long, and overflow fails the job. Ranks start at 1, with ties broken by lowest id.
    Candidates with the query's own id are excluded, and all others are returned if there are fewer
    than ``k``. Duplicate rows count separately. Either input may be empty, and other columns are
    ignored.

    Each broadcast block holds at most ``queries_per_block`` queries, or fewer for very wide
    vectors. Only one block is held at a time, and each appends its results to the same table in the
    shared checkpoint directory.
    """
    spark = queries.sparkSession
    results = ResultTable(spark, "query_id long, rank int, vec_id long, score long")
    with scratch_scope():
        # Each block scans the candidates several times and must see the same rows on every scan.
        candidates = materialize(candidates.select("vec_id", "vector"))
        _, _, max_norm = compute_vector_stats(candidates)
        for rows in iter_blocks(queries.select("vec_id", "vector"), queries_per_block):
            with broadcasting(spark, Vectors.of(rows)) as block:
                score_bound = math.ceil(block.value.greatest_norm * max_norm * 1.001)
                kth_scores = _find_kth_scores(
                    block, candidates, k, min(score_bound.bit_length() + 1, 64)
                )
                results.add(_rank_top_candidates(block, candidates, kth_scores, k))
    return results.read()


def _score_batches(
    queries: Vectors, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield candidate ids, a query-by-candidate score matrix and a validity mask for each chunk."""
    chunk_size = max(1, _MAX_SCORES_PER_BATCH // max(len(queries), queries.width))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            candidates = Vectors.of(batch.slice(start, chunk_size), queries.width)
            yield candidates.ids, *queries.scores(candidates)


def _find_kth_scores(
    block: Broadcast, candidates: DataFrame, k: int, range_bits: int
) -> np.ndarray:
    """Find each query's k-th score by narrowing a range of ``2**range_bits`` values around zero."""
    lower_bounds = np.full(len(block.value), -(1 << (range_bits - 1)))
    remaining_k = np.full(len(lower_bounds), k)
    while range_bits:
        bin_width_bits = max(range_bits - _BIN_BITS, 0)
        counts = _compute_score_histograms(
            block, candidates, lower_bounds, range_bits, bin_width_bits, remaining_k
        )
        counts_above = _counts_above(counts)
        kth_bins = ((counts > 0) & (counts_above < remaining_k[:, None])).argmax(axis=1)
        remaining_k = remaining_k - counts_above[np.arange(len(lower_bounds)), kth_bins]
        lower_bounds = lower_bounds + (kth_bins << bin_width_bits)
        range_bits = bin_width_bits
    return lower_bounds


def _compute_score_histograms(
    block: Broadcast,
    candidates: DataFrame,
    lower_bounds: np.ndarray,
    range_bits: int,
    bin_width_bits: int,
    remaining_k: np.ndarray,
) -> np.ndarray:
    """Compute a score histogram per query. Counts are exact from the k-th score's bin upwards."""
    shape = (len(lower_bounds), 1 << (range_bits - bin_width_bits))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(math.prod(shape), np.int64)
        row_offsets = np.arange(shape[0], dtype=np.uint64)[:, None] * shape[1]
        for _, scores, is_valid in _score_batches(block.value, batches):
            # A uint64 fits the distance between any two longs, and scores below the range wrap
            # around to large values that are filtered out.
            bins = np.subtract(scores, lower_bounds[:, None], out=scores).view(
                np.uint64
            )
            bins >>= bin_width_bits
            is_valid &= bins < shape[1]
            bins += row_offsets
            np.add.at(counts, bins[is_valid].view(np.int64), 1)
        # The global k-th score is at least this partition's, so lower bins can be dropped.
        is_needed = _counts_above(counts.reshape(shape)) < remaining_k[:, None]
        cells = np.flatnonzero(counts * is_needed.ravel())
        yield cells, counts[cells]

    partial_counts = map_partitions(
        candidates, count_partition, "cell long, scores long"
    )
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("scores").alias("scores")).toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[totals["cell"].to_numpy()] = totals["scores"].to_numpy()
    return counts


def _rank_top_candidates(
    block: Broadcast, candidates: DataFrame, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Rank the candidates that score at or above each query's k-th score.

    Any number of candidates can tie at that score, so each task keeps only ``k`` per query.
    """

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        top_matches = np.empty((3, 0), np.int64)
        for ids, scores, is_valid in _score_batches(block.value, batches):
            rows, columns = np.nonzero(is_valid & (scores >= kth_scores[:, None]))
            matches = [rows, ~scores[rows, columns], ids[columns]]
            top_matches = smallest_k_per_group(np.hstack([top_matches, matches]), k)
        rows, inverted_scores, ids = top_matches
        yield rows, block.value.ids[rows], ids, ~inverted_scores

    output_schema = "query long, query_id long, vec_id long, score long"
    partition_top_k = map_partitions(candidates, filter_partition, output_schema)
    ranked = top_per_group(partition_top_k, ["query"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _counts_above(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
