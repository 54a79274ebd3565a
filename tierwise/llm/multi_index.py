"""An inverted multi-index for exact top-k inner product search within score windows.

Each half of a vector is assigned to the nearest centroid in that half's codebook, and the two
centroids identify its *cell*. A half's contribution to a score is at most its centroid's, plus the
centroid's radius times the norm of the query's half. A heap enumerates the cells by the sum of
their two upper bounds: the multi-sequence algorithm (Babenko and Lempitsky, CVPR 2012). A window is
*certified* once the next bound falls below the score needed to enter its top k, and a query
terminates when all its windows are certified.

Queries are broadcast, so the indexed rows are not shuffled. Each task searches its partition one
bounded shard at a time and returns only the top k of each window. The codebooks affect how many
cells are visited, never the results.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tierwise.llm.arrays import smallest_k_per_group, lengths_to_offsets
from tierwise.llm.tasks import map_partitions, rebatch
from tierwise.llm.vectors import LONG, Vectors, compute_vector_stats, max_rows_per_block
from tierwise.operators.ranking import top_per_group
from tierwise.sources.scratch import materialize

CENTROIDS = 16
SAMPLE_ROWS = 8192

_K_MEANS_STEPS = 12
_SCORES_PER_BATCH = 1 << 18
_ROUNDING_MARGIN = 1e-9
_HALVES = ("first", "second")


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: Vectors, centroids: int) -> "Codebooks":
        """Fit the codebooks by running k-means on each half of the sample vectors."""
        halves = np.hsplit(sample.floats, [sample.width // 2])
        return cls(*(_k_means(half, centroids) for half in halves))

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def with_halves(self, vectors: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each codebook with its half of the vectors."""
        return zip(
            (self.first, self.second), np.hsplit(vectors.floats, [self.first.shape[1]])
        )

    def assign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add, for each half, the ``code`` of the nearest centroid and the ``distance`` to it."""
        for name, (centroids, half) in zip(
            _HALVES, self.with_halves(Vectors.of(batch, self.width))
        ):
            codes = _nearest_centroids(half, centroids)
            distances = np.linalg.norm(half - centroids[codes], axis=1)
            batch = batch.append_column(f"{name}_code", pa.array(codes, pa.int32()))
            batch = batch.append_column(f"{name}_distance", pa.array(distances))
        return batch


@dataclass(frozen=True)
class ScoreWindows:
    """A search request for the top ``count`` rows within each inclusive score range.

    ``lows`` and ``highs`` have one row per query and one column per window. Results must have the
    query's label if ``same_label``, and a different one otherwise. The query's own id is excluded.
    """

    queries: Vectors
    labels: pa.Array
    same_label: bool
    lows: np.ndarray
    highs: np.ndarray
    count: int


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks and a materialized table of all rows with their cell assignments."""

    codebooks: Codebooks
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        centroids: int = CENTROIDS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "MultiIndex":
        """Index every row (vec_id, label, vector) in ``centroids`` squared cells.

        The codebooks are fitted on a random sample of at most ``sample_rows`` rows.
        """
        vectors = vectors.select("vec_id", "label", "vector")
        n_rows, width, _ = compute_vector_stats(vectors)
        sample_size = min(sample_rows, max_rows_per_block(width))
        sample_table = (
            vectors.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)
            .limit(sample_size)
            .toArrow()
        )
        sample = pa.record_batch(
            [column.combine_chunks() for column in sample_table],
            sample_table.column_names,
        )
        codebooks = Codebooks.fit(Vectors.of(sample, width), centroids)

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for batch in rebatch(batches, max_rows_per_block(width)):
                yield codebooks.assign(batch).columns

        cell_fields = (f"{name}_code int, {name}_distance double" for name in _HALVES)
        assigned_df = map_partitions(
            vectors, assign_cells, ", ".join([vectors.schema.toDDL(), *cell_fields])
        )
        return cls(codebooks, materialize(assigned_df))

    def search(self, windows: Broadcast) -> DataFrame:
        """Return the top rows for each window of a broadcast :class:`ScoreWindows`.

        The result has ``query``, ``window``, ``vec_id``, ``score`` and ``rank``. Queries and
        windows are numbered from 0. Ranks start at 1, and ties go to the lower id.
        """
        codebooks = self.codebooks

        def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            top_k = WindowTopK(windows.value)
            for batch in rebatch(batches, max_rows_per_block(codebooks.width)):
                Shard(batch, codebooks, top_k).search()
            yield top_k.columns()

        output_schema = "query int, window int, vec_id long, score long"
        candidates_df = map_partitions(self.rows, search_partition, output_schema)
        order = [desc("score"), "vec_id"]
        return top_per_group(
            candidates_df, ["query", "window"], order, windows.value.count
        )


class WindowTopK:
    """Tracks each window's running top k rows, and the score and id a candidate must beat."""

    def __init__(self, windows: ScoreWindows):
        self.windows = windows
        self.rows_scored = 0
        self._floors = np.where(windows.lows <= windows.highs, windows.lows, LONG.max)
        self._last_ids = np.full(self._floors.shape, LONG.max)
        self._kept = np.empty((3, 0), np.int64)
        self._offered = []
        self._waiting = 0

    def needed(self) -> np.ndarray:
        """Return, per query, the minimum score that can still enter one of its windows."""
        self._settle()
        return self._floors.min(axis=1)

    def offer(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Add eligible candidates from a score matrix with a row per query and a column per id."""
        self.rows_scored += scores.size
        min_scores = self._floors[queries].min(axis=1, keepdims=True)
        rows, columns = np.nonzero(eligible & (scores >= min_scores))
        queries = queries[rows]
        ids = ids[columns, None]
        scores = scores[rows, columns, None]
        thresholds = self._floors[queries]
        qualifies = (scores > thresholds) | (
            (scores == thresholds) & (ids <= self._last_ids[queries])
        )
        rows, windows = np.nonzero(qualifies & (scores <= self.windows.highs[queries]))
        window_ids = np.ravel_multi_index((queries[rows], windows), self._floors.shape)
        self._offered.append([window_ids, ~scores[rows, 0], ids[rows, 0]])
        self._waiting += len(rows)
        if self._waiting > _SCORES_PER_BATCH:
            self._settle()

    def columns(self) -> tuple[np.ndarray, ...]:
        """Return the query, window, id and score of each top-k row."""
        self._settle()
        window_ids, inverted_scores, ids = self._kept
        return *np.unravel_index(window_ids, self._floors.shape), ids, ~inverted_scores

    def _settle(self) -> None:
        if self._waiting:
            candidates = np.hstack([self._kept, *self._offered])
            self._kept = smallest_k_per_group(candidates, self.windows.count)
            ranks = np.arange(self._kept.shape[1]) - np.searchsorted(
                self._kept[0], self._kept[0]
            )
            full_windows, inverted_scores, ids = self._kept[
                :, ranks == self.windows.count - 1
            ]
            self._floors.flat[full_windows], self._last_ids.flat[full_windows] = (
                ~inverted_scores,
                ids,
            )
        self._offered, self._waiting = [], 0


class Shard:
    """A batch of indexed rows as one inverted list per cell. Radii cover only these rows."""

    def __init__(self, batch: pa.RecordBatch, codebooks: Codebooks, top_k: WindowTopK):
        self._rows = batch.sort_by([(f"{name}_code", "ascending") for name in _HALVES])
        self._codebooks = codebooks
        self._leaders = top_k
        self._windows = top_k.windows
        self._vectors = Vectors.of(self._rows, codebooks.width)
        self._codes = [self._rows[f"{name}_code"].to_numpy() for name in _HALVES]
        shape = len(codebooks.first), len(codebooks.second)
        cells = np.ravel_multi_index(self._codes, shape)
        self._cell_bounds = lengths_to_offsets(
            np.bincount(cells, minlength=shape[0] * shape[1])
        ).tolist()
        unique_labels = self._windows.labels.unique()
        self._query_labels = pc.index_in(self._windows.labels, unique_labels).to_numpy()
        self._labels = (
            pc.index_in(self._rows["label"], unique_labels).fill_null(-1).to_numpy()
        )

    def search(self) -> None:
        """Probe each query's cells in doubling strides, batching the queries that share a cell."""
        cell_iters = dict(enumerate(map(self._cells_by_bound, *self._half_bounds())))
        stride = 1
        while cell_iters:
            min_scores, queries_by_cell = self._leaders.needed().tolist(), defaultdict(
                list
            )
            for query, cell_iter in list(cell_iters.items()):
                cells = [
                    cell
                    for bound, cell in islice(cell_iter, stride)
                    if bound >= min_scores[query]
                ]
                for cell in cells:
                    queries_by_cell[cell].append(query)
                if len(cells) < stride:
                    del cell_iters[query]
            for cell, queries in queries_by_cell.items():
                self._visit(cell, np.array(queries))
            stride *= 2

    def _half_bounds(self) -> Iterator[Iterator[tuple[list[float], list[int]]]]:
        """Yield the upper bounds and codes in use per half and query, by descending bound."""
        halves = self._codebooks.with_halves(self._windows.queries)
        for name, codes, (centroids, queries) in zip(_HALVES, self._codes, halves):
            radii = np.zeros(len(centroids))
            used_codes = np.unique(codes)
            np.maximum.at(radii, codes, self._rows[f"{name}_distance"].to_numpy())
            radii += _ROUNDING_MARGIN * (radii + np.linalg.norm(centroids, axis=1))
            query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
            bounds = queries @ centroids[used_codes].T + query_norms * radii[used_codes]
            order = np.argsort(-bounds, axis=1)
            yield zip(
                np.take_along_axis(bounds, order, axis=1).tolist(),
                used_codes[order].tolist(),
            )

    def _cells_by_bound(
        self, first: tuple, second: tuple
    ) -> Iterator[tuple[float, int]]:
        (first_bounds, first_codes), (second_bounds, second_codes) = first, second
        row_size = len(self._codebooks.second)
        for bound, i, j in multi_sequence(first_bounds, second_bounds):
            yield bound, first_codes[i] * row_size + second_codes[j]

    def _visit(self, cell: int, query_indices: np.ndarray) -> None:
        start, stop = self._cell_bounds[cell : cell + 2]
        batch_size = max(1, _SCORES_PER_BATCH // len(query_indices))
        for batch_start in range(start, stop, batch_size):
            row_slice = slice(batch_start, min(batch_start + batch_size, stop))
            scores, ids_differ = self._windows.queries[query_indices].scores(
                self._vectors[row_slice]
            )
            labels_match = (
                self._query_labels[query_indices, None] == self._labels[row_slice]
            )
            eligible = ids_differ & (labels_match == self._windows.same_label)
            self._leaders.offer(
                query_indices, self._vectors.ids[row_slice], scores, eligible
            )


def multi_sequence(
    first: Sequence[float], second: Sequence[float]
) -> Iterator[tuple[float, int, int]]:
    """Yield all pairwise sums of two descending sequences, largest first, with their indices."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        negated_sum, i, j = heapq.heappop(heap)
        yield -negated_sum, i, j
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run k-means with farthest-first initialization, since the farthest point sets a radius."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    seeds = []
    distances = np.full(len(points), np.inf)
    while len(seeds) < k and distances.max() > 0:
        seeds.append(points[distances.argmax()])
        distances = np.minimum(distances, np.linalg.norm(points - seeds[-1], axis=1))
    centroids = np.array(seeds)
    for _ in range(_K_MEANS_STEPS):
        codes = _nearest_centroids(points, centroids)
        centroids = np.array(
            [points[codes == code].mean(axis=0) for code in np.unique(codes)]
        )
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
