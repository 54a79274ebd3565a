"""Top-k inner product search over sparse, non-negative integer vectors, bucketed by norm.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Vectors are processed in
descending norm order, and each query tracks a *threshold*: its k-th best score so far.

1. By Cauchy-Schwarz, no score exceeds the product of the two norms. If a query's threshold exceeds
   that bound for a bucket's largest norm, the query skips this bucket and all later ones.
2. Within a bucket, only a query's *focus* coordinates are looked up. The rest are bounded by the
   bucket's per-coordinate maximum and by each vector's residual norm outside the focus set.
3. Candidates that can still reach the threshold are scored exactly, using integer arithmetic.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tierwise.llm.arrays import smallest_k_per_group, lengths_to_offsets, concat_ranges

# Norms within a bucket differ by less than this factor.
_LENGTH_RATIO = 1.25

# Coordinates are excluded from the focus set while their upper bounds sum to less than this
# fraction of the threshold.
_UNFOCUSED_SHARE = 0.5

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR layout.

    Vector ``v`` is the slice ``bounds[v]:bounds[v + 1]`` of ``coordinates`` and ``values``.
    """

    coordinates: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def between(self, start: int, stop: int) -> "SparseVectors":
        entries = slice(self.bounds[start], self.bounds[stop])
        offsets = self.bounds[start : stop + 1] - entries.start
        return SparseVectors(self.coordinates[entries], self.values[entries], offsets)

    def holders(self) -> np.ndarray:
        """Return the vector index of each stored value."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def lengths(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(self.holders(), self.values.astype(float) ** 2, len(self))
        )


class TopKSearch:
    """Find each query's top ``k`` vectors with a positive score, breaking ties by lowest id."""

    def __init__(self, queries: SparseVectors, dimensions: int, k: int):
        self.pairs_filtered = self.pairs_scored = 0
        self._queries = [
            queries.between(*span) for span in pairwise(range(len(queries) + 1))
        ]
        self._lengths = queries.lengths() * (1 + _ROUNDING_MARGIN)
        self._dimensions, self._k = dimensions, k
        self._floors = np.ones(len(queries), np.int64)
        self._kept = np.empty((3, 0), np.int64)

    def run(
        self, batches: Iterable[tuple[np.ndarray, SparseVectors]]
    ) -> Sequence[np.ndarray]:
        """Return the query indices, vector ids and scores of the top matches.

        ``batches`` must yield ``(ids, vectors)`` pairs in descending norm order.
        """
        for ids, vectors, norms in _bucket_by_norm(batches):
            active_queries = np.flatnonzero(self._lengths * norms[0] >= self._floors)
            if not len(active_queries):
                break
            self._visit(
                ids, _Bucket(vectors, norms, self._dimensions), active_queries.tolist()
            )
        query_indices, inverted_scores, ids = self._kept
        return query_indices, ids, ~inverted_scores

    def _visit(self, ids: np.ndarray, bucket: "_Bucket", queries: list[int]) -> None:
        matches = [self._kept]
        for query_index in queries:
            query = self._queries[query_index]
            threshold = self._floors[query_index]
            candidates = bucket.survivors(query, threshold, self._k)
            scores = bucket.scores(query, candidates)
            scored = np.array(
                [np.full(len(scores), query_index), ~scores, ids[candidates]]
            )
            matches.append(
                smallest_k_per_group(scored[:, scores >= threshold], self._k)
            )
            self.pairs_filtered += len(ids)
            self.pairs_scored += len(candidates)
        self._kept = smallest_k_per_group(np.hstack(matches), self._k)
        counts = np.bincount(self._kept[0], minlength=len(self._floors))
        has_k_matches = counts == self._k
        self._floors[has_k_matches] = ~self._kept[
            1, np.cumsum(counts)[has_k_matches] - 1
        ]


def _bucket_by_norm(
    batches: Iterable[tuple[np.ndarray, SparseVectors]],
) -> Iterator[tuple]:
    """Yield the ids, vectors and norms of each bucket."""
    for ids, vectors in batches:
        norms = vectors.lengths()
        bucket_ids = np.log1p(norms) // np.log(_LENGTH_RATIO)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(ids)]
        ):
            yield ids[start:stop], vectors.between(start, stop), norms[start:stop]


class _Bucket:
    """Vectors of similar norm, with an inverted index from coordinate to vectors."""

    def __init__(self, vectors: SparseVectors, norms: np.ndarray, dimensions: int):
        self._vectors = vectors
        self._squares = norms**2 * (1 + _ROUNDING_MARGIN)
        sort_keys = vectors.coordinates.astype(np.min_scalar_type(dimensions))
        order = np.argsort(sort_keys, kind="stable")
        self._holders = vectors.holders()[order]
        self._values = vectors.values[order].astype(float)
        self._sizes = np.bincount(vectors.coordinates, minlength=dimensions)
        self._starts, present = lengths_to_offsets(self._sizes)[:-1], self._sizes > 0
        self._ceilings = np.zeros(dimensions)
        self._ceilings[present] = np.maximum.reduceat(
            self._values, self._starts[present]
        )

    def survivors(self, query: SparseVectors, threshold: int, k: int) -> np.ndarray:
        """Return the indices of vectors that may reach ``threshold`` and the bucket's top ``k``."""
        present = self._sizes[query.coordinates] > 0
        coordinates = query.coordinates[present]
        weights = query.values[present].astype(float)
        upper_bounds = weights * self._ceilings[coordinates]
        sizes = self._sizes[coordinates]
        order = np.argsort(upper_bounds / sizes)
        n_skipped = np.searchsorted(
            np.cumsum(upper_bounds[order]), threshold * _UNFOCUSED_SHARE
        )
        skipped = order[:n_skipped]
        focus = order[n_skipped:]

        postings = concat_ranges(self._starts[coordinates[focus]], sizes[focus])
        rows = self._holders[postings]
        values = self._values[postings]
        count = len(self._vectors)
        partial_scores = np.bincount(
            rows, values * np.repeat(weights[focus], sizes[focus]), count
        )
        residual_sq_norms = np.maximum(
            self._squares - np.bincount(rows, values**2, count), 0
        )
        norm_bounds = np.sqrt(residual_sq_norms * (weights[skipped] @ weights[skipped]))
        if count > k:
            threshold = max(threshold, np.partition(partial_scores, -k)[-k])
        max_scores = partial_scores + np.minimum(
            norm_bounds, upper_bounds[skipped].sum()
        )
        return np.flatnonzero(max_scores * (1 + _ROUNDING_MARGIN) >= threshold)

    def scores(self, query: SparseVectors, indices: np.ndarray) -> np.ndarray:
        """Compute the exact inner products of ``query`` with the vectors at ``indices``."""
        weights = np.zeros(len(self._sizes), np.int64)
        weights[query.coordinates] = query.values
        starts = self._vectors.bounds[indices]
        sizes = self._vectors.bounds[indices + 1] - starts
        positions = concat_ranges(starts, sizes)
        products = (
            weights[self._vectors.coordinates[positions]]
            * self._vectors.values[positions]
        )
        return np.diff(lengths_to_offsets(products)[lengths_to_offsets(sizes)])
