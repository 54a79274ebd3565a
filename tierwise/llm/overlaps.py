"""Task-local helpers for set intersection sizes and connected components."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierwise.llm.arrays import flatten_lists, concat_ranges, batch_slices

_COLUMNS_PER_BATCH = 2048
_COOCCURRENCES_PER_BATCH = 1 << 20

# Values shared by more than this fraction of all pairs are cheaper to count with a matrix product.
_DENSE_SHARE = 1 / 256


class Sets(NamedTuple):
    """An inverted index of ``count`` sets: sorted ``values``, with set indices in ``holders``."""

    values: np.ndarray
    holders: np.ndarray
    count: int

    @classmethod
    def of(cls, lists: pa.Array) -> "Sets":
        values, offsets = flatten_lists(lists)
        values = values.to_numpy()
        set_indices = np.repeat(np.arange(len(lists)), np.diff(offsets))
        order = np.argsort(values)
        return cls(values[order], set_indices[order], len(lists))

    def find(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's start offset in ``values`` and the number of sets containing it."""
        starts = np.searchsorted(self.values, targets)
        return starts, np.searchsorted(self.values, targets, "right") - starts

    def matrix(self, columns: np.ndarray, dtype: type) -> np.ndarray:
        """Build a set-by-value membership matrix, zero-padded to a multiple of 64 columns."""
        starts, counts = self.find(columns)
        membership = np.zeros((self.count, -(-len(columns) // 64) * 64), dtype)
        membership[
            self.holders[concat_ranges(starts, counts)],
            np.repeat(np.arange(len(columns)), counts),
        ] = 1
        return membership


def pairwise_overlap_counts(
    sets: Sets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets. A pair's two indices must differ."""
    shared_values = np.unique(sets.values[1:][sets.values[1:] == sets.values[:-1]])
    overlaps = np.zeros(len(left), np.int64)
    for start in range(0, len(shared_values), _COLUMNS_PER_BATCH):
        membership = sets.matrix(
            shared_values[start : start + _COLUMNS_PER_BATCH], bool
        )
        for bits in np.packbits(membership, axis=1).view(np.uint64).T:
            overlaps += np.bitwise_count(bits[left] & bits[right])
    return overlaps


def overlap_matrix(left: Sets, right: Sets) -> np.ndarray:
    """Return the intersection size of every set in ``left`` with every set in ``right``."""
    starts, counts = right.find(left.values)
    is_dense = (
        counts * left.find(left.values)[1] > _DENSE_SHARE * left.count * right.count
    )
    overlaps = np.zeros((left.count, right.count))
    sparse_indices = np.flatnonzero(~is_dense)
    dense_values = np.unique(left.values[is_dense])
    for batch in map(
        sparse_indices.__getitem__,
        batch_slices(counts[sparse_indices], _COOCCURRENCES_PER_BATCH),
    ):
        cells = np.repeat(left.holders[batch] * right.count, counts[batch])
        cells += right.holders[concat_ranges(starts[batch], counts[batch])]
        np.add.at(overlaps.reshape(-1), cells, 1.0)
    for start in range(0, len(dense_values), _COLUMNS_PER_BATCH):
        columns = dense_values[start : start + _COLUMNS_PER_BATCH]
        overlaps += (
            left.matrix(columns, np.float32) @ right.matrix(columns, np.float32).T
        )
    return overlaps


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by edges from ``src`` to ``dst`` and return the new roots.

    A node's root is the lowest node in its connected component.
    """
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
