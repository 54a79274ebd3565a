"""Canonical, length-limited Huffman coding of token ids, with vectorized encoding and decoding."""

import numpy as np

from tierwise.llm.arrays import lengths_to_offsets, concat_ranges

MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` by package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit that fits them, up to {MAX_CODE_BITS}"
        )
    leaves = counts[used_ids].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths, with codes assigned by length, then by id.

    Each list of ids is byte-aligned and encoded most significant bit first. The bit offset of every
    ``block_ids``-th id is recorded as a checkpoint, so each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = np.asarray(lengths, np.int64)
        self.block_ids = block_ids
        self._bits = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        n_entries = 1 << (self._bits - self.lengths[used_ids])
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[used_ids] = lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        # The lookup tables return a code's id and length regardless of the bits that follow it.
        self._table_id = np.zeros(1 << self._bits, np.uint32)
        self._table_length = np.zeros(1 << self._bits, np.uint8)
        self._table_id[: n_entries.sum()] = np.repeat(used_ids, n_entries)
        self._table_length[: n_entries.sum()] = np.repeat(
            self.lengths[used_ids], n_entries
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Encode the id lists at ``offsets``; return (bytes, offsets), (checkpoints, offsets)."""
        ids = ids.astype(np.int64)
        counts = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        starts = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], counts
        )

        # A code starts in one 32-bit word and may extend into the next.
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        shifted = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        # A broadcast array has a copied dtype, making add.at several times slower without the view.
        np.add.at(word_pairs, starts >> 5, shifted.view(np.uint64))
        words = word_pairs >> 32
        words[1:] |= word_pairs[:-1] & 0xFFFFFFFF

        n_blocks = -(-counts // self.block_ids)
        list_starts = np.repeat(offsets[:-1], n_blocks)
        block_starts = (
            list_starts
            + concat_ranges(np.zeros_like(n_blocks), n_blocks) * self.block_ids
        )
        checkpoints = bit_offsets[block_starts] - bit_offsets[list_starts]
        return (words.astype(">u4").view(np.uint8), byte_offsets), (
            checkpoints,
            lengths_to_offsets(n_blocks),
        )

    def decode_blocks(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` ids from each bit offset in ``starts``, vectorized across blocks."""
        padded = np.concatenate([data, np.zeros(8 - len(data) % 4, np.uint8)])
        words = padded.view(">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        bit_pos = starts.astype(np.int64)
        ids = np.empty((counts.max(initial=0), len(starts)), np.uint32)
        for step_ids in ids:
            lookahead = word_pairs.take(bit_pos >> 5, mode="clip") << (
                bit_pos & 31
            ).view(np.uint64)
            table_idx = (lookahead >> (64 - self._bits)).view(np.int64)
            step_ids[:] = self._table_id[table_idx]
            bit_pos += self._table_length[table_idx]
        return ids.T[np.arange(len(ids)) < counts[:, None]]
