"""Vectorised run-length encoding for batches of bitmaps.

Runs of set and unset bits alternate, starting and ending with a run of set bits that may be empty.
Run lengths are varints: seven bits per byte, least significant first, with the high bit as the
continuation flag.
"""

import numpy as np
import pyarrow as pa

from tierwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

_BYTE_LIMITS = 1 << np.arange(7, 63, 7)


def compress(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Run-length encode ``mask`` into one bitmap per pair of consecutive ``offsets``."""
    starts, stops = find_true_runs(~mask, offsets)
    run_lengths = np.diff(np.sort(np.concatenate([starts, stops, offsets])))
    first_runs = 2 * np.searchsorted(starts, offsets) + np.arange(len(offsets))
    byte_counts = 1 + np.searchsorted(_BYTE_LIMITS, run_lengths, "right")
    shifted = np.repeat(run_lengths, byte_counts) >> 7 * _places(byte_counts)
    encoded = (shifted & 127 | (shifted > 127) << 7).astype(np.uint8)
    return to_binary_array(encoded, lengths_to_offsets(byte_counts)[first_runs])


def decompress(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode bitmaps into a flat boolean mask and offsets. Nulls are treated as empty."""
    encoded, offsets = flatten_bytes(bitmaps)
    varint_bounds = np.append(0, np.flatnonzero(encoded < 128) + 1)
    payloads = (encoded & 127).astype(np.int64) << 7 * _places(np.diff(varint_bounds))
    run_bounds = lengths_to_offsets(payloads)[varint_bounds]
    first_runs = np.searchsorted(varint_bounds, offsets)
    is_set = _places(np.diff(first_runs)) % 2 == 0
    return np.repeat(is_set, np.diff(run_bounds)), run_bounds[first_runs]


def _places(sizes: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros_like(sizes), sizes)
