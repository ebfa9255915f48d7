"""NumPy and Arrow helpers for ragged arrays.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_last_axis(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash of each integer vector along the last axis."""
    hashes = mix64(seeds.astype(np.uint64) + GOLDEN_GAMMA)
    for position in range(values.shape[-1]):
        hashes = mix64(hashes + values[..., position].astype(np.uint64))
    return hashes.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most ``max_weight``. An oversized row gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array containing each row's bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return to_numpy(list_array.flatten()).reshape(len(list_array), -1)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, zero-copy where possible."""
    return column.to_numpy(zero_copy_only=False)
