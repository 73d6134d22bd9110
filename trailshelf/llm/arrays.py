"""NumPy helpers for ragged arrays, stored as contiguous segments of one flat array.

Segment ``i`` occupies ``bounds[i]:bounds[i + 1]`` of the flat array and may be empty.
"""

from __future__ import annotations

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each segment with ``ufunc``, using ``empty`` as the result for empty segments."""
    result = np.full(len(bounds) - 1, empty, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    result[non_empty] = ufunc.reduceat(values, bounds[non_empty])
    return result


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def look_up(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching ``query_keys`` and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, query_keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == query_keys[in_bounds]]
    return matched, positions[matched]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))
