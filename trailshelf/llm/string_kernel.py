"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of landmarks.

Two words are similar if they share a three-byte subsequence, which need not be contiguous.
An inserted or deleted character therefore weakens a match instead of eliminating it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from trailshelf.llm.arrays import (
    look_up,
    owners,
    concat_ranges,
    reduce_segments,
    run_bounds,
)
from trailshelf.llm.text_blocks import TextBlock, iter_blocks

# Each skipped byte multiplies a subsequence's weight by DECAY. At most MAX_SKIPPED bytes may be skipped.
DECAY = 0.7
MAX_SKIPPED = 2
# Raising the normalised kernel to this power suppresses chance similarity and still gives a valid kernel.
DEGREE = 2

_WORD_BOUNDARY_BYTE = 0xFF
_WORD_BITS, _SKIP_BITS = 24, 2
_BLOCK_BYTES = 2048


def _subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse word vectors as ``subsequence, word, weight`` arrays, sorted by subsequence.

    Each word is padded with a boundary marker at both ends to capture prefixes and suffixes.
    """
    block = TextBlock.of(words)
    data = np.insert(
        block.data, np.repeat(block.bounds, 2)[1:-1], _WORD_BOUNDARY_BYTE
    ).astype(np.int64)
    byte_word_ids = owners(block.bounds + 2 * np.arange(len(block.bounds)))
    entries = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        starts = np.flatnonzero(byte_word_ids[:-last] == byte_word_ids[last:])
        subsequences = (
            data[starts] << 16 | data[starts + middle] << 8 | data[starts + last]
        )
        entries.append(
            (subsequences << _WORD_BITS | byte_word_ids[starts]) << _SKIP_BITS
            | last - 2
        )
    entries = np.sort(np.concatenate(entries))
    packed_keys = entries >> _SKIP_BITS
    skip_counts = entries & (1 << _SKIP_BITS) - 1
    key_bounds = run_bounds(packed_keys)
    weights = reduce_segments(
        np.add, (DECAY ** np.arange(MAX_SKIPPED + 1))[skip_counts], key_bounds
    )
    packed_keys = packed_keys[key_bounds[:-1]]
    word_ids = packed_keys & (1 << _WORD_BITS) - 1
    return (
        packed_keys >> _WORD_BITS,
        word_ids,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: list[str]):
        self.words = words
        subsequences, self._owners, self._weights = _subsequences(
            pa.array(words, pa.string())
        )
        self._bounds = run_bounds(subsequences)
        self._subsequences = subsequences[self._bounds[:-1]]

    def _kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        n_landmarks = len(self.words)
        yield np.empty((0, n_landmarks))
        for block in iter_blocks(words, _BLOCK_BYTES):
            subsequences, word_ids, weights = _subsequences(block)
            matched, positions = look_up(self._subsequences, subsequences)
            counts = self._bounds[positions + 1] - self._bounds[positions]
            postings = concat_ranges(self._bounds[positions], counts)
            flat_indices = (
                np.repeat(word_ids[matched] * n_landmarks, counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            yield np.bincount(flat_indices, products, len(block) * n_landmarks).reshape(
                len(block), n_landmarks
            ) ** DEGREE

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word, one column per landmark, and values from 0 to 1."""
        return np.vstack(list(self._kernel_blocks(words)))

    def weighted_kernel(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` block by block, in constant working memory."""
        return np.concatenate(
            [
                np.einsum("wl,l->w", values, coefficients)
                for values in self._kernel_blocks(words)
            ]
        )

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix that projects kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(pa.array(self.words, pa.string()))
        )
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
