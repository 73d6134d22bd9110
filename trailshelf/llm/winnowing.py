"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): keep the minimum k-gram hash in each sliding window of words.

The minimum depends only on the window, so two texts that share a window share its fingerprint.
Adjacent windows usually select the same hash, which leaves about one fingerprint per four words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailshelf.llm.arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    mix_bits,
)
from trailshelf.llm.text_blocks import HASH_BASE, TextBlock, build_byte_class_table

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")


class WinnowedFingerprints(NamedTuple):
    """Fingerprints, each with the word span ``first:end`` covering the ``width``-word windows that selected it."""

    fingerprint: np.ndarray
    width: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def select(self, indexer: np.ndarray) -> WinnowedFingerprints:
        """Return the fingerprints selected by an index array or boolean mask."""
        return WinnowedFingerprints(*(field[indexer] for field in self))


class WordSequences:
    """The ASCII-lowercased words of a block of texts, indexed consecutively across the block."""

    def __init__(self, texts: pa.Array):
        self._block = TextBlock.of(pc.ascii_lower(texts))
        self._words = self._block.runs(_WORD_BYTES)
        self._hashes = self._block.hashes(self._words)
        self.bounds = self._words.bounds
        self.owners = owners(self.bounds)

    def winnow(self, width: int) -> WinnowedFingerprints:
        """Return the fingerprints of all ``width``-word windows. Identical k-grams in a window are interchangeable."""
        kgram_size = (width + 1) // 2
        kgram_hashes = self._hashes
        for offset in range(1, kgram_size):
            kgram_hashes = kgram_hashes[:-1] * HASH_BASE + self._hashes[offset:]
        min_hashes = kgram_hashes = mix_bits(kgram_hashes + width)
        for offset in range(1, width - kgram_size + 1):
            min_hashes = np.minimum(min_hashes[:-1], kgram_hashes[offset:])

        starts = np.flatnonzero(
            self.owners[: len(min_hashes)] == self.owners[width - 1 :]
        )
        fingerprints = min_hashes[starts]
        # Add the text index so that a run of identical fingerprints cannot cross a text boundary.
        runs = run_bounds(fingerprints + self.owners[starts].astype(np.uint64))
        first, last = runs[:-1], runs[1:] - 1
        return WinnowedFingerprints(
            fingerprints[first].view(np.int64),
            np.full(len(first), width),
            starts[first],
            starts[last] + width,
        )

    def passages(self, fingerprints: WinnowedFingerprints) -> pa.Array:
        """Return the words in each fingerprint's span, joined by single spaces."""
        word_counts = fingerprints.end - fingerprints.first
        word_idx = concat_ranges(fingerprints.first, word_counts)
        starts = self._words.starts[word_idx]
        lengths = self._words.ends[word_idx] - self._words.starts[word_idx]
        words = TextBlock(
            self._block.data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        ).to_arrow()
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                lengths_to_bounds(word_counts), words.cast(pa.string())
            ),
            " ",
        )
