"""Batches of texts stored as one contiguous UTF-8 byte array for vectorized processing with NumPy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailshelf.llm.arrays import lengths_to_bounds, concat_ranges, mix_bits

# Base of the polynomial hash. Any large odd number works.
HASH_BASE = 0x9E3779B97F4A7C15


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``block_bytes``. A longer text gets its own slice and is never split."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def build_byte_class_table(*patterns: bytes) -> np.ndarray:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""

    def classify_byte(byte: int) -> int:
        return next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )

    return np.array([classify_byte(byte) for byte in range(256)], np.uint8)


class ByteSpans(NamedTuple):
    """Byte ranges within a block, such as words. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock(NamedTuple):
    """Concatenated texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64))
        return pa.LargeStringArray.from_buffers(
            len(self.bounds) - 1, offsets, pa.py_buffer(self.data)
        )

    def runs(self, class_table: np.ndarray) -> ByteSpans:
        """Find the maximal runs of bytes with the same nonzero class within each text."""
        byte_classes = class_table[self.data]
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return ByteSpans(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, runs: ByteSpans) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each run's bytes."""
        lengths = runs.ends - runs.starts
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        terms = np.cumprod(np.full(lengths.max(initial=0), HASH_BASE, np.uint64))[
            positions
        ]
        positions += np.repeat(runs.starts, lengths)
        terms *= self.data[positions]
        return mix_bits(np.add.reduceat(terms, lengths_to_bounds(lengths)[:-1]))
