"""Byte-level prediction by partial matching (PPM) with static counts (method C with exclusion; Moffat, 1990).

An n-gram is packed into an integer: the lowest byte is the predicted symbol and the higher bytes
are its context, most recent first. Masking off the high bytes therefore truncates the context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trailshelf.llm.arrays import look_up, reduce_segments, run_bounds
from trailshelf.llm.text_blocks import TextBlock

# Pads the context before a text's first byte. This value never occurs in UTF-8.
START = 0xFF
# Longer n-grams would overflow a signed 64-bit integer.
MAX_ORDER = 6


def order_mask(order: int) -> int:
    """Return the bitmask for an n-gram with ``order`` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def byte_ngrams(block: TextBlock, order: int) -> np.ndarray:
    """Return one packed n-gram per byte, with the preceding ``order`` bytes of the same text as context."""
    ngrams = np.zeros((len(block.data), 8), np.uint8)
    ngrams[:, 0] = block.data
    text_starts = block.bounds[block.bounds < len(block.data)]
    shifted = block.data
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[text_starts] = START
        ngrams[:, lag] = shifted
    return ngrams.view("<i8").ravel()


class _Level(NamedTuple):
    """The sorted n-grams and sorted contexts of one order, with their counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count and distinct symbols before pruning, then the pruned count and retained symbols.
    totals: np.ndarray
    symbols: np.ndarray
    pruned_totals: np.ndarray
    kept_symbols: np.ndarray
    # Total count of a context's retained symbols at the next lower order, where they are excluded after an escape.
    shorter_totals: np.ndarray


class ContextTree:
    """Byte counts for one language, for every context length up to ``max_order``.

    Built from parallel arrays of context lengths, n-grams, counts, and the total count and number of
    distinct symbols of each n-gram's context before pruning. Contexts may be pruned to any depth,
    provided that the lower-order suffixes of every n-gram are also present.
    """

    def __init__(
        self,
        max_order: int,
        orders: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        symbols: np.ndarray,
    ):
        self.node_count = len(ngrams)
        self._levels: list[_Level] = []
        for order in range(max_order + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(ngrams[indices])]
            self._add_level(
                ngrams[indices], counts[indices], totals[indices], symbols[indices]
            )

    def _add_level(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        parent_counts = np.zeros_like(counts)
        if self._levels:
            parent = self._levels[-1]
            parent_counts = parent.counts[
                np.searchsorted(
                    parent.grams, ngrams & order_mask(len(self._levels) - 1)
                )
            ]
        bounds = run_bounds(ngrams >> 8)
        retained_totals, parent_totals = (
            reduce_segments(np.add, values, bounds)
            for values in (counts, parent_counts)
        )
        contexts, totals, symbols = (
            values[bounds[:-1]] for values in (ngrams >> 8, totals, symbols)
        )
        self._levels.append(
            _Level(
                ngrams,
                counts,
                contexts,
                totals,
                symbols,
                totals - retained_totals,
                np.diff(bounds),
                parent_totals,
            )
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's symbol given its context, including escapes.

        If a symbol is unseen in a context, the model escapes to the next lower order, with a weight of
        one per non-excluded symbol in that context. Those symbols are excluded at lower orders. Below
        order 0, the remaining byte values are uniformly distributed. Counts of pruned symbols are added
        to the escape weight, so pruning does not inflate the probabilities of the other symbols.
        """
        bits = np.zeros(len(ngrams))
        excluded_total, excluded_symbols = np.zeros((2, len(ngrams)), np.int64)
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self._levels))):
            truncated = ngrams[pending] & order_mask(order)
            context_hits, ctx_idx = look_up(level.contexts, truncated >> 8)
            active = pending[context_hits]
            weights = level.symbols[ctx_idx] - excluded_symbols[active]
            totals = level.totals[ctx_idx] - excluded_total[active] + weights
            weights += level.pruned_totals[ctx_idx]
            ngram_hits, ngram_idx = look_up(level.grams, truncated[context_hits])
            weights[ngram_hits] = level.counts[ngram_idx]
            # A context whose symbols are all excluded has zero weight, so its escape costs zero bits.
            bits[active] += np.log2(np.maximum(totals, 1) / np.maximum(weights, 1))
            excluded_total[active], excluded_symbols[active] = (
                level.shorter_totals[ctx_idx],
                level.kept_symbols[ctx_idx],
            )
            pending = np.delete(pending, context_hits[ngram_hits])
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits
