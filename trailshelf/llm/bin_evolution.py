"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0.
Genes are whole bins, so that offspring can inherit well-filled bins intact.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# Maximum number of bins injected from the donor per crossover, and removed per mutation.
_INJECTED_BINS = 8
_REMOVED_BINS = 4
# Relative noise applied to item lengths to vary the item order across the initial population.
_INITIAL_POPULATION_NOISE = 0.15
_UNPLACED = -1


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self.fewest_bins = max(
            -(-int(self._lengths.sum()) // capacity),
            int((2 * self._lengths > capacity).sum()),
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing - _UNPLACED, self._lengths, 1)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: prefer fewer bins, then uneven loads, which make a bin easier to empty."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing and ``count - 1`` with perturbed orders."""
        empty_packing = np.full(len(self._lengths), _UNPLACED)
        noise_scales = np.linspace(0, _INITIAL_POPULATION_NOISE, count)
        noisy_lengths = (
            self._lengths * self._random.normal(1, scale, len(empty_packing))
            for scale in noise_scales
        )
        return [
            self._best_fit(empty_packing, np.argsort(-lengths, kind="stable"))
            for lengths in noisy_lengths
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, max_stalled: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to ``population_size`` packings, best first.

        Stops at the ``fewest_bins`` lower bound, or after ``max_stalled`` consecutive offspring
        fail to improve the best cost.
        """
        population = {self.cost(packing): packing for packing in packings}
        stalled = 0
        while stalled < max_stalled:
            ranked = sorted(population)[:population_size]
            if ranked[0][0] <= self.fewest_bins:
                break
            population = {cost: population[cost] for cost in ranked}
            rank_a, rank_b, donor_rank = self._random.integers(len(ranked), size=3)
            child = self.mutate(
                self.crossover(
                    population[ranked[min(rank_a, rank_b)]],
                    population[ranked[donor_rank]],
                )
            )
            child_cost = self.cost(child)
            population.setdefault(child_cost, child)
            stalled = 0 if child_cost < ranked[0] else stalled + 1
        return [population[cost] for cost in sorted(population)[:population_size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting donor bins that are fuller than their items' average bin in the receiver.

        Receiver bins that would duplicate an injected item are removed, and their remaining items
        are reinserted.
        """
        donor_loads = self.loads(donor)
        receiver_loads = self.loads(receiver)
        gains = donor_loads - np.bincount(
            donor, receiver_loads[receiver]
        ) / np.bincount(donor)
        candidates = np.flatnonzero(
            (gains > 0) & (donor_loads >= np.median(donor_loads))
        )
        selected = candidates[
            np.argsort(-gains[candidates] * self._random.random(len(candidates)))[
                :_INJECTED_BINS
            ]
        ]
        injected = np.isin(donor, selected)
        child = np.where(np.isin(receiver, receiver[injected]), _UNPLACED, receiver)
        child[injected] = len(receiver_loads) + donor[injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a random sample of bins, weighted by free space, and reinsert their items."""
        free_space = self._capacity - self.loads(packing)
        removed_bins = np.argsort(
            self._random.exponential(size=len(free_space)) / (free_space + 0.1)
        )[:_REMOVED_BINS]
        return self._repair(
            np.where(np.isin(packing, removed_bins), _UNPLACED, packing)
        )

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        self._trade_up(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        return self._best_fit(
            packing, unplaced[np.argsort(-self._lengths[unplaced], kind="stable")]
        )

    def _trade_up(self, packing: np.ndarray) -> None:
        """Repeatedly swap unplaced items with shorter placed ones where they fit. Modifies ``packing`` in place."""
        free_space = np.append(self._capacity - self.loads(packing), 0)
        placed = np.flatnonzero(free_space[packing] > 0)
        bins = packing[placed]
        placed_lengths = self._lengths[placed]
        for item in np.flatnonzero(packing == _UNPLACED):
            while True:
                load_delta = self._lengths[item] - placed_lengths
                free_after_swap = free_space[bins] - load_delta
                feasible = np.flatnonzero((load_delta > 0) & (free_after_swap >= 0))
                if not len(feasible):
                    break
                swap_idx = feasible[free_after_swap[feasible].argmin()]
                free_space[bins[swap_idx]], placed_lengths[swap_idx] = (
                    free_after_swap[swap_idx],
                    self._lengths[item],
                )
                packing[item], packing[placed[swap_idx]] = bins[swap_idx], _UNPLACED
                item, placed[swap_idx] = placed[swap_idx], item

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin it fits in, opening a new bin if there is none."""
        loads = self.loads(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        assignments = []
        for new_bin, length in enumerate(self._lengths[items].tolist(), len(loads)):
            best_idx = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (self._capacity, new_bin)
            )
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
