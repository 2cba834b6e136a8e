"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing assigns each item a bin ID. Genes are whole bins, because a well-filled bin is worth
inheriting regardless of its ID. Items are ordered by descending size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNASSIGNED_BIN = -1
MAX_INJECTED_BINS = 12
MUTATION_RATE = 0.5


@dataclass(frozen=True, eq=False)
class Packing:
    """A candidate solution: the bin ID of each item and the used capacity of each bin."""

    bins: np.ndarray
    fills: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key favouring fewer bins, then uneven fills, which help eliminate the emptiest bin."""
        return len(self.fills), -int(self.fills @ self.fills)


class Island:
    """A population of packings of the same items. Deterministic for a given seed and members."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self.sizes, self.capacity = sizes, capacity
        self.random = np.random.default_rng(seed)

    def packing(self, bins: np.ndarray) -> Packing:
        return Packing(bins, np.bincount(bins, self.sizes).astype(np.int64))

    def founders(self, population_size: int) -> list[Packing]:
        """Seed the population with best-fit decreasing, as a quality floor, and noisy variants."""
        initial_bins = np.full(len(self.sizes), UNASSIGNED_BIN, np.int32)
        return [
            self.best_fit(initial_bins, blur=0.2 * bool(i))
            for i in range(population_size)
        ]

    def evolve(
        self, members: list[Packing], population_size: int, generations: int
    ) -> list[Packing]:
        """Evolve the population and return the fittest distinct packings, best first."""
        members = self._fittest(members, population_size)
        for _ in range(generations):
            if np.count_nonzero(members[0].fills < self.capacity) <= 1:
                break
            offspring = [self._child(members) for _ in range(population_size)]
            members = self._fittest(members + offspring, population_size)
        return members

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject whole, well-filled bins from the donor into the receiver.

        Selects the fullest donor bins containing items that the receiver packs poorly. Receiver
        bins that would hold duplicates are removed, and their remaining items are repacked.
        """
        fill_gains = donor.fills[donor.bins] - receiver.fills[receiver.bins]
        candidate_bins = np.unique(
            donor.bins[self._top(fill_gains, 4 * MAX_INJECTED_BINS)]
        )
        num_to_inject = self.random.integers(1, MAX_INJECTED_BINS + 1)
        injected_bins = candidate_bins[
            np.argsort(-donor.fills[candidate_bins], kind="stable")[:num_to_inject]
        ]
        is_injected = _is_in_bins(donor.bins, injected_bins)
        bins = np.where(
            _is_in_bins(receiver.bins, receiver.bins[is_injected]),
            UNASSIGNED_BIN,
            receiver.bins,
        )
        bins[is_injected] = donor.bins[is_injected] + len(receiver.fills)
        return self.best_fit(bins, blur=0.0)

    def mutate(self, packing: Packing) -> Packing:
        """Remove a few underfilled bins and a few random ones, then repack their items."""
        underfilled_bins = self._top(self.capacity - packing.fills, 4)
        removed_bins = np.append(
            underfilled_bins, self.random.integers(len(packing.fills), size=3)
        )
        bins = np.where(
            _is_in_bins(packing.bins, removed_bins), UNASSIGNED_BIN, packing.bins
        )
        return self.best_fit(bins, blur=0.5)

    def best_fit(self, bins: np.ndarray, blur: float) -> Packing:
        """Place each unassigned item in the fullest bin it fits, opening a new bin if needed.

        Items are ordered by descending size after applying relative noise of up to `blur`.
        """
        fills = np.bincount(bins + 1, self.sizes)[1:].astype(np.int64)
        bins = np.append(np.cumsum(fills > 0) - 1, UNASSIGNED_BIN).astype(np.int32)[
            bins
        ]
        unassigned = np.flatnonzero(bins == UNASSIGNED_BIN)
        noisy_sizes = self.sizes[unassigned] * self.random.uniform(
            1 - blur, 1 + blur, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]

        free_space = self.capacity - fills[fills > 0]
        min_size = int(self.sizes[unassigned].min(initial=self.capacity))
        usable_bins = np.flatnonzero(free_space >= min_size)
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        assignments = []
        for size in self.sizes[unassigned].tolist():
            idx = bisect_left(open_bins, (size,))
            if idx < len(open_bins):
                remaining, bin_id = open_bins.pop(idx)
            else:
                remaining = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if remaining - size >= min_size:
                insort(open_bins, (remaining - size, bin_id))
            assignments.append(bin_id)
        bins[unassigned] = assignments
        return self.packing(bins)

    def _child(self, members: list[Packing]) -> Packing:
        """Create a child by tournament selection. Members are sorted, so the lower index wins."""
        first_idx, second_idx, donor_idx = self.random.integers(len(members), size=3)
        child = self.crossover(members[min(first_idx, second_idx)], members[donor_idx])
        return self.mutate(child) if self.random.random() < MUTATION_RATE else child

    def _top(self, scores: np.ndarray, count: int) -> np.ndarray:
        """Randomly sample up to `count` indices, biased towards high scores."""
        noisy_scores = (scores + 1) * self.random.random(len(scores))
        count = min(count, len(scores))
        return np.argpartition(noisy_scores, -count)[-count:]

    @staticmethod
    def _fittest(packings: list[Packing], count: int) -> list[Packing]:
        """Select the best `count` packings, keeping only the newest per cost to avoid stagnation."""
        by_cost = {packing.cost: packing for packing in packings}
        return [by_cost[cost] for cost in sorted(by_cost)[:count]]


def _is_in_bins(bins: np.ndarray, selected_bins: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(len(bins), bool)
    is_selected[selected_bins] = True
    return is_selected[bins]
