"""A grouping genetic algorithm for bin packing (after Falkenauer, 1996), run on a single island's population.

A packing maps each item to a bin ID, and bin IDs are contiguous from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np

_INJECTED_BINS = 12
_DISSOLVED_BINS = 12
_MUTATION_RATE = 0.8


class Island(NamedTuple):
    """The item ``sizes`` and bin ``capacity`` of a packing problem, with a random number generator."""

    sizes: np.ndarray
    capacity: int
    chance: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from one best-fit-decreasing packing plus randomized packings.

        Elitism guarantees that the best packing is never worse than best fit decreasing.
        """
        baseline = self.best_fit(np.full(len(self.sizes), -1))
        return [
            baseline,
            *(
                self._filled_tightly(np.full(len(self.sizes), -1))
                for _ in range(population_size - 1)
            ),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Breed up to ``num_offspring`` packings and return the ``size`` fittest overall, best first.

        Stops early once the best packing has at most one bin that is not full.
        """
        ranked = sorted(
            ((self.fitness(packing), packing) for packing in population),
            key=lambda entry: entry[0],
        )[:size]
        for _ in range(num_offspring):
            if np.count_nonzero(self.loads(ranked[0][1]) < self.capacity) <= 1:
                break
            recipient, donor = (
                ranked[rank][1]
                for rank in np.sort(self.chance.integers(len(ranked), size=2))
            )
            child = self.crossover(recipient, donor)
            if self.chance.random() < _MUTATION_RATE:
                child = self.mutate(child)
            insort(ranked, (self.fitness(child), child), key=lambda entry: entry[0])
            del ranked[size:]
        return [packing for _, packing in ranked]

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        The tiebreaker favors concentrating free space in a few bins, which makes it easier to eliminate another bin.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin, excluding unpacked items (bin -1)."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop the recipient bins that overlap them, and repack the displaced items."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected = self._items_in(
            donor,
            self.chance.choice(well_filled, self.chance.integers(_INJECTED_BINS) + 1),
        )
        child = np.where(self._items_in(recipient, recipient[injected]), -1, recipient)
        child[injected] = donor[injected] + recipient.max() + 1
        return self.best_fit(_renumber_bins(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the items of the least-loaded bin, a sample of underfull bins and a sample of all bins."""
        loads = self.loads(packing)
        underfull = np.flatnonzero(loads < max(self.capacity, loads.min() + 1))
        selected = [
            [loads.argmin()],
            *(
                self.chance.choice(bins, _DISSOLVED_BINS)
                for bins in (underfull, len(loads))
            ),
        ]
        return self._filled_tightly(
            _renumber_bins(
                np.where(self._items_in(packing, np.concatenate(selected)), -1, packing)
            )
        )

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unpacked item, largest first, to the fullest bin it fits in, opening a new bin if needed."""
        unpacked = np.flatnonzero(packing < 0)
        unpacked = unpacked[np.argsort(-self.sizes[unpacked], kind="stable")]
        free_space = self.capacity - self.loads(packing)
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[unpacked].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        for item, size in zip(unpacked.tolist(), self.sizes[unpacked].tolist()):
            index = bisect_left(open_bins, (size, -1))
            space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            insort(open_bins, (space - size, bin_id))
        return packing

    def _filled_tightly(self, packing: np.ndarray) -> np.ndarray:
        """Assign the unpacked items to new bins.

        Each bin starts with the largest remaining item, then takes random items until one or two can fill it exactly.
        """
        unpacked = self.chance.permutation(np.flatnonzero(packing < 0))
        pool = _UnpackedItems(
            unpacked.tolist(), self.sizes[unpacked].tolist(), self.capacity
        )
        draws = iter(self.chance.random(len(unpacked)).tolist())
        bin_id = int(packing.max())
        while size := pool.largest_up_to(self.capacity):
            space, bin_id = self.capacity, bin_id + 1
            while size:
                packing[pool.take(size)] = bin_id
                space -= size
                size = (
                    pool.closing(space)
                    or pool.leaving_room(space, next(draws))
                    or pool.largest_up_to(space)
                )
        return packing

    @staticmethod
    def _items_in(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
        bin_mask = np.zeros(len(packing), bool)
        bin_mask[bins] = True
        return bin_mask[packing]


class _UnpackedItems:
    """Unpacked items indexed by size.

    Available sizes are stored in a bitset and a reversed copy, so a single AND finds all pairs with a given sum.
    """

    def __init__(self, items: list[int], sizes: list[int], capacity: int) -> None:
        self._capacity = capacity
        self._items = defaultdict(list)
        for item, size in zip(items, sizes):
            self._items[size].append(item)
        self._sizes = sum(1 << size for size in self._items)
        self._mirrored = sum(1 << capacity - size for size in self._items)

    def take(self, size: int) -> int:
        items = self._items[size]
        if len(items) == 1:
            self._sizes ^= 1 << size
            self._mirrored ^= 1 << self._capacity - size
        return items.pop()

    def largest_up_to(self, space: int) -> int:
        return max((self._sizes & (2 << space) - 1).bit_length() - 1, 0)

    def closing(self, space: int) -> int:
        """Return a size that fills ``space`` exactly, alone or as the smaller of the most balanced pair; 0 if none."""
        if self._sizes >> space & 1:
            return space
        half = (
            space // 2 if len(self._items.get(space // 2, ())) > 1 else (space - 1) // 2
        )
        pairs = (
            self._sizes & self._mirrored >> self._capacity - space & (1 << half + 1) - 1
        )
        return max(pairs.bit_length() - 1, 0)

    def leaving_room(self, space: int, draw: float) -> int:
        """Use the random ``draw`` to pick a size that leaves space for two more items; return 0 if there is none."""
        min_size = (self._sizes & -self._sizes).bit_length() - 1
        slack = space - 3 * min_size
        return (
            self.largest_up_to(min_size + int(draw * slack))
            if self._sizes and slack >= 0
            else 0
        )


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    used = np.bincount(packing + 1) > 0
    used[0] = False
    return (np.cumsum(used) - 1)[packing + 1]
