"""Grouping genetic algorithm for bin packing (Falkenauer, 1996). Evolves a single island between migrations.

A packing is an array that maps each item to a bin id. Bin ids are less than the number of items.
"""

from bisect import bisect_left, insort

import numpy as np

_DISPLACED = -1
_INJECTED_BINS = 6
_MUTATED_BINS = 2
_ORDER_NOISE = 0.03


class Island:
    """Evolves a population of packings for items of the given ``sizes``, each between 1 and ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self.fewest_possible = max(
            -(-int(self._sizes.sum()) // capacity),
            int((2 * self._sizes > capacity).sum()),
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: the best-fit-decreasing packing plus variants with a perturbed item order."""
        packings = []
        for i in range(population_size):
            weights = self._sizes * self._random.lognormal(
                0, _ORDER_NOISE * i, len(self._sizes)
            )
            packings.append(
                self._best_fit(
                    np.full(len(self._sizes), _DISPLACED), weights, may_trade=False
                )
            )
        return packings

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Breed ``n_offspring`` children and return the best packings by cost. Stop early at the lower bound on bins."""
        population = sorted(packings, key=self.cost)[:population_size]
        for _ in range(n_offspring):
            recipient, donor = self._random.integers(len(population), size=(2, 2)).min(
                axis=1
            )
            insort(
                population,
                self.cross(population[recipient], population[donor]),
                key=self.cost,
            )
            del population[population_size:]
            if self.cost(population[0])[0] <= self.fewest_possible:
                break
        return population

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self._loads(bins)
        return int(np.count_nonzero(loads)), -int(loads @ loads)

    def emptiest(self, bins: np.ndarray) -> np.ndarray:
        """Return the ids of non-empty bins in ascending order of load."""
        loads = self._loads(bins)
        used_bins = np.flatnonzero(loads)
        return used_bins[np.argsort(loads[used_bins], kind="stable")]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some well-filled ``donor`` bins intact into a copy of ``recipient``.

        Recipient bins containing an injected item are removed to avoid duplicates. As a mutation, its least-loaded
        bins are removed too. All unassigned items are then reinserted by best fit.
        """
        donor_loads = self._loads(donor)
        multi_item_bins = np.flatnonzero(np.bincount(donor) > 1)
        fullest_bins = multi_item_bins[
            np.argsort(-donor_loads[multi_item_bins], kind="stable")[
                : (len(multi_item_bins) + 1) // 2
            ]
        ]
        is_injected = np.isin(
            donor, self._random.permutation(fullest_bins)[:_INJECTED_BINS]
        )

        removed_bins = np.append(
            recipient[is_injected], self.emptiest(recipient)[:_MUTATED_BINS]
        )
        child = np.where(np.isin(recipient, removed_bins), _DISPLACED, recipient)
        unused_bins = np.flatnonzero(self._loads(child) == 0)
        child[is_injected] = unused_bins[
            np.unique(donor[is_injected], return_inverse=True)[1]
        ]
        return self._best_fit(child, self._sizes, may_trade=True)

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        is_assigned = bins != _DISPLACED
        return np.bincount(
            bins[is_assigned], self._sizes[is_assigned], len(bins)
        ).astype(np.int64)

    def _best_fit(
        self, bins: np.ndarray, weights: np.ndarray, may_trade: bool
    ) -> np.ndarray:
        """Place each unassigned item in its best-fit bin, in descending order of weight.

        With ``may_trade``, an item that would open a new bin instead evicts and requeues a smaller item if possible.
        """
        n_items, sizes = len(bins), self._sizes
        unassigned = np.flatnonzero(bins == _DISPLACED)
        pending = unassigned[np.argsort(weights[unassigned], kind="stable")].tolist()
        residuals = self._capacity - self._loads(bins)
        bins_by_residual = np.sort(residuals * n_items + np.arange(n_items)).tolist()
        while pending:
            item = pending.pop()
            added_load = int(sizes[item])
            residual, target_bin = divmod(
                bins_by_residual[bisect_left(bins_by_residual, added_load * n_items)],
                n_items,
            )
            if may_trade and residual == self._capacity:
                gains = np.where(
                    (bins != _DISPLACED) & (added_load - sizes <= residuals[bins]),
                    added_load - sizes,
                    0,
                )
                swap_item = int(gains.argmax())
                if gains[swap_item] > 0:
                    target_bin = int(bins[swap_item])
                    added_load = int(gains[swap_item])
                    residual = int(residuals[bins[swap_item]])
                    bins[swap_item] = _DISPLACED
                    pending.append(swap_item)
            del bins_by_residual[
                bisect_left(bins_by_residual, residual * n_items + target_bin)
            ]
            insort(bins_by_residual, (residual - added_load) * n_items + target_bin)
            bins[item], residuals[target_bin] = target_bin, residual - added_load
        return bins
