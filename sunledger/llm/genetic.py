"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

Each gene is a whole bin. Items are indexed by descending length, and a packing maps each item to its bin.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 24
_MAX_REMOVED_BINS = 12


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def found(self, size: int) -> list[np.ndarray]:
        """Create the initial population: one best-fit-decreasing packing, plus packings seeded with full bins."""
        empty = np.full(len(self._lengths), _UNPLACED)
        return [
            self._best_fit(empty),
            *(self._best_fit(self._exact_bins()) for _ in range(size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run `num_offspring` steady-state iterations and return the `size` fittest packings, best first.

        Stops early if the best packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_cost_key
        )[:size]
        min_bins = lower_bound(self._lengths, self._capacity)
        for _ in range(num_offspring):
            if ranked[0][0][0] <= min_bins:
                break
            # Choose each parent by binary tournament selection.
            receiver, donor = (
                ranked[rank][1]
                for rank in self._random.integers(len(ranked), size=(2, 2)).min(1)
            )
            child = self._best_fit(self._mutate(self.inject(receiver, donor)))
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=_cost_key)
                del ranked[size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that prefers fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def inject(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: insert well-filled donor bins intact and remove the receiver bins that held their items.

        The remaining items of the removed bins are left unplaced.
        """
        receiver_loads = self._fills(receiver)
        donor_loads = self._fills(donor)
        # A donor bin is a candidate if it is fuller than the receiver bin of at least one of its items.
        candidate_bins = np.unique(donor[donor_loads[donor] > receiver_loads[receiver]])
        num_bins = self._random.integers(1, _MAX_INJECTED_BINS + 1)
        sampled_bins = self._random.permutation(candidate_bins)[: 2 * num_bins]
        injected = _bin_membership_mask(
            donor,
            sampled_bins[
                np.argsort(-donor_loads[sampled_bins], kind="stable")[:num_bins]
            ],
        )
        child = np.where(
            _bin_membership_mask(receiver, receiver[injected]), _UNPLACED, receiver
        )
        child[injected] = len(receiver_loads) + donor[injected]
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the least-loaded bin and a few random partially filled bins, leaving their items unplaced."""
        loads = self._fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        if not len(open_bins):
            return packing
        sampled_bins = self._random.choice(
            open_bins, self._random.integers(_MAX_REMOVED_BINS)
        )
        return np.where(
            _bin_membership_mask(
                packing, np.append(sampled_bins, open_bins[loads[open_bins].argmin()])
            ),
            _UNPLACED,
            packing,
        )

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in, then renumber the bins."""
        loads = self._fills(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        min_length = self._lengths[unplaced].min(initial=self._capacity)
        open_bins = np.flatnonzero((loads > 0) & (loads + min_length <= self._capacity))
        # Each entry stores a bin's remaining capacity in the high 32 bits and its id in the low 32 bits.
        free_list = np.sort(
            (self._capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        bin_ids = []
        next_bin_id = len(loads)
        for required in (self._lengths[unplaced] << 32).tolist():
            index = bisect_left(free_list, required)
            if index < len(free_list):
                entry = free_list.pop(index)
            else:
                entry = self._capacity << 32 | next_bin_id
                next_bin_id = next_bin_id + 1
            bin_ids.append(entry & 0xFFFFFFFF)
            if (entry - required) >> 32:
                insort(free_list, entry - required)
        packing[unplaced] = bin_ids
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _exact_bins(self) -> np.ndarray:
        """Fill bins exactly with the longest remaining item plus one or two random items. Leave the rest unplaced."""
        packing = np.full(len(self._lengths), _UNPLACED)
        remaining = np.bincount(self._lengths, minlength=self._capacity + 1)
        end_offsets = np.cumsum(remaining[::-1])[::-1]
        for length in np.flatnonzero(remaining)[::-1].tolist():
            slack = self._capacity - length
            while remaining[length]:
                bin_items = [end_offsets[length] - remaining[length]]
                remaining[length] -= 1
                if remaining[slack]:
                    other_lengths = [slack]
                else:
                    pair_counts = (
                        remaining[: slack // 2 + 1]
                        * remaining[slack - slack // 2 : slack + 1][::-1]
                    )
                    pair_counts[-1] -= remaining[slack // 2] * (slack % 2 == 0)
                    pair_counts = pair_counts.cumsum()
                    if not pair_counts[-1]:
                        remaining[length] += 1
                        break
                    shorter_length = pair_counts.searchsorted(
                        self._random.random() * pair_counts[-1], "right"
                    )
                    other_lengths = [shorter_length, slack - shorter_length]
                for other_length in other_lengths:
                    bin_items.append(
                        end_offsets[other_length] - remaining[other_length]
                    )
                    remaining[other_length] -= 1
                packing[bin_items] = bin_items[0]
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self._lengths)[1:].astype(np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    counts = np.bincount(lengths, minlength=capacity + 2)
    suffix_counts, suffix_tokens = (
        np.cumsum(values[::-1])[::-1]
        for values in (counts, counts * np.arange(len(counts)))
    )
    # An item that leaves less than `min_length` free cannot share its bin with any item of `min_length` or longer.
    min_length = np.arange(1, (capacity + 1) // 2 + 1)
    other_tokens = suffix_tokens[min_length] - suffix_tokens[capacity - min_length + 1]
    return int(
        max(
            suffix_counts[capacity // 2 + 1],
            np.max(
                suffix_counts[capacity - min_length + 1] - (-other_tokens // capacity)
            ),
        )
    )


def _bin_membership_mask(packing: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items assigned to any of `bin_ids`."""
    is_selected = np.zeros(packing.max() + 2, bool)
    is_selected[bin_ids] = True
    return is_selected[packing]


def _cost_key(entry: tuple) -> tuple[int, int]:
    return entry[0]
