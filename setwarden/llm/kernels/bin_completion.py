"""Bin packing by bin completion (Korf, 2002), a branch-and-bound search over whole bins.

Each level of the search completes one bin containing the largest remaining item. It branches only
on undominated completions, least waste first, and prunes a branch once its waste rules out using
fewer bins than the incumbent. The initial incumbent is the best-fit-decreasing packing, so the
search can stop at any time with a packing that is at least as good.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack sizes from 1 to `capacity` into bins, optimally if the search ends within `max_steps`."""
    incumbent = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    min_bins = lower_bound(sizes, capacity)
    search = _BinCompletionSearch(sizes, capacity, max_steps)
    # One entry per search level: its completions, and the cumulative waste of the earlier bins.
    stack = [(search.fillings((len(incumbent) - 1) * capacity - total_size), 0)]
    bins: list[Bin] = []
    while stack and len(incumbent) > min_bins and search.steps_left > 0:
        completions, waste = stack[-1]
        del bins[len(stack) - 1 :]
        if (completion := next(completions, None)) is None:
            stack.pop()
            continue
        bins.append(completion)
        waste += capacity - sum(completion)
        waste_budget = (len(incumbent) - 1) * capacity - total_size - waste
        if waste_budget >= 0 and search.present:
            stack.append((search.fillings(waste_budget), waste))
        elif waste_budget >= 0:
            incumbent = bins.copy()
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 1 << capacity
    for size in sorted(sizes, reverse=True):
        residual = size + _lowest_bit(residual_mask >> size)
        contents = bins_by_residual[residual].pop() if residual < capacity else []
        if residual < capacity and not bins_by_residual[residual]:
            residual_mask ^= 1 << residual
        contents.append(size)
        bins_by_residual[residual - size].append(contents)
        residual_mask |= 1 << (residual - size)
    return [tuple(contents) for bins in bins_by_residual.values() for contents in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste.

    Each item over half the capacity needs its own bin. Residual capacity counts as waste if the
    items small enough to fit cannot fill it, even when split (Martello and Toth, 1990).
    """
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Tracks unpacked items as a count per size, with a `present` bitmask of the nonzero counts.

    While a generator is suspended on a completion, that completion's items are removed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for size in sizes:
            self._add(size, 1)

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, ordered by waste, then item count."""
        largest = self.present.bit_length() - 1
        residual = self.capacity - largest
        self._add(largest, -1)
        smallest = _lowest_bit(self.present) if self.present else residual + 1
        for target in range(residual, max(residual - max_waste, smallest) - 1, -1):
            self.steps_left -= 1
            if self.steps_left <= 0:
                break
            for n_items in range(-(-target // largest), target // smallest + 1):
                for subset in self._sums(target, n_items, largest):
                    if not self._dominated(subset, residual - target):
                        yield largest, *subset
        if residual <= max_waste and smallest > residual:
            yield (largest,)
        self._add(largest, 1)

    def _sums(self, target: int, n_items: int, max_size: int) -> Iterator[Bin]:
        """Yield each subset of exactly `n_items` sizes, up to `max_size`, that sums to `target`.

        Evenly sized subsets come first, which saves small items for the final, hard-to-fill bins.
        """
        if n_items == 0 or not self.present:
            if n_items == target == 0:
                yield ()
            return
        self.steps_left -= 1
        smallest = _lowest_bit(self.present)
        low = -(-target // n_items)
        high = min(max_size, target - (n_items - 1) * smallest)
        candidate_mask = (
            self.present >> low << low & (2 << high) - 1 if 0 < low <= high else 0
        )
        while candidate_mask and self.steps_left > 0:
            size = _lowest_bit(candidate_mask)
            candidate_mask ^= 1 << size
            for count in range(min(self.counts[size], n_items, target // size), 0, -1):
                remainder = target - count * size
                n_remaining = n_items - count
                self.steps_left -= 1
                if remainder > n_remaining * (size - 1):
                    break
                if remainder >= n_remaining * smallest and (
                    n_remaining != 1 or self.counts[remainder]
                ):
                    self._add(size, -count)
                    for subset in self._sums(remainder, n_remaining, size - 1):
                        yield (size,) * count + subset
                    self._add(size, count)

    def _dominated(self, subset: Bin, waste: int) -> bool:
        """Return whether an unpacked item can join `subset` or replace smaller items in it."""
        single_mask = multi_sum_mask = 0
        for size in subset:
            single_mask, multi_sum_mask = (
                single_mask | 1 << size,
                multi_sum_mask | (single_mask | multi_sum_mask) << size,
            )
        larger_mask = (1 | single_mask | multi_sum_mask) << 1 if waste else 0
        span = 1
        while span < waste:
            larger_mask = larger_mask | larger_mask << min(span, waste - span)
            span = 2 * span
        return bool((multi_sum_mask | larger_mask) & self.present)

    def _add(self, size: int, delta: int) -> None:
        if self.counts[size] in (0, -delta):
            self.present ^= 1 << size
        self.counts[size] += delta


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
