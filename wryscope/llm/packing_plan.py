"""Build a bin-packing plan from a histogram of chunk lengths, whose size is independent of the corpus size.

The configuration LP minimises the fractional number of sequences whose patterns cover the histogram (Gilmore and
Gomory, 1961). It is solved with multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each size class has a
price that decreases as its demand is covered, and a knapsack over these prices generates the next pattern. Rounding
takes an integer number of copies of each pattern, fills them with actual lengths, and packs the remaining chunks
with best-fit decreasing. Underfilled sequences are then repacked with a knapsack over exact lengths, if doing so
reduces the sequence count.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A group of ``count`` sequences that each contain chunks of the given ``lengths``."""

    lengths: tuple[int, ...]
    count: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, classes: int = 128
) -> list[Layout]:
    """Return layouts that contain exactly the chunks in ``histogram``, with no sequence exceeding ``capacity``.

    The LP quantises each length to the nearest of at most ``classes`` size classes. Rounding uses the exact lengths.
    """
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    classes = min(classes, capacity)
    demand = np.zeros(classes + 1)
    lengths_by_class: dict[int, list[int]] = {}
    for length in sorted(histogram):
        size_class = max(1, round(length * classes / capacity))
        demand[size_class] += histogram[length]
        lengths_by_class.setdefault(size_class, []).append(length)

    pool = _ChunkPool(histogram)
    layouts = []
    remainder = 0.0
    for pattern, amount in sorted(solve_fractional_cover(demand).items(), reverse=True):
        # Adjacent patterns in sort order are similar, so carry the fractional remainder over to the next one.
        copies, remainder = divmod(amount + remainder, 1)
        slots = [lengths_by_class[size_class] for size_class in pattern]
        while copies and (lengths := _fill_pattern(slots, pool, capacity)):
            layouts.append(Layout(lengths, pool.take(lengths, int(copies))))
            copies -= layouts[-1].count
    layouts = pack_best_fit_decreasing(pool.counts, capacity, layouts)
    for max_padding in (capacity // 64, 0):
        layouts = min(
            layouts,
            _repack_underfilled(layouts, capacity, max_padding),
            key=count_sequences,
        )
    return layouts


def count_sequences(layouts: list[Layout]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(layout.count for layout in layouts)


def solve_fractional_cover(
    demand: np.ndarray, steps: int = 24, rate: float = 0.02
) -> dict[tuple[int, ...], float]:
    """Return fractional pattern counts covering ``demand[size]`` items of each size, in bins of ``len(demand) - 1``.

    Each iteration adds a pattern until it covers ``1 / steps`` of the demand for one of its sizes. Covering that much
    reduces the size's price by the fraction ``rate``. Fully covered sizes have a price of 0.
    """
    sizes = np.arange(len(demand))
    uncovered = demand.astype(float)
    amounts: dict[tuple[int, ...], float] = {}
    while (has_demand := uncovered > 1e-9 * demand).any():
        prices = (
            has_demand
            * sizes
            * np.exp(rate * steps * uncovered / np.maximum(demand, 1))
        )
        pattern = solve_unbounded_knapsack(prices)
        pattern_sizes, counts = np.unique(pattern, return_counts=True)
        amount = (
            np.minimum(demand[pattern_sizes] / steps, uncovered[pattern_sizes]) / counts
        ).min()
        uncovered[pattern_sizes] -= amount * counts
        amounts[pattern] = amounts.get(pattern, 0.0) + amount
    return amounts


def solve_unbounded_knapsack(prices: np.ndarray) -> tuple[int, ...]:
    """Return the highest-priced multiset of sizes that fits a bin of ``len(prices) - 1``, in descending order."""
    best_value = np.zeros(len(prices))
    best_size = [0] * len(prices)
    for capacity in range(1, len(prices)):
        values = prices[1 : capacity + 1] + best_value[capacity - 1 :: -1]
        best_size[capacity] = int(values.argmax()) + 1
        best_value[capacity] = values[best_size[capacity] - 1]
    pattern, capacity = [], len(prices) - 1
    while capacity:
        pattern.append(best_size[capacity])
        capacity -= best_size[capacity]
    return tuple(sorted((size for size in pattern if prices[size] > 0), reverse=True))


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, initial: list[Layout]
) -> list[Layout]:
    """Pack each chunk, longest first, into the fullest sequence it fits. Identical sequences are updated in bulk."""

    def free_space(layout: Layout) -> int:
        return capacity - sum(layout.lengths)

    layouts = sorted(initial, key=free_space)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(layouts, length, key=free_space)
            best_fit = layouts.pop(idx) if idx < len(layouts) else Layout((), remaining)
            per_sequence = min(free_space(best_fit) // length, remaining)
            n_filled = min(best_fit.count, remaining // per_sequence)
            insort(
                layouts,
                Layout(best_fit.lengths + (length,) * per_sequence, n_filled),
                key=free_space,
            )
            if best_fit.lengths and n_filled < best_fit.count:
                insort(
                    layouts,
                    Layout(best_fit.lengths, best_fit.count - n_filled),
                    key=free_space,
                )
            remaining -= n_filled * per_sequence
    return layouts


def _repack_underfilled(
    layouts: list[Layout], capacity: int, max_padding: int
) -> list[Layout]:
    """Repack the sequences with more than ``max_padding`` unused tokens, filling each new one as fully as possible."""
    packed, unpacked_counts = [], Counter()
    for layout in layouts:
        if capacity - sum(layout.lengths) <= max_padding:
            packed.append(layout)
        else:
            for length in layout.lengths:
                unpacked_counts[length] += layout.count
    pool = _ChunkPool(unpacked_counts)
    while pool.lengths:
        lengths = _find_fullest_packing(pool, capacity)
        packed.append(Layout(lengths, pool.take(lengths, pool.counts[lengths[0]])))
    return packed


class _ChunkPool:
    """Counts of unassigned chunks, keyed by length."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(
        self, candidates: list[int], max_length: int, reserved: Counter
    ) -> int | None:
        """Return the largest of the sorted ``candidates`` up to ``max_length`` with an unreserved chunk, or None."""
        eligible = (
            candidates[idx]
            for idx in reversed(range(bisect_right(candidates, max_length)))
        )
        return next(
            (length for length in eligible if self.counts[length] > reserved[length]),
            None,
        )

    def take(self, lengths: tuple[int, ...], copies: int) -> int:
        """Remove up to ``copies`` sets of chunks with the given ``lengths`` and return the number of sets removed."""
        required = Counter(lengths)
        copies = min(
            copies,
            *(self.counts[length] // per_copy for length, per_copy in required.items()),
        )
        for length, per_copy in required.items():
            self.counts[length] -= per_copy * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return copies


def _fill_pattern(
    slots: list[list[int]], pool: _ChunkPool, capacity: int
) -> tuple[int, ...]:
    """Select actual lengths for a pattern's slots. The last takes the best fit of any size to absorb rounding error."""
    selected, free_space = Counter(), capacity
    for candidates in [slots[0], *slots[1:-1], pool.lengths]:
        if length := pool.longest(candidates, free_space, selected):
            selected[length] += 1
            free_space -= length
        elif not selected:
            break
    return tuple(selected.elements())


def _find_fullest_packing(pool: _ChunkPool, capacity: int) -> tuple[int, ...]:
    """Select the longest chunk, then solve subset sum to fill as much of the remaining space as possible.

    Short chunks are tried last because they are the most useful for filling gaps.
    """
    longest = pool.lengths[-1]
    free_space = capacity - longest
    # Bit ``n`` of ``reachable`` is set if a subset of the chunks tried so far sums to ``n``.
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for length in reversed(pool.lengths[: bisect_right(pool.lengths, free_space)]):
        for _ in range(
            min(pool.counts[length] - (length == longest), free_space // length)
        ):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & mask
        if reachable >> free_space:
            break
    selected = [longest]
    remaining = reachable.bit_length() - 1
    for length, previously_reachable in reversed(history):
        if not previously_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return tuple(selected)
