"""Bin packing using best-fit decreasing followed by an exchange-based local search.

An exchange is a single-item move, a one-for-one swap or a two-for-one swap that leaves one of two
bins fuller than either was before. Each exchange increases the sum of squared bin loads (Fleszar
and Hindi 2002), so the search terminates, and free space accumulates in the least loaded bins
until they are empty.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, product

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices assigned to each bin. Sizes must be between 1 and `capacity`."""
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that can fit it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        pos = bisect_left(open_bins, (sizes[item], 0))
        free_space, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def min_bins_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total size and how many large items fit per bin."""
    ranked = enumerate(sorted(sizes, reverse=True), 1)
    count_bounds = (-(-count // (capacity // size)) for count, size in ranked)
    return max([-(-sum(sizes) // capacity), *count_bounds])


def improve_packing(
    packing: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Exchange items among underfull bins until a local optimum or the lower bound is reached."""
    full = [
        items for items in packing if sum(sizes[item] for item in items) == capacity
    ]
    underfull = [
        _Bin(items, sizes, capacity)
        for items in packing
        if sum(sizes[item] for item in items) < capacity
    ]
    lower_bound = min_bins_lower_bound(sizes, capacity)
    changed = True
    while changed and len(full) + len(underfull) > lower_bound:
        changed = False
        underfull.sort(key=lambda bin_: bin_.room)
        for source, target in product(reversed(underfull), underfull):
            if target is not source and target.gains_from(source):
                target.take_from(source)
                changed = True
        full += [bin_.items for bin_ in underfull if not bin_.room]
        underfull = [bin_ for bin_ in underfull if bin_.room and bin_.items]
    return full + [bin_.items for bin_ in underfull]


class _Bin:
    """A bin that detects an improving exchange with another bin using a single bitset AND.

    Bit s represents a single item of size s, and bit ``capacity + s`` a pair of total size s.
    """

    def __init__(self, items: list[int], sizes: Sequence[int], capacity: int):
        self._sizes, self._capacity = sizes, capacity
        self._hold(items)

    def gains_from(self, source: "_Bin") -> bool:
        """Return whether an exchange would leave this bin fuller than either bin is now."""
        if self.room <= source.room:
            return bool(self._useful & source._offers)
        return bool(self._perfect & source._offers_topped_up)

    def take_from(self, source: "_Bin") -> None:
        """Apply the exchange with `source` that maximizes this bin's load."""
        best = (0, (), ())
        for outgoing_by_size, incoming_by_size in (
            (self._singles | self._pairs | {0: ()}, source._singles),
            (self._singles, source._pairs),
        ):
            outgoing_sizes = sorted(outgoing_by_size)
            for size, incoming in incoming_by_size.items():
                pos = bisect_left(outgoing_sizes, size - self.room)
                if pos < len(outgoing_sizes):
                    best = max(
                        best,
                        (
                            size - outgoing_sizes[pos],
                            incoming,
                            outgoing_by_size[outgoing_sizes[pos]],
                        ),
                    )
        _, incoming, outgoing = best
        self._hold(
            [item for item in self.items if item not in outgoing] + list(incoming)
        )
        source._hold(
            [item for item in source.items if item not in incoming] + list(outgoing)
        )

    def _hold(self, items: list[int]) -> None:
        by_size = defaultdict(list)
        for item in items:
            by_size[self._sizes[item]].append(item)
        self.items = items
        self.room = self._capacity - sum(self._sizes[item] for item in items)
        self._singles = {size: (group[0],) for size, group in by_size.items()}
        self._pairs = {
            2 * size: tuple(group[:2]) for size, group in by_size.items() if group[1:]
        }
        for size_a, size_b in combinations(by_size, 2):
            self._pairs[size_a + size_b] = (by_size[size_a][0], by_size[size_b][0])

        singles = list(self._singles)
        pairs = list(self._pairs)
        source_bits = [*singles, *(self._capacity + size for size in pairs)]
        target_bits = [
            0,
            *singles,
            *pairs,
            *(self._capacity + size for size in singles),
        ]
        free_mask = (1 << self.room) - 1
        self._offers, self._offers_topped_up = _build_bitset(
            1, source_bits
        ), _build_bitset(free_mask, source_bits)
        self._perfect = _build_bitset(1 << self.room, target_bits)
        self._useful = _build_bitset(free_mask << 1, target_bits)


def _build_bitset(pattern: int, shifts: list[int]) -> int:
    bits = 0
    for shift in shifts:
        bits |= pattern << shift
    return bits
