"""Bin packing for a single shard: best-fit decreasing, refined by a local search that swaps items between bins."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

Bin = list[int]


def pack_lengths(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length to exactly one bin without exceeding ``capacity``."""
    return refine_bins(best_fit_decreasing(lengths, capacity), capacity)


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each length, longest first, in the bin with the least free space that still fits it."""
    bins, bins_by_free_space = [], _SizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = bins_by_free_space.smallest_from(length)
        if free_space is None:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_free_space.pop(free_space)
        target_bin.append(length)
        bins_by_free_space.push(free_space - length, target_bin)
    return bins


def refine_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between partially filled bins until no bin can be eliminated or no swap improves the packing.

    Every swap moves tokens into the fuller of two bins. This increases the sum of squared loads, which guarantees
    termination, and concentrates the free space in a few bins until they are empty.
    """
    full_bins = []
    while True:
        full_bins += [items for items in bins if sum(items) == capacity]
        bins = sorted(
            (items for items in bins if 0 < sum(items) < capacity),
            key=sum,
            reverse=True,
        )
        if capacity * len(bins) - sum(map(sum, bins)) < capacity or not _sweep(
            bins, capacity
        ):
            return full_bins + bins


def _sweep(bins: list[Bin], capacity: int) -> bool:
    """For each bin, fullest first, swap up to two items for one or two with a larger total from a later bin."""
    candidates = _SizeIndex()
    versions = [0] * len(bins)
    changed = False

    def index_candidates(bin_id: int) -> None:
        versions[bin_id] += 1
        for subset in _swap_candidates(bins[bin_id]):
            candidates.push(sum(subset), (bin_id, versions[bin_id], subset))

    def find_best_fit(max_size: int) -> int:
        while size := candidates.largest_to(max_size):
            bin_id, version, _ = candidates.peek(size)
            if version == versions[bin_id]:
                return size
            candidates.pop(size)
        return 0

    for bin_id in range(len(bins)):
        index_candidates(bin_id)
    for bin_id, items in enumerate(bins):
        versions[bin_id] += 1
        while items and (slack := capacity - sum(items)):
            gain, outgoing = max(
                (find_best_fit(sum(s) + slack) - sum(s), s)
                for s in [(), *_swap_candidates(items)]
            )
            if gain <= 0:
                break
            source_id, _, incoming = candidates.pop(sum(outgoing) + gain)
            if sum(items) + gain > sum(bins[source_id]):
                _move_items(outgoing, items, bins[source_id])
                _move_items(incoming, bins[source_id], items)
                index_candidates(source_id)
                changed = True
    return changed


def _swap_candidates(items: Bin) -> list[tuple[int, ...]]:
    """Return all distinct combinations of one or two lengths in a bin."""
    unique_lengths = sorted(set(items))
    pairs = [
        (a, b)
        for a, b in combinations_with_replacement(unique_lengths, 2)
        if a != b or items.count(a) > 1
    ]
    return [(length,) for length in unique_lengths] + pairs


def _move_items(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


class _SizeIndex:
    """Stacks of entries keyed by size, with a bitmask tracking which stacks are non-empty."""

    def __init__(self):
        self._stacks = defaultdict(list)
        self._present = 0

    def push(self, size: int, entry) -> None:
        self._stacks[size].append(entry)
        self._present |= 1 << size

    def peek(self, size: int):
        return self._stacks[size][-1]

    def pop(self, size: int):
        if len(self._stacks[size]) == 1:
            self._present ^= 1 << size
        return self._stacks[size].pop()

    def smallest_from(self, min_size: int) -> int | None:
        high_bits = self._present >> min_size
        return (
            min_size + (high_bits & -high_bits).bit_length() - 1 if high_bits else None
        )

    def largest_to(self, max_size: int) -> int | None:
        low_bits = self._present & ((2 << max_size) - 1)
        return low_bits.bit_length() - 1 if low_bits else None
