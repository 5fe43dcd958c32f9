"""Bin packing for the chunks within a single task. A bin is a list of item lengths."""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

Bin = list[int]
SwapGroup = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the bin with the least free space that still fits it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_spaces: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[idx]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        best_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(best_bin)
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no bin can be improved using an emptier one.

    A swap moves one item, or exchanges one for one or two for one. It always favours the fuller
    bin, so the sum of squared loads increases with every swap. This concentrates free space in a
    few bins, and empty bins are dropped. The search also stops at the lower bound on the bin count.
    """
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [bin_ for bin_ in bins if sum(bin_) < capacity], capacity
    ):
        bins = [bin_ for bin_ in bins if bin_]
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin from the others, fullest first, and return whether any swap was made."""
    candidates = _SwapCandidateIndex(bins)
    heap = [(-sum(lengths), bin_idx) for bin_idx, lengths in enumerate(bins)]
    heapq.heapify(heap)
    swapped = False
    while heap:
        neg_load, bin_idx = heapq.heappop(heap)
        target = bins[bin_idx]
        if -neg_load != sum(target):
            heapq.heappush(heap, (-sum(target), bin_idx))
            continue
        candidates.withdraw(bin_idx)
        while target and (
            swap := candidates.best_trade(target, capacity - sum(target))
        ):
            outgoing, source_idx, incoming = swap
            _move_items(incoming, bins[source_idx], target)
            _move_items(outgoing, target, bins[source_idx])
            candidates.offer(source_idx)
            swapped = True
    return swapped


class _SwapCandidateIndex:
    """Index of the swap groups in unprocessed bins, keyed by item count and total length."""

    def __init__(self, bins: list[Bin]):
        self._bins = bins
        self._versions = [0] * len(bins)
        self._offers: dict[tuple[int, int], list] = defaultdict(list)
        # One bitset per group size. Bit t is set while a group with total length t may exist.
        self._totals = {1: 0, 2: 0}
        for bin_idx in range(len(bins)):
            self.offer(bin_idx)

    def withdraw(self, bin_idx: int) -> None:
        self._versions[bin_idx] += 1

    def offer(self, bin_idx: int) -> None:
        """Index a bin's current swap groups and invalidate its previous entries."""
        self.withdraw(bin_idx)
        load = sum(self._bins[bin_idx])
        version = self._versions[bin_idx]
        for group in _iter_swap_groups(self._bins[bin_idx]):
            heapq.heappush(
                self._offers[len(group), sum(group)], (load, bin_idx, version, group)
            )
            self._totals[len(group)] |= 1 << sum(group)

    def best_trade(
        self, target: Bin, free_space: int
    ) -> tuple[SwapGroup, int, SwapGroup] | None:
        """Find the swap that best fills ``target``, as (outgoing, source bin index, incoming)."""
        best_swap, gain = None, 0
        for outgoing in [(), *_iter_swap_groups(target)]:
            if gain == free_space:
                break
            for group_size in (1, 2) if len(outgoing) == 1 else (1,):
                candidate = self._largest(
                    group_size, sum(outgoing) + gain + 1, sum(outgoing) + free_space
                )
                if candidate:
                    best_swap = (outgoing, *candidate)
                    gain = sum(candidate[1]) - sum(outgoing)
        return best_swap

    def _largest(
        self, group_size: int, min_total: int, max_total: int
    ) -> tuple[int, SwapGroup] | None:
        """Find the largest group of ``group_size`` items in range, preferring the emptiest bin."""
        while (
            total := (self._totals[group_size] & ((2 << max_total) - 1)).bit_length()
            - 1
        ) >= min_total:
            heap = self._offers[group_size, total]
            while heap:
                _, bin_idx, version, group = heap[0]
                if version == self._versions[bin_idx]:
                    return bin_idx, group
                heapq.heappop(heap)
            self._totals[group_size] &= ~(1 << total)
        return None


def _iter_swap_groups(lengths: Bin) -> Iterator[SwapGroup]:
    """Yield every distinct combination of one or two item lengths."""
    counts = Counter(lengths)
    yield from ((length,) for length in counts)
    yield from ((length, length) for length, count in counts.items() if count > 1)
    yield from combinations(counts, 2)


def _move_items(group: SwapGroup, source: Bin, target: Bin) -> None:
    for length in group:
        source.remove(length)
        target.append(length)
