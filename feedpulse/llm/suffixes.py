"""Suffix arrays and longest common prefix (LCP) arrays over word ids."""

from __future__ import annotations

import numpy as np

from feedpulse.llm.batches import run_offsets

_COMPARISONS_PER_CHUNK = 2**20


def build_suffix_and_lcp_arrays(
    symbols: np.ndarray, min_lcp: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    LCP lengths below ``min_lcp`` are reported as 0. The last symbol must be a unique sentinel.
    Each round of prefix doubling sorts only the suffixes that are still tied, following Larsson and
    Sadakane, "Faster suffix sorting" (2007), so prose is almost fully sorted after two rounds.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int64)
    slots, keys, depth = np.arange(size), symbols, 1
    while len(slots):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        positions = suffix_array[slots[key_order]]
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        suffix_array[slots], ranks[positions] = positions, np.repeat(
            slots[group_offsets[:-1]], group_sizes
        )
        if 2 * depth > min_lcp:
            lcp[slots[1:][keys[1:] == keys[:-1]]] = depth
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        slots = slots[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * size + ranks[positions + depth]
        depth = 2 * depth

    nonzero = np.flatnonzero(lcp)
    nonzero = nonzero[np.argsort(suffix_array[nonzero])]
    lcp[nonzero] = _common_prefix_lengths(
        symbols, suffix_array[nonzero], suffix_array[nonzero - 1], lcp[nonzero]
    )
    lcp[lcp < min_lcp] = 0
    return suffix_array, lcp


def _common_prefix_lengths(
    symbols: np.ndarray,
    positions: np.ndarray,
    other_positions: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes, given a positive lower bound for each.

    ``positions`` must be ascending. Pairs that are consecutive on both sides end at the same
    mismatch, so only the last pair of each such run is compared. This takes O(n log n) symbol
    comparisons in total.
    """
    runs = run_offsets(
        positions - np.arange(len(positions)), positions - other_positions
    )
    last = runs[1:] - 1
    ends = positions[last] + lower_bounds[last]
    shifts = other_positions[last] - positions[last]
    active, step = np.arange(len(last)), 4
    while len(active):
        step = max(1, min(2 * step, _COMPARISONS_PER_CHUNK // len(active)))
        indices = ends[active, None] + np.arange(step)
        other_indices = indices + shifts[active, None]
        is_equal = symbols.take(indices, mode="clip") == symbols.take(
            other_indices, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        ends[active] += np.where(all_equal, step, is_equal.argmin(axis=1))
        active = active[all_equal]
    return np.repeat(ends, np.diff(runs)) - positions
