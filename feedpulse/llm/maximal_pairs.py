"""Periodic run detection using overlapping or adjacent maximal pairs.

Two occurrences of a phrase form a maximal pair if both their preceding words and their following
words differ. If the phrase has ``depth`` words and the occurrences start ``q <= depth`` apart, they
form a run of ``depth + q`` words with period ``q`` that cannot be extended in either direction.

The LCP interval tree is traversed bottom-up, following Abouelhoda, Kurtz and Ohlebusch, "Replacing
suffix trees with enhanced suffix arrays" (2004). Pairs of leaves under different children of a node
are right-maximal, and pairs in different left-word classes are left-maximal.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np

from feedpulse.llm.suffixes import build_suffix_and_lcp_arrays

# Insert up to this many positions individually. Larger batches are merged by sorting.
_SMALL_SIZE_THRESHOLD = 64


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Return a (start, length, smallest period) row for each run that meets both thresholds.

    Rows are sorted by start, then period. The last symbol must be a unique sentinel, and
    ``min_exponent`` must be at least 2.
    """
    # A run's depth is its length minus one period, so shallower nodes cannot produce a valid run.
    min_depth = max(1, min_length - min_length // min_exponent)
    runs, stack = set(), [(0, [])]
    for position, left_word, next_depth in _iter_suffix_leaves(symbols, min_depth):
        node = (position, left_word)
        while stack[-1][0] > next_depth:
            depth, children = stack.pop()
            *smaller_siblings, node = sorted(
                map(_LcpInterval.of, [*children, node]), key=len
            )
            for start, period in node.absorb(smaller_siblings):
                if depth + period >= max(min_length, min_exponent * period):
                    runs.add((start, period, depth + period))
        if stack[-1][0] < next_depth:
            stack.append((next_depth, []))
        if next_depth:
            stack[-1][1].append(node)
    return np.array(sorted(runs), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _iter_suffix_leaves(
    symbols: np.ndarray, min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over (position, preceding word, LCP with the next suffix) in suffix array order.

    Subtrees whose leaves all have the same preceding word contain no maximal pairs and are skipped.
    """
    suffix_array, lcp = build_suffix_and_lcp_arrays(symbols, min_depth)
    next_lcp = np.roll(lcp, -1)
    ranks = np.flatnonzero(lcp | next_lcp)
    left_words = symbols[suffix_array[ranks] - 1]
    is_subtree_start = lcp[ranks] == 0
    subtree_ids = np.cumsum(is_subtree_start)
    keep_mask = np.isin(
        subtree_ids,
        subtree_ids[~is_subtree_start & (left_words != np.roll(left_words, 1))],
    )
    columns = (
        suffix_array[ranks[keep_mask]],
        left_words[keep_mask],
        next_lcp[ranks[keep_mask]],
    )
    return zip(*(column.tolist() for column in columns))


class _LcpInterval:
    """Leaf positions under a node, stored both grouped by preceding word and as a sorted list."""

    __slots__ = ("classes", "positions")

    def __init__(self, position: int, left_word: int):
        self.classes = {left_word: {position}}
        self.positions = [position]

    def __len__(self) -> int:
        return len(self.positions)

    @classmethod
    def of(cls, node: _LcpInterval | tuple[int, int]) -> _LcpInterval:
        """Convert a leaf tuple to an interval, or return an existing interval unchanged.

        Leaves are stored as plain tuples because a long run pushes all of its leaves on the stack.
        """
        return cls(*node) if isinstance(node, tuple) else node

    def absorb(self, siblings: list[_LcpInterval]) -> list[tuple[int, int]]:
        """Merge siblings in place to form their parent; return (start, gap) for each new pair.

        Only adjacent leaves are paired, because a gap that spans another leaf is a multiple of the
        smallest period. Each leaf is therefore compared with at most two neighbours, regardless of
        how often its phrase occurs.
        """
        self._add_positions(
            [position for child in siblings for position in child.positions]
        )
        for child in siblings:
            for left_word, members in child.classes.items():
                self.classes.setdefault(left_word, set()).update(members)
        if len(self.classes) == 1:
            return []
        return [pair for child in siblings for pair in self._pairs_with(child)]

    def _add_positions(self, positions: list[int]) -> None:
        if len(positions) > _SMALL_SIZE_THRESHOLD:
            self.positions = sorted(self.positions + positions)
        else:
            for position in positions:
                insort(self.positions, position)

    def _pairs_with(self, child: _LcpInterval) -> Iterator[tuple[int, int]]:
        child_positions = set(child.positions)
        for left_word, members in child.classes.items():
            class_positions = self.classes[left_word]
            for position in members:
                index = bisect_left(self.positions, position)
                for neighbour in self.positions[max(index - 1, 0) : index + 2]:
                    if (
                        neighbour not in child_positions
                        and neighbour not in class_positions
                    ):
                        yield min(position, neighbour), abs(position - neighbour)
