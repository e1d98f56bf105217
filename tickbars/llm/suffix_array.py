"""A word-level suffix array for one shard, with vectorized binary search over many patterns.

Word ids start at 1. ``SENTINEL`` terminates a suffix: it ends each text and replaces any word that
appears in no pattern, since no match can span such a word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickbars.llm.arrays import run_start_mask

SENTINEL = 0


class Matches(NamedTuple):
    """The ``length`` pattern words at each of ``starts`` prefix the suffixes ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``words``, which must end with ``SENTINEL``.

    ``order`` holds the positions of all non-sentinel words, sorted by suffix.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Yield matches for every suffix of ``patterns``, extending by one word until none match."""
        starts = np.flatnonzero(patterns != SENTINEL)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = patterns[starts + length]
            low = self._first_from(targets, length, low, high)
            high = self._first_from(targets + 1, length, low, high)
            is_match = (low < high) & (targets != SENTINEL)
            starts = starts[is_match]
            low = low[is_match]
            high = high[is_match]
            length += 1
            yield Matches(length, starts, low, high)

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each range's lower bound: the first suffix whose word at ``depth`` is >= the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.words[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    is_sentinel = words == SENTINEL
    order = np.flatnonzero(~is_sentinel)
    suffix_lengths = np.zeros(len(words), np.int64)
    suffix_lengths[order] = (
        np.flatnonzero(is_sentinel)[np.cumsum(is_sentinel)[order]] - order
    )

    rank = words.astype(np.int64)
    tied, prefix_length = np.arange(len(order)), 1
    while len(tied):
        positions = order[tied]
        keys = rank[positions] << 32 | rank[positions + prefix_length]
        key_order = np.argsort(keys)
        positions = positions[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = positions
        rank[positions] = np.maximum.accumulate(np.where(is_run_start, tied + 1, 0))
        prefix_length *= 2
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique & (suffix_lengths[positions] >= prefix_length)]
    return order
