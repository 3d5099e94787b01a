"""Word-level suffix array for one shard of texts."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.words import TokenizedTexts, run_starts

NO_WORD = -1


class MatchRanges(NamedTuple):
    """The pattern suffixes at ``starts`` share a ``length``-word prefix with ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array over ``tokens``; ``order`` holds the start positions of the sorted suffixes.

    Each text ends with a unique sentinel token, so matches never cross text boundaries.
    """

    def __init__(self, words: TokenizedTexts):
        text_ids = np.arange(len(words.bounds) - 1)
        sentinels = len(words.vocabulary) + text_ids
        self.tokens = np.insert(words.ids, words.bounds[1:], sentinels)
        self.text_starts = words.bounds[:-1] + text_ids
        self.order = _sort_suffixes(self.tokens)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return self.text_starts.searchsorted(positions, side="right") - 1

    def search(self, pattern: np.ndarray, prune_after: int) -> Iterator[MatchRanges]:
        """Binary-search all suffixes of a ``NO_WORD``-terminated pattern, adding one word per step.

        Beyond ``prune_after`` words, a suffix is pruned once all its occurrences are known to be
        tails of the previous suffix's, since any further match would be contained in another.
        """
        starts = np.flatnonzero(pattern != NO_WORD)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in count():
            targets = pattern[starts + depth]
            previous_sizes = high - low
            low = self._first_from(targets, depth, low, high)
            high = self._first_from(targets + 1, depth, low, high)
            active = low < high
            if depth >= prune_after:
                active[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] < previous_sizes[1:]
                )
            if not active.any():
                return
            starts = starts[active]
            low = low[active]
            high = high[active]
            yield MatchRanges(depth + 1, starts, low, high)

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each range's lower bound: the first suffix whose token at ``depth`` is >= its target."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[pending]
            low[pending[is_below]] = mid[is_below] + 1
            high[pending[~is_below]] = mid[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    order = np.argsort(tokens)
    rank = np.empty_like(order)
    tied = np.arange(len(tokens))
    keys, depth = tokens[order], 1
    while len(tied):
        is_run_start = run_starts(keys)
        rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] * len(tokens) + rank[suffixes + depth]
        key_order = np.argsort(keys)
        order[tied], keys, depth = suffixes[key_order], keys[key_order], 2 * depth
    return order
