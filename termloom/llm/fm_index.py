"""A compressed FM-index over the words of one shard, with vectorised search across passages.

The Burrows-Wheeler transform is stored in a frequency-balanced wavelet tree, so it takes about
the text's entropy in bits per word, and the text itself is not stored. Matching statistics follow
Ohlebusch, Gog and Kügel (2010): extend the match to the left by backward search, and on a
mismatch fall back to the parent interval in the longest-common-prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np

from termloom.llm.arrays import lengths_to_offsets
from termloom.llm.suffix_array import RefinementSorter


class RankBitVector:
    """A bit vector that answers rank queries with two lookups."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = self._words.take(word_idx) << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._ones_before.take(word_idx) + np.bitwise_count(lower_bits)


class WaveletTree:
    """A wavelet tree over a sequence that contains every symbol in ``range(n)``.

    It stores one bit per element per level. Each node splits its symbol range at the
    frequency-weighted median, so frequent symbols have leaves near the root. ``smaller[symbol]``
    is the total count of all smaller symbols.
    """

    def __init__(self, sequence: np.ndarray):
        offsets = self.smaller = lengths_to_offsets(np.bincount(sequence, minlength=2))
        self._depths = np.zeros(len(offsets) - 1, np.int8)
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        levels, n_nodes = [], 0
        while len(low):
            sizes = offsets[high] - offsets[low]
            splits = np.clip(
                np.searchsorted(offsets, offsets[low] + sizes // 2), low + 1, high - 1
            )
            bits = sequence >= np.repeat(splits, sizes)
            n_nodes += len(low)
            # The next level holds all left children, then all right children, excluding leaves.
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            sequence = sequence[np.repeat(is_internal, offsets[high] - offsets[low])]
            children = (n_nodes + np.cumsum(is_internal) - 1).reshape(2, -1).T.ravel()
            levels.append((bits, sizes, splits, children))
            self._depths[low[~is_internal]] = len(levels)
            low, high = low[is_internal], high[is_internal]
        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self._bits = RankBitVector(bits)
        self._starts = lengths_to_offsets(sizes)
        self._ones_before = self._bits.ones_before(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before ``positions[i, j]``."""
        # Sort by descending depth so the symbols still active at each level form a prefix.
        depths = self._depths[symbols]
        order = np.argsort(-depths, kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        nodes = np.zeros(len(symbols), np.int64)
        for n_active in len(symbols) - np.cumsum(np.bincount(depths))[:-1]:
            nodes = nodes[:n_active]
            active_pos = positions[:, :n_active]
            ones = (
                self._bits.ones_before(self._starts[nodes] + active_pos)
                - self._ones_before[nodes]
            )
            go_right = symbols[:n_active] >= self._splits[nodes]
            active_pos -= ones
            active_pos += (ones - active_pos) * go_right
            nodes = self._children[2 * nodes + go_right]
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


class RangeMinimumQuery:
    """A sparse table that returns the minimum of any non-empty range."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half = 1 << (level - 1)
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, with a 0 sentinel at both ends."""
    lcp = np.zeros(len(suffix_array) + 1, np.int32)
    indices = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while len(indices):
        words = text[left]
        matches = np.flatnonzero((words == text[right]) & (words != 0))
        indices = indices[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lcp[indices] += 1
    return lcp


def _previous_smaller_indices(lcp: np.ndarray) -> np.ndarray:
    """Return the index of each entry's previous smaller value, or 0 where the entry is 0."""
    previous = np.where(lcp > 0, np.arange(len(lcp)) - 1, 0)
    pending = np.flatnonzero(lcp)
    while len(pending := pending[lcp[previous[pending]] >= lcp[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class FMIndex:
    """An FM-index over passages, where passage ``i`` is ``words[offsets[i]:offsets[i + 1]]``.

    Word ids must be contiguous from 0. ``timestamps`` has one value per word and must increase
    within a passage. Of two equal word sequences, the one that starts earlier must be earlier at
    every word.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, timestamps: np.ndarray):
        text = np.insert(words + 1, offsets[1:], 0)
        # Each passage ends in a 0 sentinel that sorts by position, so no comparison runs past it.
        sort_keys = text + len(offsets)
        sort_keys[text == 0] = np.arange(len(offsets) - 1)
        sorter = RefinementSorter(np.arange(len(text)))
        sorter.refine(sort_keys)
        sorter.finish_by_doubling(1)
        suffix_array = sorter.order

        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._earliest = RangeMinimumQuery(
            np.insert(timestamps, offsets[1:], 0)[suffix_array]
        )
        self._shared = _build_lcp_array(text, suffix_array)
        next_smaller = len(text) - _previous_smaller_indices(self._shared[::-1])[::-1]
        self._enclosing = np.array(
            [_previous_smaller_indices(self._shared), next_smaller], np.int32
        )

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, timestamps: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of the query passages.

        Only indexed occurrences with an earlier timestamp count. Query passages use the same
        layout as the indexed ones and must contain only indexed words.
        """
        statistics = np.zeros(len(words), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            low, high = intervals = intervals.take(active, axis=1)
            symbols = words[positions] + 1
            extended = self._transform.smaller[symbols] + self._transform.rank(
                symbols, intervals
            )
            found = extended[0] < extended[1]
            found[found] = (
                self._earliest(*extended.compress(found, axis=1))
                < timestamps[positions[found]]
            )

            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            advance = found | (lengths == 0)
            intervals = np.where(
                found, extended, self._enclosing.take(boundary, axis=1)
            )
            lengths = np.where(found, lengths + 1, self._shared[boundary])
            statistics[positions] = lengths
            positions = positions - advance
        return statistics
