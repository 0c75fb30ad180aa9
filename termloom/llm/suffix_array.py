"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of one shard.

Only the suffixes in the *difference cover sample* are ranked in advance. For any two suffixes, a
common shift of less than ``PERIOD`` bytes puts both in the sample, so no comparison reads further
than that, however repetitive the text is. The suffix array is then produced one bucket at a time
and is never fully held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from termloom.llm.arrays import unaligned_int_view, run_start_mask

# A minimum set of residues whose pairwise differences cover every residue modulo the period.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_SHIFT_IN_COVER_MASK = np.array(
    [np.roll(_IN_COVER, -residue) for residue in range(PERIOD)]
)
_SHIFT_INTO_COVER = (
    _SHIFT_IN_COVER_MASK[:, None] & _SHIFT_IN_COVER_MASK[None, :]
).argmax(axis=2)

_STEP = 4  # bytes compared per step
_KEY_BITS = (
    35  # 32 data bits plus a 3-bit length, to distinguish end of text from zero bytes
)


class RefinementSorter:
    """Sorts fewer than 2**28 items by partition refinement, re-sorting only the remaining ties.

    ``order`` holds the items. ``tied`` lists the positions in it that are not yet final, and
    ``heads`` maps each position to the start of its group.
    """

    def __init__(self, items: np.ndarray):
        if len(items) >> (63 - _KEY_BITS):
            raise ValueError("too many suffixes for one task; use smaller blocks")
        self.order = items.copy()
        self.heads = np.zeros(len(items), np.int64)
        self.tied = np.arange(len(items))

    def tied_items(self) -> np.ndarray:
        return self.order[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of ``tied_items`` by ``keys``, which must be in ``range(2**35)``."""
        keys = self.heads[self.tied] << _KEY_BITS | keys
        sort_indices = np.argsort(keys)
        self.order[self.tied] = self.tied_items()[sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        self.heads[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]

    def finish_by_doubling(self, step: int) -> np.ndarray:
        """Finish sorting suffixes ``0, 1, ...`` by prefix doubling and return their ranks.

        Each suffix ``i`` must already be sorted by its prefix up to the start of suffix
        ``i + step``. Ranks are 1-based, with a trailing 0 for the empty suffix.
        """
        size = len(self.order)
        ranks = np.zeros(size + 1, np.int64)
        ranks[self.order] = self.heads + 1
        while len(tied_positions := self.tied):
            self.refine(ranks[np.minimum(self.tied_items() + step, size)])
            ranks[self.order[tied_positions]] = self.heads[tied_positions] + 1
            step *= 2
        return ranks


class SuffixOrder:
    """Lexicographic order of the suffixes of ``data``, each identified by its start offset."""

    def __init__(self, data: np.ndarray):
        # Reading an aligned copy is several times faster than reading overlapping byte views.
        self._size = len(data)
        self._quads = unaligned_int_view(data, ">u4").astype(np.uint32)
        sample = (np.arange(0, len(data), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < len(data)]
        self._sample_ranks = self._sort_by_prefix(sample).finish_by_doubling(
            len(DIFFERENCE_COVER)
        )

    def _keys(self, suffixes: np.ndarray) -> np.ndarray:
        keys = np.left_shift(self._quads.take(suffixes, mode="clip"), 3, dtype=np.int64)
        near_end = suffixes.max(initial=0) > self._size - _STEP
        keys |= np.clip(self._size - suffixes, 0, _STEP) if near_end else _STEP
        return keys

    def _sort_by_prefix(self, suffixes: np.ndarray) -> RefinementSorter:
        """Sort the indices of ``suffixes`` by their first ``PERIOD`` bytes."""
        sorter = RefinementSorter(np.arange(len(suffixes)))
        for depth in range(0, PERIOD, _STEP):
            sorter.refine(self._keys(suffixes[sorter.tied_items()] + depth))
        return sorter

    def _rank(self, sampled: np.ndarray) -> np.ndarray:
        sample_indices = (
            sampled // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[sampled % PERIOD]
        )
        return self._sample_ranks[
            np.minimum(sample_indices, len(self._sample_ranks) - 1)
        ]

    def _break_ties(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal."""
        shift = _SHIFT_INTO_COVER[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def compare_prefixes(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Compare suffix pairs on their first ``length`` bytes (at least 4); return -1, 0 or 1."""
        signs = np.zeros(len(left), np.int64)
        tied = np.arange(len(left))
        for depth in range(0, length, _STEP):
            depth = min(depth, length - _STEP)
            differences = self._keys(left[tied] + depth) - self._keys(
                right[tied] + depth
            )
            signs[tied] = np.sign(differences)
            tied = tied[differences == 0]
        return signs

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each suffix pair has a common prefix of ``length`` bytes.

        The last bytes are checked first, since adjacent sorted suffixes tend to share the first.
        """
        matches = self._keys(left + (length - _STEP)) == self._keys(
            right + (length - _STEP)
        )
        matches[matches] = (
            self.compare_prefixes(left[matches], right[matches], length) == 0
        )
        return matches

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of full suffixes; return -1, 0 or 1 for each."""
        signs = self.compare_prefixes(left, right, PERIOD)
        tied = signs == 0
        signs[tied] = self._break_ties(left[tied], right[tied])
        return signs

    def sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups by sample rank."""
        sorter = self._sort_by_prefix(suffixes)
        rng = np.random.default_rng(0)
        while len(sorter.tied):
            group_starts, group_sizes = np.unique(
                sorter.heads[sorter.tied], return_counts=True
            )
            pivots = np.repeat(
                sorter.order[group_starts + rng.integers(group_sizes)], group_sizes
            )
            sorter.refine(
                1 + self._break_ties(suffixes[sorter.tied_items()], suffixes[pivots])
            )
        return suffixes[sorter.order]

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the sorted ``suffixes`` in consecutive buckets of about ``bucket_size``."""
        stride = max(1, bucket_size // 32)
        splitters = self.sort(suffixes[::stride])[:: bucket_size // stride][1:]
        bucket_ids = np.empty(len(suffixes), np.min_scalar_type(len(splitters)))
        for start in range(0, len(suffixes), bucket_size):
            chunk = slice(start, start + bucket_size)
            bucket_ids[chunk] = self._count_not_above(splitters, suffixes[chunk])
        for bucket_id in range(len(splitters) + 1):
            yield self.sort(suffixes[bucket_ids == bucket_id])

    def _count_not_above(
        self, splitters: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        bounds = self._keys(splitters)
        keys = self._keys(suffixes)
        low = np.searchsorted(bounds, keys)
        high = np.searchsorted(bounds, keys, "right")
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.compare(suffixes[active], splitters[middle]) < 0
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        return low
