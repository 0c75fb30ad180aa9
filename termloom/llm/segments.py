"""Find the maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    before: int  # cumulative score before the segment
    after: int  # cumulative score at the end of the segment
    lower: (
        int  # index of the nearest earlier candidate with a smaller ``before``, or -1
    )


def maximal_segments(
    positive_scores: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return all maximal scoring segments as ``(first, last, score)``, in linear time.

    ``positive_scores`` gives the position of each positive score in the sequence and the cumulative
    scores before and after it. Implements the algorithm of Ruzzo and Tompa (1999).
    """
    candidates: list[_Candidate] = []
    for last, before, after in positive_scores:
        first, lower = last, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= after:
                break
            to_merge = candidates[lower]
            del candidates[lower:]
            first = to_merge.first
            before = to_merge.before
            lower = to_merge.lower
        candidates.append(_Candidate(first, last, before, after, lower))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in candidates
    ]


class GumbelDistribution(NamedTuple):
    """Gumbel distribution of the top segment score in background text (Karlin and Altschul, 1990).

    In ``n`` tokens, ``rate * n * exp(-decay * s)`` segments are expected to score at least ``s``.
    """

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score in a text of ``n_tokens``."""
        log_expected = np.log(self.rate * n_tokens) - self.decay * scores
        log_p_value = np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        return -np.minimum(log_p_value, log_expected)
