"""Fit compression-ratio bands by text length, as quantiles of a histogram of trusted texts.

Both the typical ratio and its spread decrease with length. Ratios are first detrended using the
medians of length strata, which needs few samples. The bounds at each length then come from
quantiles of the residuals among texts of similar length, which needs many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Tuples of (length in bytes, min ratio, max ratio), where ratio is compressed / uncompressed size.
Bands = tuple[tuple[float, float, float], ...]

_STRATUM_TEXTS, _QUANTILE_TEXTS = 15, 400
_STRATUM_OCTAVES = 0.5
# Bands only widen outside the observed lengths. These (length, min, max) multipliers extrapolate
# to 1/4 of the shortest length and 16 times the longest.
_SHORTER, _LONGER = (1 / 4, 1, 1.5), (16, 0.7, 1)


def weighted_quantiles(values: np.ndarray, counts: np.ndarray, quantiles) -> np.ndarray:
    """Return the quantiles of ``values``, weighted by ``counts``."""
    return np.quantile(values, quantiles, weights=counts, method="inverted_cdf")


def _iter_strata(log_lengths: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield masks of adjacent bins that meet the minimum width and count, longest texts first."""
    levels = np.unique(log_lengths)[::-1]
    upper = log_lengths.max()
    for level, next_level in zip(levels, [*levels[1:], -np.inf]):
        stratum = (level <= log_lengths) & (log_lengths <= upper)
        if (
            upper - next_level >= _STRATUM_OCTAVES
            and counts[stratum].sum() >= _STRATUM_TEXTS
        ):
            yield stratum
            upper = next_level


def fit_bands(
    log_lengths: np.ndarray,
    ratios: np.ndarray,
    counts: np.ndarray,
    quantiles: tuple[float, float],
) -> Bands:
    """Fit lower and upper ``quantiles`` by length from bins of ``log2(length)``, ratio and count."""
    knots, trend = np.transpose(
        [
            [
                weighted_quantiles(values[stratum], counts[stratum], 0.5)
                for values in (log_lengths, ratios)
            ]
            for stratum in _iter_strata(log_lengths, counts)
        ][::-1]
    )
    residuals = ratios - np.interp(log_lengths, knots, trend)
    bands = []
    for knot, median in zip(knots, trend):
        distances = np.abs(log_lengths - knot)
        radius = weighted_quantiles(
            distances, counts, min(1, _QUANTILE_TEXTS / counts.sum())
        )
        in_window = distances <= max(radius, _STRATUM_OCTAVES / 2)
        bands.append(
            [
                2**knot,
                *median
                + weighted_quantiles(
                    residuals[in_window], counts[in_window], quantiles
                ),
            ]
        )
    bands = np.vstack(
        [np.multiply(bands[0], _SHORTER), bands, np.multiply(bands[-1], _LONGER)]
    )
    return tuple(map(tuple, bands.tolist()))


def interpolate_limits(
    bands: Bands, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum ratio for each length, interpolated over log length."""
    knots, lows, highs = np.transpose(bands)
    log_lengths = np.log(np.maximum(lengths, 1))
    knots = np.log(knots)
    return np.interp(log_lengths, knots, lows), np.interp(log_lengths, knots, highs)
