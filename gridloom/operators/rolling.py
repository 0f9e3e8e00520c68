"""Rolling mean, standard deviation, minimum and maximum over one block's values.

Spark re-aggregates a sliding frame for every row, which costs 168 steps per row and statistic for
a week of hourly data. Merging the summaries of two shorter windows takes about log2(width) array
operations instead, and is as numerically stable as Welford's method (Chan, Golub and LeVeque, 1983).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

STATISTICS = ("mean", "std", "min", "max")


class _WindowSummary(NamedTuple):
    """Per-row partial aggregates over ``count`` consecutive values; NaN if any value is missing."""

    count: int | np.ndarray
    mean: np.ndarray
    squared_deviations: np.ndarray
    low: np.ndarray
    high: np.ndarray


def moving_statistics(
    values: np.ndarray, specs: Sequence[tuple[str, int]]
) -> list[np.ndarray]:
    """Return one array per (statistic, width), NaN for incomplete windows. ``std`` is the sample standard deviation."""
    cache = {1: _init_summary(values)}
    return [
        _get_statistic(_span(cache, width), statistic) for statistic, width in specs
    ]


def trailing_statistics(values: np.ndarray, widths: np.ndarray) -> list[np.ndarray]:
    """Compute ``STATISTICS`` over trailing windows with per-row ``widths``, each at least 1."""
    window, segment = _init_summary(values)._replace(
        count=np.ones_like(widths)
    ), _init_summary(values)
    indices = np.arange(len(values))
    while segment.count < widths.max():
        end_indices = np.maximum(indices - window.count, 0)
        merged = _merge_summaries(
            _WindowSummary(
                segment.count, *(field[end_indices] for field in segment[1:])
            ),
            window,
        )
        should_merge = (widths - 1) & segment.count > 0
        window = _WindowSummary(
            *(np.where(should_merge, new, old) for new, old in zip(merged, window))
        )
        segment = _merge_summaries(_lag_summary(segment, segment.count), segment)
    return [_get_statistic(window, statistic) for statistic in STATISTICS]


def lag_values(values: np.ndarray, offset: int) -> np.ndarray:
    """Lag ``values`` by ``offset`` rows (at least 1), padding the start with NaN."""
    lagged = np.full(len(values), np.nan)
    lagged[offset:] = values[:-offset]
    return lagged


def _init_summary(values: np.ndarray) -> _WindowSummary:
    return _WindowSummary(1, values, values * 0.0, values, values)


def _span(cache: dict[int, _WindowSummary], width: int) -> _WindowSummary:
    """Return the memoized summary for ``width``. A recursive closure would keep ``cache`` alive until a GC run."""
    if width not in cache:
        suffix = max(
            max(cached_width for cached_width in cache if cached_width < width),
            width // 2,
        )
        cache[width] = _merge_summaries(
            _lag_summary(_span(cache, width - suffix), suffix), _span(cache, suffix)
        )
    return cache[width]


def _lag_summary(summary: _WindowSummary, offset: int) -> _WindowSummary:
    return _WindowSummary(
        summary.count, *(lag_values(field, offset) for field in summary[1:])
    )


def _merge_summaries(older: _WindowSummary, newer: _WindowSummary) -> _WindowSummary:
    count = older.count + newer.count
    delta = newer.mean - older.mean
    return _WindowSummary(
        count,
        older.mean + delta * (newer.count / count),
        older.squared_deviations
        + newer.squared_deviations
        + delta * delta * (older.count * newer.count / count),
        np.minimum(older.low, newer.low),
        np.maximum(older.high, newer.high),
    )


def _get_statistic(summary: _WindowSummary, statistic: str) -> np.ndarray:
    if statistic == "std":
        return np.sqrt(
            summary.squared_deviations
            / np.where(summary.count > 1, summary.count - 1, np.nan)
        )
    return {"mean": summary.mean, "min": summary.low, "max": summary.high}[statistic]
