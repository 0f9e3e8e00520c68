"""Time series window features: lags, rolling statistics, differences and rates of change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridloom.functions.clock import to_epoch_hour
from gridloom.functions.names import quoted
from gridloom.operators.arrays import (
    MICROS_PER_HOUR,
    Chunk,
    Step,
    block_step,
    run_steps,
    sliding_step,
    to_micros,
)
from gridloom.operators.blocks import Blocks
from gridloom.operators.rolling import (
    STATISTICS,
    lag_values,
    moving_statistics,
    trailing_statistics,
)
from gridloom.operators.series import Series

# Default offsets and widths, in rows: from an hour to a week of an hourly series.
LAGS = (1, 2, 3, 6, 12, 24, 48, 168)
WIDTHS = (3, 6, 12, 24, 48, 168)
DIFFS = (1, 24, 168)
PCT_CHANGES = (1, 24)

# Bucket length for time-based windows, as a multiple of the lookback.
BLOCK_SPAN_PER_LOOKBACK = 50


def rolling_grid(
    widths: Sequence[int] = WIDTHS, statistics: Sequence[str] = STATISTICS
) -> tuple[tuple[str, int], ...]:
    """Return all (statistic, width) combinations."""
    return tuple((statistic, width) for width in widths for statistic in statistics)


@dataclass(frozen=True)
class WindowFeatures:
    """Configuration of the window features to compute. Offsets and widths are in rows, not hours.

    Attributes:
        lags: offsets for lagged values.
        rolling: (statistic, width) pairs for windows ending at the current row; null if any value is missing.
        diffs: offsets for differences between the current and lagged value.
        pct_changes: offsets for relative changes, as fractions; null if the lagged value is 0.
        pad_changes: whether to forward-fill missing values before computing relative changes.
    """

    lags: Sequence[int] = ()
    rolling: Sequence[tuple[str, int]] = ()
    diffs: Sequence[int] = ()
    pct_changes: Sequence[int] = ()
    pad_changes: bool = True

    def __post_init__(self) -> None:
        if any(
            size < 1
            for size in (
                *self.lags,
                *self.diffs,
                *self.pct_changes,
                *(w for _, w in self.rolling),
            )
        ):
            raise ValueError("Offsets and widths must be at least 1")
        if any(statistic not in STATISTICS for statistic, _ in self.rolling):
            raise ValueError(f"Rolling statistics must be among {STATISTICS}")

    @property
    def lookback(self) -> int:
        """The number of preceding rows needed to compute a row's features."""
        return max(
            (
                0,
                *self.lags,
                *self.diffs,
                *self.pct_changes,
                *(width - 1 for _, width in self.rolling),
            )
        )

    def names(self, value: str) -> list[str]:
        """Return the feature column names for value column ``value``, in output order."""
        return [
            *(f"{value}_lag_{offset}" for offset in self.lags),
            *(
                f"{value}_rolling_{statistic}_{width}"
                for statistic, width in self.rolling
            ),
            *(f"{value}_diff_{offset}" for offset in self.diffs),
            *(f"{value}_pct_change_{offset}" for offset in self.pct_changes),
        ]


ALL_WINDOW_FEATURES = WindowFeatures(LAGS, rolling_grid(), DIFFS, PCT_CHANGES)


def add_window_features(
    df: DataFrame,
    series: Series,
    features: WindowFeatures = ALL_WINDOW_FEATURES,
    post_steps: Sequence[Step] = (),
    reread: bool = False,
) -> DataFrame:
    """Add the configured features in a single shuffle. Values never leak between series.

    ``post_steps`` run on the result in the same pass. ``reread`` is passed to ``run_steps``.
    """
    blocks = series.blocks(df)
    names = features.names(series.value)
    labeled_df, level = blocks.label(df.drop(*names)), series.value
    if features.pct_changes and features.pad_changes:
        labeled_df, level = (
            blocks.reusable(blocks.carry(labeled_df, {"_level": series.value_column})),
            "_level",
        )

    def compute(padded_df: DataFrame) -> DataFrame:
        if features.rolling or post_steps:
            step = sliding_step(
                names,
                partial(_compute_feature_arrays, features, series.value, level),
                features.lookback,
            )
            return run_steps(padded_df, blocks, step, *post_steps, reread=reread)
        columns = _build_window_columns(features, series.value, level, blocks.window())
        return blocks.spread(padded_df).withColumns(dict(zip(names, columns)))

    input_cols = [name for name in df.columns if name not in names]
    return blocks.slide(labeled_df, compute, before=features.lookback).selectExpr(
        *map(quoted, input_cols + names)
    )


def add_lags(df: DataFrame, series: Series, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add ``<value>_lag_<k>`` for each lag."""
    return add_window_features(df, series, WindowFeatures(lags=lags))


def add_rolling(
    df: DataFrame, series: Series, widths: Sequence[int] = WIDTHS
) -> DataFrame:
    """Add ``<value>_rolling_<mean|std|min|max>_<n>`` for each width."""
    return add_window_features(df, series, WindowFeatures(rolling=rolling_grid(widths)))


def add_changes(
    df: DataFrame,
    series: Series,
    diffs: Sequence[int] = DIFFS,
    pct_changes: Sequence[int] = PCT_CHANGES,
) -> DataFrame:
    """Add ``<value>_diff_<k>`` and ``<value>_pct_change_<k>``."""
    return add_window_features(
        df, series, WindowFeatures(diffs=diffs, pct_changes=pct_changes)
    )


def add_clock_windows(
    df: DataFrame, series: Series, lags: Sequence[int] = (1, 24, 168), width: int = 24
) -> DataFrame:
    """Add time-based lags and one trailing window, measured in hours. Timestamps must be unique per series.

    Series are split into time buckets, and rows near the end of a bucket are replicated into the next.
    """
    lookback = max((*lags, width))
    time = series.time
    value = series.value

    def compute(chunk: Chunk) -> list[np.ndarray]:
        # Map all blocks onto one time axis, separated by more than the lookback so no window spans two blocks.
        elapsed = np.diff(to_micros(chunk.table[time]), prepend=0)
        times = np.cumsum(
            np.where(chunk.place > 0, elapsed, lookback * MICROS_PER_HOUR + 1)
        )
        values, lagged = chunk.floats(value), []
        for lag in lags:
            target_times = times - lag * MICROS_PER_HOUR
            indices = np.searchsorted(times, target_times)
            lagged.append(
                np.where(times[indices] == target_times, values[indices], np.nan)
            )
        counts = np.arange(1, len(times) + 1) - np.searchsorted(
            times, times - width * MICROS_PER_HOUR, "right"
        )
        return [*lagged, counts.astype(float), *trailing_statistics(values, counts)]

    hour = to_epoch_hour(series.time_column)
    span = BLOCK_SPAN_PER_LOOKBACK * lookback
    bucketed = df.withColumn("_hour", hour).withColumn(
        "_own", F.floor(F.col("_hour") / span)
    )
    bucketed = bucketed.withColumn(
        "_stretch",
        F.expr(f"explode(sequence(_own, floor((_hour + {lookback}) / {span})))"),
    )
    names = [
        *(f"{value}_lag_{lag}h" for lag in lags),
        *(f"{name}_{width}h" for name in ("n", *STATISTICS)),
    ]
    return (
        run_steps(
            bucketed.drop("_hour"),
            Blocks((*series.keys, "_stretch"), series.order),
            block_step(names, compute),
        )
        .filter("_stretch = _own")
        .withColumn(f"n_{width}h", F.col(f"n_{width}h").cast("int"))
        .drop("_own", "_stretch")
    )


def _build_window_columns(
    features: WindowFeatures, value: str, level: str, window: WindowSpec
) -> list[Column]:
    """Build lags and changes as native window expressions, which run entirely in the JVM."""
    value_col = F.col(quoted(value))
    level_col = F.col(quoted(level))
    return [
        *(F.lag(value_col, offset).over(window) for offset in features.lags),
        *(
            value_col - F.lag(value_col, offset).over(window)
            for offset in features.diffs
        ),
        *(
            F.try_divide(level_col, F.lag(level_col, offset).over(window)) - 1
            for offset in features.pct_changes
        ),
    ]


def _compute_feature_arrays(
    features: WindowFeatures, value: str, level: str, chunk: Chunk
) -> list[np.ndarray]:
    """Compute all features in NumPy. Lags and changes are cheaper here once rolling statistics require the transfer."""

    def lag(array: np.ndarray, offset: int) -> np.ndarray:
        return chunk.reaching_back(lag_values(array, offset), offset)

    values = chunk.floats(value)
    levels = chunk.floats(level)
    denominators = np.where(levels == 0, np.nan, levels)
    rolling_stats = zip(moving_statistics(values, features.rolling), features.rolling)
    return [
        *(lag(values, offset) for offset in features.lags),
        *(
            chunk.reaching_back(statistic, width - 1)
            for statistic, (_, width) in rolling_stats
        ),
        *(values - lag(values, offset) for offset in features.diffs),
        *(levels / lag(denominators, offset) - 1 for offset in features.pct_changes),
    ]
