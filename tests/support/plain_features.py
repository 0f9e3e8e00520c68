"""A pandas reference implementation of the full feature table, computed one series at a time."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tests.support.compare import run_sql


def feature_table(
    data_dir: str, table: str, keys: list[str], row_id: str
) -> pd.DataFrame:
    df = run_sql(
        data_dir, f"SELECT {row_id}, {', '.join(keys)}, period, value FROM {table}"
    ).to_pandas()
    df["value"] = df["value"].where(np.isfinite(df["value"]))
    df = df.sort_values(["period", row_id], ignore_index=True)
    df = pd.concat(
        [_window_features(series) for _, series in df.groupby(keys, dropna=False)]
    )

    value = df["value"]
    q1, q3 = value.quantile([0.25, 0.75])
    df = df.assign(
        value_zscore=(value - value.mean()) / value.std(),
        value_percentile=value.rank() / value.count(),
        is_outlier=value.notna()
        & ~value.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
        quarter=df["period"].dt.quarter.astype(float),
    )
    if "type_name" in keys:
        df = _with_mix(df)

    times = df["period"].to_numpy().astype("datetime64[us]").astype(np.int64)
    series_indices = df.groupby("series").indices.values()
    for name in df.select_dtypes(float):
        filled = df[name].to_numpy(copy=True)
        for indices in series_indices:
            filled[indices] = interpolate(times[indices], filled[indices])
        df[name] = filled
    period_dt = df["period"].dt
    return df.assign(
        hour=period_dt.hour,
        day_of_month=period_dt.day,
        month=period_dt.month,
        year=period_dt.year,
    )


def standardize(df: pd.DataFrame) -> pd.DataFrame:
    def zscore(values: pd.Series) -> pd.Series:
        return (
            values * 0
            if values.min() == values.max()
            else (values - values.mean()) / values.std(ddof=0)
        )

    return df.assign(**{name: zscore(df[name]) for name in df.select_dtypes(float)})


def interpolate(times: np.ndarray, values: np.ndarray) -> np.ndarray:
    observed_times = pd.Series(np.where(np.isnan(values), np.nan, times - times[0]))
    start = observed_times.ffill()
    end = observed_times.bfill()
    series = pd.Series(values)
    weight = ((times - times[0] - start) / (end - start)).where(end > start)
    return (
        (series.ffill() + weight * (series.bfill() - series.ffill()))
        .fillna(series.ffill())
        .to_numpy()
    )


def _window_features(series: pd.DataFrame) -> pd.DataFrame:
    series = series.iloc[series["value"].notna().to_numpy().argmax() :]
    value = series["value"]
    filled = series["value"].ffill()
    features = {f"value_lag_{k}": value.shift(k) for k in (1, 2, 3, 6, 12, 24, 48, 168)}
    features |= {f"value_diff_{k}": value - value.shift(k) for k in (1, 24, 168)}
    features |= {
        f"value_pct_change_{k}": filled / filled.shift(k).replace(0, np.nan) - 1
        for k in (1, 24)
    }
    for window_size in (3, 6, 12, 24, 48, 168):
        windows = sliding_window_view(
            np.concatenate((np.full(window_size - 1, np.nan), value)), window_size
        )
        stats = {
            "mean": windows.mean(1),
            "std": windows.std(1, ddof=1),
            "min": windows.min(1),
            "max": windows.max(1),
        }
        features |= {
            f"value_rolling_{name}_{window_size}": result
            for name, result in stats.items()
        }
    return pd.concat(
        [series, pd.DataFrame(features | {"series": series.index[0]})], axis=1
    )


def _with_mix(df: pd.DataFrame) -> pd.DataFrame:
    group_keys = ["respondent", "period"]
    ranked = df[df["value"].notna()].sort_values(
        ["value", "type_name"], ascending=[False, True]
    )
    dominant_fuels = (
        ranked.drop_duplicates(group_keys)
        .set_index(group_keys)["type_name"]
        .rename("dominant_fuel")
    )
    total = df.groupby(group_keys)["value"].transform("sum")
    percentage = 100 * df["value"] / total.replace(0, np.nan)
    return df.assign(total_generation=total, fuel_percentage=percentage).join(
        dominant_fuels, on=group_keys
    )
