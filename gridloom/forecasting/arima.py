"""Per-series ARIMA models: fitting, forecasting, scoring, order search and backtesting.

The input must have one finite value per series and timestamp (see ``operators.versions``). That
deduplication runs in Spark, so a task receives at most 8,784 values per year of an hourly series,
regardless of its raw row count. Each model is a row containing all the state needed to forecast.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.forecasting.arma import (
    expected_shocks,
    likelihood,
    recursive_filter,
    spanned_likelihood,
)
from gridloom.forecasting.estimation import Estimate, maximize_likelihood
from gridloom.functions.names import quoted
from gridloom.functions.numbers import root_mean_square
from gridloom.operators.arrays import (
    MICROS_PER_HOUR,
    Record,
    aggregate_blocks,
    to_floats,
    to_micros,
)
from gridloom.operators.blocks import Blocks
from gridloom.operators.cuts import BLOCK
from gridloom.operators.joins import null_safe_join
from gridloom.operators.ordering import TRAIN_SHARE, held_out
from gridloom.operators.series import Series

MIN_TRAIN = 10
MIN_TRAIN_FOR_SEARCH = 30

_ESTIMATE_SCHEMA = (
    "ar array<double>, ma array<double>, sigma2 double, log_likelihood double"
)
# A forecast path can have thousands of steps, so use small batches to limit memory usage.
_PATHS_PER_BATCH = 256


class Order(NamedTuple):
    """ARIMA order: the number of autoregressive terms (p), differences (d) and moving-average terms (q)."""

    p: int
    d: int
    q: int


DEFAULT_ORDER = Order(1, 1, 1)


def fit_arima(
    df: DataFrame,
    series: Series,
    order: Sequence[int] = DEFAULT_ORDER,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Fit an ARIMA model to the first ``train_share`` of each series by exact maximum likelihood.

    A mean is estimated only if d = 0. Returns one row per series, with a ``status`` of too_short,
    constant, failed (numerical overflow) or ok. The model columns are null unless the status is ok.
    """
    order = Order(*order)
    if min(order) < 0 or not 0 <= train_share <= 1:
        raise ValueError(
            "The order must not be negative and train_share must lie between 0 and 1"
        )

    def fit_series(times: np.ndarray, values: np.ndarray) -> Iterator[Record]:
        n_train = int(len(values) * train_share)
        last_period = int(times[n_train - 1]) if n_train else None
        split_info = {
            "n_train": n_train,
            "n_test": len(values) - n_train,
            "last_period": last_period,
        }
        yield split_info | _fit_model(values[:n_train], order)

    schema = (
        f"n_train bigint, n_test bigint, status string, {_ESTIMATE_SCHEMA}, d int, mean double, "
        "last_period timestamp_ntz, last_values array<double>, last_shocks array<double>"
    )
    return _apply_per_series(df, series, fit_series, schema)


def forecast_arima(models_df: DataFrame, steps: int | None = None) -> DataFrame:
    """Return a ``forecast`` row per fitted model and 1-based ``step``. ``steps`` defaults to the test set length."""

    def add_forecast_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PATHS_PER_BATCH):
                chunk = batch.slice(offset, _PATHS_PER_BATCH)
                paths = [
                    _forecast(model, model["n_test"] if steps is None else steps)
                    for model in chunk.to_pylist()
                ]
                yield chunk.append_column(
                    "_path", pa.array(paths, pa.list_(pa.float64()))
                )

    schema = StructType([*models_df.schema, *StructType.fromDDL("_path array<double>")])
    paths_df = models_df.filter("status = 'ok'").mapInArrow(add_forecast_paths, schema)
    forecasts_df = paths_df.select(
        *map(quoted, models_df.columns), F.posexplode("_path").alias("step", "forecast")
    )
    return forecasts_df.withColumn("step", F.col("step") + 1)


def compare_with_actuals(
    forecasts_df: DataFrame,
    df: DataFrame,
    series: Series,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Join each forecast step to the timestamp and ``actual`` value of its matching test row, if any."""
    # Hint a sort-merge join: Spark estimates the forecasts' size from the model table and might broadcast them.
    return null_safe_join(
        forecasts_df.hint("merge"),
        held_out(df, series, train_share),
        [*series.keys, "step"],
    )


def score_arima(
    models_df: DataFrame,
    df: DataFrame,
    series: Series,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Add each model's forecast ``rmse`` over its entire test set, without refitting."""
    return with_rmse(
        models_df,
        compare_with_actuals(forecast_arima(models_df), df, series, train_share),
        series,
    )


def with_rmse(
    models_df: DataFrame, comparison_df: DataFrame, series: Series
) -> DataFrame:
    """Add each model's ``rmse``, computed from the output of ``compare_with_actuals``."""
    keys = [*series.keys, "status"]
    error = F.col("forecast") - F.col("actual")
    return null_safe_join(
        models_df,
        comparison_df.groupBy(*map(quoted, keys)).agg(
            root_mean_square(error).alias("rmse")
        ),
        keys,
    )


def compare_orders(
    df: DataFrame,
    series: Series,
    orders: Sequence[Sequence[int]],
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Return the fit ``status`` and test ``rmse`` per series and (p, d, q). ``is_best`` flags the lowest RMSE."""
    orders = [Order(*order) for order in orders]

    def score_orders(_: np.ndarray, values: np.ndarray) -> Iterator[Record]:
        train, test = np.split(values, [int(len(values) * train_share)])
        models = {order: _fit_model(train, order) for order in orders}
        errors = {
            order: _rmse(test, _forecast(model, len(test)))
            for order, model in models.items()
            if model["status"] == "ok" and len(test)
        }
        best = min(errors, key=errors.get, default=None)
        for order, model in models.items():
            yield order._asdict() | {
                "status": model["status"],
                "rmse": errors.get(order),
                "is_best": order == best,
            }

    return _apply_per_series(
        df,
        series,
        score_orders,
        "p int, d int, q int, status string, rmse double, is_best boolean",
    )


def search_orders(
    df: DataFrame,
    series: Series,
    max_p: int = 2,
    max_q: int = 2,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Grid search ARIMA(p, 1, q) up to ``max_p`` and ``max_q``. ``is_best`` flags the lowest AIC per series."""

    def search_grid(_: np.ndarray, values: np.ndarray) -> Iterator[Record]:
        train = values[: int(len(values) * train_share)]
        diffs = np.diff(train)
        if len(train) < MIN_TRAIN_FOR_SEARCH or not diffs.any():
            return
        fits: dict[tuple[int, int], Estimate] = {}
        for p, q in product(range(max_p + 1), range(max_q + 1)):
            nested_fits = [
                fits[order] for order in ((p - 1, q), (p, q - 1)) if order in fits
            ]
            fits[p, q] = maximize_likelihood(
                partial(likelihood, diffs), p, q, len(diffs), nested_fits
            )
        aic = {
            order: 2 * (sum(order) + 1) - 2 * fit.log_likelihood
            for order, fit in fits.items()
        }
        best = min(aic, key=aic.get)
        for (p, q), fit in fits.items():
            yield {
                "p": p,
                "q": q,
                "aic": aic[p, q],
                "is_best": (p, q) == best,
            } | fit._asdict()

    return _apply_per_series(
        df,
        series,
        search_grid,
        f"p int, q int, {_ESTIMATE_SCHEMA}, aic double, is_best boolean",
    )


def backtest_arima(
    df: DataFrame,
    series: Series,
    order: Sequence[int] = DEFAULT_ORDER,
    train_percents: Sequence[int] = (50, 60, 70, 80, 90),
    horizon: int = 24,
) -> DataFrame:
    """Run an expanding-window backtest per series, scoring ARIMA and a last-value baseline over ``horizon`` steps."""
    order = Order(*order)

    def backtest_series(_: np.ndarray, values: np.ndarray) -> Iterator[Record]:
        for fold, percent in enumerate(train_percents, start=1):
            n_train = len(values) * percent // 100
            model = _fit_model(values[:n_train], order)
            test = values[n_train : n_train + horizon]
            if model["status"] == "ok" and len(test):
                forecast = _forecast(model, len(test))
                last_value = values[n_train - 1]
                scores = {
                    "rmse": _rmse(test, forecast),
                    "naive_rmse": _rmse(test, last_value),
                }
                yield {
                    "fold": fold,
                    "n_train": n_train,
                    "n_test": len(test),
                } | model | scores

    schema = f"fold int, n_train bigint, n_test int, {_ESTIMATE_SCHEMA}, rmse double, naive_rmse double"
    return _apply_per_series(df, series, backtest_series, schema)


def fit_arima_with_gaps(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Fit ARIMA(1,1,1) to hour-aligned series using their timestamps, treating gaps as missing observations."""

    def fit_series(times: np.ndarray, values: np.ndarray) -> Iterator[Record]:
        diffs = np.diff(values)
        spans = np.diff(times) // MICROS_PER_HOUR
        counts = {"n_values": len(values), "n_missing": int((spans - 1).sum())}
        if len(values) < MIN_TRAIN:
            yield counts | {"status": "too_short"}
        elif not diffs.any():
            yield counts | {"status": "constant"}
        else:
            length = max(len(diffs), int(spans.max()))
            yield counts | _to_fit_record(
                maximize_likelihood(
                    partial(spanned_likelihood, diffs, spans), 1, 1, length
                )
            )

    return _apply_per_series(
        hourly_df,
        series,
        fit_series,
        f"n_values bigint, n_missing bigint, status string, {_ESTIMATE_SCHEMA}",
    )


def _apply_per_series(
    df: DataFrame,
    series: Series,
    func: Callable[[np.ndarray, np.ndarray], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each series' ordered timestamps and values, and return its records with the series keys."""
    blocks = Blocks(series.keys, series.order)
    time_col = series.time
    value_col = series.value

    def apply_to_group(group: pa.Table) -> list[Record]:
        with np.errstate(all="ignore"):
            return list(func(to_micros(group[time_col]), to_floats(group[value_col])))

    labelled_df = blocks.label(df.select(*map(quoted, (*series.identity, value_col))))
    return aggregate_blocks(labelled_df, blocks, schema, apply_to_group).drop(BLOCK)


def _fit_model(train: np.ndarray, order: Order) -> Record:
    p, d, q = order
    if len(train) < max(MIN_TRAIN, p + d + q + 2):
        return {"status": "too_short"}
    diffs = np.diff(train, d)
    if train.min() == train.max() or not diffs.any():
        return {"status": "constant"}

    mean = 0.0 if d else diffs.mean()
    fit = maximize_likelihood(partial(likelihood, diffs - mean), p, q, len(diffs))
    if not d and p + q:
        mean = _estimate_gls_mean(diffs, fit)
        fit = maximize_likelihood(
            partial(likelihood, diffs - mean), p, q, len(diffs), [fit]
        )
    model = _to_fit_record(fit)
    if model["status"] != "ok":
        return model
    shocks = expected_shocks(diffs - mean, fit.ar, fit.ma)
    state = {
        "last_values": train[len(train) - p - d :],
        "last_shocks": shocks[len(shocks) - q :],
    }
    return model | state | {"d": d, "mean": mean}


def _estimate_gls_mean(values: np.ndarray, fit: Estimate) -> float:
    """Estimate the generalized least-squares mean by minimizing the noise variance, which is quadratic in the mean."""
    sample_mean, step = values.mean(), values.std()
    candidates = (sample_mean - step, sample_mean, sample_mean + step)
    var_lo, var_mid, var_hi = (
        likelihood(values - mean, fit.ar[None], fit.ma[None]).sigma2[0]
        for mean in candidates
    )
    return sample_mean + step * (var_lo - var_hi) / (
        2 * (var_lo - 2 * var_mid + var_hi)
    )


def _rmse(actual: np.ndarray, forecast: np.ndarray | float) -> float:
    return np.sqrt(np.mean((actual - forecast) ** 2))


def _to_fit_record(fit: Estimate) -> Record:
    return (
        {"status": "ok"} | fit._asdict()
        if np.isfinite(fit.log_likelihood)
        else {"status": "failed"}
    )


def _forecast(model: Record, steps: int) -> np.ndarray:
    ar, ma, levels, shocks = (
        np.asarray(model[name], float)
        for name in ("ar", "ma", "last_values", "last_shocks")
    )
    history_terms = np.zeros(steps + max(len(ar), len(ma)))
    for coeffs, history in (
        (ar, np.diff(levels, model["d"]) - model["mean"]),
        (ma, shocks),
    ):
        for step in range(len(coeffs)):
            history_terms[step] += coeffs[step:] @ history[step:][::-1]
    forecast = recursive_filter(history_terms[:steps], -ar) + model["mean"]
    for diff_order in reversed(range(model["d"])):
        forecast = np.diff(levels, diff_order)[-1] + np.cumsum(forecast)
    return forecast
