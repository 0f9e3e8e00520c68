"""Per-group ridge regression on lag features.

Spark reduces each group to its means and covariances using partial aggregation, so groups can be
of any size. Only the small normal equations are solved in NumPy.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.clock import hours
from gridloom.functions.names import quoted
from gridloom.functions.numbers import root_mean_square
from gridloom.operators.arrays import from_matrix, to_floats, to_matrix
from gridloom.operators.cleaning import add_time_features
from gridloom.operators.joins import join_lookup, null_safe_join
from gridloom.operators.ordering import TRAIN_SHARE, split_by_position
from gridloom.operators.series import Series
from gridloom.operators.windows import WindowFeatures, add_lags
from gridloom.workspace import checkpoint


class PooledModels(NamedTuple):
    """Fitted ``models`` with their coefficients and test RMSE, and ``predictions`` for the test rows."""

    models: DataFrame
    predictions: DataFrame


def fit_ridge(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    min_rows: int = 1,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression for each group with at least ``min_rows`` complete rows.

    Minimizes the squared errors plus ``penalty`` times the squared feature weights, on unscaled data.
    Returns ``n_rows`` and ``weights`` (the intercept, then the feature weights) per group.
    """
    columns = [quoted(name) for name in (*features, target)]
    n_features = len(features)

    @F.arrow_udf("array<double>")
    def solve_ridge(
        counts: pa.Array, mean_lists: pa.Array, covariance_lists: pa.Array
    ) -> pa.Array:
        means = to_matrix(mean_lists)
        scatter = (
            to_matrix(covariance_lists).reshape(-1, n_features, n_features + 1)
            * to_floats(counts)[:, None, None]
        )
        slopes = np.linalg.solve(
            scatter[:, :, :n_features] + penalty * np.eye(n_features),
            scatter[:, :, n_features:],
        )[:, :, 0]
        return from_matrix(
            np.column_stack(
                (
                    means[:, n_features] - (slopes * means[:, :n_features]).sum(axis=1),
                    slopes,
                )
            )
        )

    means_sql = ", ".join(f"avg({name})" for name in columns)
    covariances_sql = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})"
        for a in columns[:n_features]
        for b in columns
    )
    agg_exprs = (
        "count(*) AS n_rows",
        f"array({means_sql}) AS means",
        f"array({covariances_sql}) AS covariances",
    )
    keys = [quoted(key) for key in by]
    return (
        df.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .filter(F.col("n_rows") >= min_rows)
        .select(
            *keys,
            "n_rows",
            solve_ridge("n_rows", "means", "covariances").alias("weights"),
        )
    )


def fit_pooled(
    df: DataFrame,
    series: Series,
    by: Sequence[str],
    lags: Sequence[int] = (1, 2, 3, 24),
    min_rows: int = 50,
    train_share: float = TRAIN_SHARE,
) -> PooledModels:
    """Fit one model per ``by`` group on lag and hour-of-day features, pooling the training rows of its series."""
    features = [*WindowFeatures(lags=lags).names(series.value), "hour_sin", "hour_cos"]
    samples = add_time_features(
        _split_with_lags(df, series, lags, train_share), series.time
    )
    samples = checkpoint(
        samples.select(*series.identity, series.value, "is_train", *features).dropna(
            subset=features
        )
    )
    models = checkpoint(
        fit_ridge(samples.filter("is_train"), by, features, series.value, min_rows)
    )

    terms = (
        f"weights[{index}] * {name}" for index, name in enumerate(features, start=1)
    )
    predictions = join_lookup(
        samples.filter("NOT is_train"), models, by, "inner"
    ).selectExpr(
        *series.identity,
        f"{series.value} AS actual",
        f"weights[0] + {' + '.join(terms)} AS prediction",
    )
    metrics = predictions.groupBy(*by).agg(
        root_mean_square(F.col("prediction") - F.col("actual")).alias("rmse")
    )
    coefficients = F.map_from_arrays(F.lit(["intercept", *features]), "weights").alias(
        "coefficients"
    )
    return PooledModels(
        null_safe_join(models, metrics, by).select(*by, "n_rows", coefficients, "rmse"),
        predictions,
    )


def forecast_recursively(
    df: DataFrame,
    series: Series,
    lags: Sequence[int] = (1, 2, 24),
    steps: int = 48,
    min_length: int = 72,
) -> DataFrame:
    """Fit each series on its own lags and forecast ``steps`` hours ahead, feeding predictions back as inputs."""
    features = WindowFeatures(lags=lags).names(series.value)
    max_lag = max(lags)
    samples = checkpoint(_split_with_lags(df, series, lags, train_share=1))
    models = fit_ridge(
        samples.dropna(subset=features),
        series.keys,
        features,
        series.value,
        max(min_length - max_lag, 1),
    )
    tails = (
        samples.filter(f"position > n_train - {max_lag}")
        .groupBy(*series.keys)
        .agg(
            F.max(series.time).alias("last_period"),
            F.sort_array(F.collect_list(F.struct("position", series.value)))[
                series.value
            ].alias("tail"),
        )
    )

    @F.arrow_udf("array<double>")
    def forecast(weight_lists: pa.Array, tail_lists: pa.Array) -> pa.Array:
        weights = to_matrix(weight_lists)
        values = np.hstack((to_matrix(tail_lists), np.empty((len(weights), steps))))
        for t in range(max_lag, max_lag + steps):
            values[:, t] = weights[:, 0] + (
                weights[:, 1:] * values[:, t - np.array(lags)]
            ).sum(axis=1)
        return from_matrix(values[:, max_lag:])

    step = F.col("place") + 1
    return (
        null_safe_join(models, tails, series.keys, "inner")
        .select(
            *series.keys,
            "last_period",
            F.posexplode(forecast("weights", "tail")).alias("place", "forecast"),
        )
        .select(
            *series.keys,
            step.alias("step"),
            (F.col("last_period") + hours(step)).alias(series.time),
            "forecast",
        )
    )


def _split_with_lags(
    df: DataFrame, series: Series, lags: Sequence[int], train_share: float
) -> DataFrame:
    series = series.planned_for(df)
    blocks = series.blocks(df)

    def split_and_add_lags(padded_df: DataFrame) -> DataFrame:
        return add_lags(split_by_position(padded_df, series, train_share), series, lags)

    return blocks.slide(blocks.reusable(df), split_and_add_lags, before=max(lags))
