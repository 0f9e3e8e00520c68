"""Queries that fit, score and apply forecasting models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.forecasting.arima import (
    DEFAULT_ORDER,
    backtest_arima,
    compare_orders,
    compare_with_actuals,
    fit_arima_with_gaps,
    forecast_arima,
    score_arima,
    search_orders,
)
from gridloom.forecasting.baselines import score_baselines
from gridloom.forecasting.day_shapes import (
    cluster_daily_profiles,
    compute_daily_profiles,
)
from gridloom.forecasting.diagnostics import autocorrelations, one_step_filter
from gridloom.forecasting.linear import forecast_recursively
from gridloom.forecasting.seasonal import decompose
from gridloom.jobs.forecast import (
    publish_outlook,
    train_arima,
    train_pooled_models,
    train_shared_model,
)
from gridloom.operators.ordering import TRAIN_SHARE
from gridloom.plans.inputs import (
    RAW_FUEL,
    load_fuel_table,
    load_latest_demand,
    load_latest_fuel,
    load_raw_fuel,
)
from gridloom.workspace import checkpoint, new_folder

# Constant mean, random walk, the default model, and a stationary model that can capture cycles.
CANDIDATE_ORDERS = ((0, 0, 0), (0, 1, 0), DEFAULT_ORDER, (2, 0, 1))


def arima_train_and_score(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[int] = DEFAULT_ORDER,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Fit and save an ARIMA model on each fuel series' training split, then score it on the test split."""
    readings, series = load_latest_fuel(spark, data_dir)
    readings = checkpoint(readings)
    models = train_arima(
        readings, series, new_folder(spark, "arima"), order, train_share
    )
    scores = score_arima(models, readings, series, train_share)
    columns = (
        "n_train",
        "n_test",
        "status",
        "ar",
        "ma",
        "sigma2",
        "log_likelihood",
        "rmse",
    )
    return _extract_first_coefficients(scores.select(*series.keys, *columns))


def arima_forecast(
    spark: SparkSession, data_dir: str, steps: int | None = None
) -> DataFrame:
    """Compare each respondent's held-out demand with the forecast from a saved ARIMA(1,1,1) model."""
    readings, series = load_latest_demand(spark, data_dir)
    forecasts = forecast_arima(
        train_arima(readings, series, new_folder(spark, "arima")), steps
    )
    comparison = compare_with_actuals(
        _extract_first_coefficients(forecasts), readings, series
    )
    return comparison.select(
        "respondent", "step", "period", "actual", "ar", "ma", "forecast"
    )


def arima_generation_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each respondent's total generation forecast for the next 24 hours."""
    return _extract_first_coefficients(
        publish_outlook(load_fuel_table(spark, data_dir), new_folder(spark, "arima"))
    )


def arima_fit_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1,1,1) to each demand series on an hourly grid, treating gaps as missing observations."""
    return _extract_first_coefficients(
        fit_arima_with_gaps(*load_latest_demand(spark, data_dir, hourly=True))
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine ARIMA orders to each demand series and select the best by AIC."""
    return search_orders(*load_latest_demand(spark, data_dir))


def arima_order_scores(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[Sequence[int]] = CANDIDATE_ORDERS,
) -> DataFrame:
    """Compute each order's test error per demand series. Unlike AIC, it is comparable across values of d."""
    return compare_orders(*load_latest_demand(spark, data_dir), orders)


def arima_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-ahead error of ARIMA(1,1,1), refitted at five forecast origins per demand series."""
    return _extract_first_coefficients(
        backtest_arima(*load_latest_demand(spark, data_dir))
    ).drop("sigma2", "log_likelihood")


def arima_one_step_filter(
    spark: SparkSession, data_dir: str, ar: float = 0.6, ma: float = 0.3
) -> DataFrame:
    """Compute one-step-ahead predictions and residuals per fuel series using the given ARIMA(1,1,1) coefficients."""
    return one_step_filter(*load_latest_fuel(spark, data_dir), ar, ma)


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each fuel series and its differences, for lags of up to a week of rows."""
    return autocorrelations(*load_latest_fuel(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel series' trend, daily and weekly seasonality, residual and seasonally adjusted values."""
    return decompose(*load_latest_fuel(spark, data_dir, hourly=True))


def baseline_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test errors of three baseline forecasts per raw series, as benchmarks for fitted models."""
    return score_baselines(load_raw_fuel(spark, data_dir), RAW_FUEL)


def linear_fuel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out readings with one linear model per fuel, pooled across respondents."""
    return train_pooled_models(
        *load_latest_fuel(spark, data_dir), ["type_name"], new_folder(spark, "linear")
    )


def recursive_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each respondent's demand 48 hours ahead with an autoregressive model."""
    return forecast_recursively(*load_latest_demand(spark, data_dir))


def global_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out demand one step ahead with a single nonlinear model for all respondents."""
    # Two lags beyond 24 hours capture the demand trend leading up to the same hour yesterday.
    root = new_folder(spark, "demand-model")
    return train_shared_model(
        *load_latest_demand(spark, data_dir), root, history=26, horizon=1
    ).drop("step")


def sequence_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each day of held-out demand from the previous day with a single model for all respondents."""
    root = new_folder(spark, "sequence-model")
    return train_shared_model(
        *load_latest_demand(spark, data_dir), root, history=24, horizon=24
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete day of demand to one of four daily profile clusters."""
    return cluster_daily_profiles(
        compute_daily_profiles(*load_latest_demand(spark, data_dir, hourly=True))
    )


def _extract_first_coefficients(models: DataFrame) -> DataFrame:
    """Replace the AR and MA coefficient arrays with their first elements."""
    return models.withColumns({name: F.get(name, 0) for name in ("ar", "ma")})
