"""Train and persist models, then forecast from the persisted models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.forecasting.arima import (
    DEFAULT_ORDER,
    compare_with_actuals,
    fit_arima,
    forecast_arima,
    with_rmse,
)
from gridloom.forecasting.linear import fit_pooled
from gridloom.forecasting.shared_model import SharedModel
from gridloom.functions.clock import hours
from gridloom.functions.numbers import root_mean_square
from gridloom.operators.gaps import fill_hourly_grid
from gridloom.operators.mix import HOUR_KEYS, total_output
from gridloom.operators.ordering import TRAIN_SHARE
from gridloom.operators.series import Series
from gridloom.operators.versions import deduplicate_fuel
from gridloom.session import task_count
from gridloom.sources.files import write_parquet
from gridloom.workspace import checkpoint

logger = logging.getLogger(__name__)


def train_arima(
    df: DataFrame,
    series: Series,
    root: str,
    order: Sequence[int] = DEFAULT_ORDER,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Fit one ARIMA model per series, overwrite ``<root>/models``, and return the reloaded table."""
    return write_parquet(fit_arima(df, series, order, train_share), f"{root}/models")


def evaluate_arima(
    df: DataFrame,
    series: Series,
    root: str,
    order: Sequence[int] = DEFAULT_ORDER,
    train_share: float = TRAIN_SHARE,
) -> tuple[DataFrame, DataFrame]:
    """Run ``train_arima`` and forecast the held-out values. Writes and returns ``forecasts`` and ``scores``.

    The scores contain each series' test ``rmse`` and its ``status``, which gives the reason for a failed fit.
    """
    models = train_arima(df, series, root, order, train_share)
    forecasts = compare_with_actuals(forecast_arima(models), df, series, train_share)
    columns = [
        *series.keys,
        "status",
        "step",
        series.time,
        "actual",
        "ar",
        "ma",
        "forecast",
    ]
    forecasts = write_parquet(forecasts.select(*columns), f"{root}/forecasts")
    scores = with_rmse(models, forecasts, series).select(*series.keys, "status", "rmse")
    scores = write_parquet(scores, f"{root}/scores")
    logger.info(
        "Series by status: %s", dict(scores.groupBy("status").count().collect())
    )
    return forecasts, scores


def publish_outlook(fuel_readings: DataFrame, root: str, steps: int = 24) -> DataFrame:
    """Forecast each respondent's total output ``steps`` hours past its last period and overwrite ``<root>/outlook``."""
    series = Series(("respondent",))
    totals = total_output(
        deduplicate_fuel(fuel_readings, hourly=True, together=HOUR_KEYS).rows
    )
    totals = fill_hourly_grid(
        totals.repartition(task_count(totals.sparkSession), "respondent"), series
    )
    forecasts = forecast_arima(fit_arima(totals, series, train_share=1), steps)
    period = (F.col("last_period") + hours(F.col("step"))).alias("period")
    outlook = forecasts.select(
        "respondent", "step", period, "n_train", "ar", "ma", "forecast"
    )
    return write_parquet(outlook, f"{root}/outlook")


def train_pooled_models(
    df: DataFrame, series: Series, group_cols: Sequence[str], root: str
) -> DataFrame:
    """Fit one linear model per group and write its coefficients and test RMSE to ``<root>/models``.

    Returns the predictions for the test set.
    """
    models, predictions = fit_pooled(df, series, group_cols)
    write_parquet(models, f"{root}/models")
    return predictions


def train_shared_model(
    df: DataFrame, series: Series, root: str, history: int, horizon: int
) -> DataFrame:
    """Train one model on all series, save it to ``<root>/model.json``, and reload it to predict the test set.

    Writes and returns ``<root>/predictions``, and logs the test RMSE of each step.
    """
    spark = df.sparkSession
    model = SharedModel.untrained(history, horizon)
    windows = checkpoint(model.windows(df, series))
    model.fit(windows).save(spark, f"{root}/model.json")

    predictions = SharedModel.load(spark, f"{root}/model.json").predict(windows, series)
    predictions = write_parquet(predictions, f"{root}/predictions")
    rmse_by_step = predictions.groupBy("step").agg(
        root_mean_square(F.col("prediction") - F.col("actual"))
    )
    logger.info("Test RMSE by step: %s", dict(sorted(rmse_by_step.collect())))
    return predictions
