"""Naive baseline forecasts for benchmarking fitted models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.clock import hours
from gridloom.functions.names import quoted
from gridloom.functions.numbers import root_mean_square
from gridloom.operators.ordering import TRAIN_SHARE, split_by_position
from gridloom.operators.series import Series

HOURS_PER_DAY = 24


def score_baselines(
    df: DataFrame, series: Series, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Compute the test RMSE per series and baseline ``model``: last training value, training mean and last day.

    All three forecasts are constant within each slot of the daily cycle, so each series is aggregated to
    24 slots, and a slot's squared error is derived from the mean and variance of its test values.
    """
    keys = [quoted(key) for key in series.keys]
    value_col = quoted(series.value)
    train_sql = f"if(is_train, {value_col}, NULL)"
    test_sql = f"if(is_train, NULL, {value_col})"
    aggregations = {
        "train_sum": f"sum({train_sql})",
        "train_count": f"count({train_sql})",
        "last_position": f"max(if({train_sql} IS NULL, NULL, position))",
        "last_train": f"max_by({value_col}, if({train_sql} IS NULL, NULL, position))",
        "last_day": f"max(if(n_train >= {HOURS_PER_DAY} AND position > n_train - {HOURS_PER_DAY}, {train_sql}, NULL))",
        "n_test": f"count({test_sql})",
        "test_mean": f"avg({test_sql})",
        "test_variance": f"var_pop({test_sql})",
    }
    slot_stats_df = (
        split_by_position(df, series, train_share)
        .groupBy(*keys, "n_train", F.expr(f"position % {HOURS_PER_DAY} AS slot"))
        .agg(*[F.expr(sql).alias(name) for name, sql in aggregations.items()])
    )
    series_window = Window.partitionBy(*keys, "n_train")
    forecast_exprs = {
        "last_value": F.max_by("last_train", "last_position").over(series_window),
        "mean": F.try_divide(
            F.sum("train_sum").over(series_window),
            F.sum("train_count").over(series_window),
        ),
        "last_day": F.col("last_day"),
    }
    n_scored_sql = "sum(if(forecast IS NULL, 0, n_test))"
    sse_sql = "sum(n_test * (test_variance + pow(test_mean - forecast, 2)))"
    return (
        slot_stats_df.withColumns(forecast_exprs)
        .unpivot(
            [*keys, "n_train", "n_test", "test_mean", "test_variance"],
            list(forecast_exprs),
            "model",
            "forecast",
        )
        .groupBy(*keys, "model", "n_train")
        .agg(
            F.expr(f"{n_scored_sql} AS n_scored"),
            F.expr(f"sqrt(try_divide({sse_sql}, {n_scored_sql})) AS rmse"),
        )
    )


def daily_naive_errors(current_df: DataFrame) -> DataFrame:
    """Compute the bias and RMSE of the seasonal naive forecast (24-hour lag) per respondent and day."""
    next_day = (F.col("period") + hours(HOURS_PER_DAY)).alias("period")
    forecasts_df = current_df.select(
        "respondent", next_day, F.col("value").alias("forecast")
    )
    error = F.col("forecast") - F.col("value")
    return (
        current_df.join(forecasts_df, ["respondent", "period"])
        .groupBy("respondent", F.col("period").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(error).alias("bias"),
            root_mean_square(error).alias("rmse"),
        )
    )
