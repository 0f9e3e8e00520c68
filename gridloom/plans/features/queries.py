"""Queries that derive, scale and publish model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gridloom.operators.cleaning import (
    add_time_features,
    nullify_non_finite,
    filter_complete_readings,
)
from gridloom.operators.ordering import split_by_position
from gridloom.operators.series import Series
from gridloom.operators.windows import (
    LAGS,
    WindowFeatures,
    add_changes,
    add_clock_windows,
    add_lags,
    add_rolling,
    add_window_features,
    rolling_grid,
)
from gridloom.plans.inputs import (
    RAW_DEMAND,
    RAW_FUEL,
    READING_COLUMNS,
    load_fuel_table,
    load_latest_fuel,
    load_raw_demand,
    load_raw_fuel,
)
from gridloom.sources.files import write_parquet
from gridloom.sources.tables import load_table, repartition_small_scan
from gridloom.workspace import checkpoint, new_folder


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, cyclical encodings, calendar flags and the season for each reading."""
    return add_time_features(
        load_fuel_table(spark, data_dir).select("reading_id", "period")
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged values per series, at offsets from 1 to 168 rows (a week of hourly data)."""
    return add_lags(load_raw_fuel(spark, data_dir), RAW_FUEL)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, minimum and maximum per series at six window widths."""
    return add_rolling(load_raw_fuel(spark, data_dir), RAW_FUEL)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, daily and weekly differences, and hourly and daily rates of change, for each reading."""
    return add_changes(load_raw_fuel(spark, data_dir), RAW_FUEL)


def single_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and window features over the whole table as one series, for tables without a series key."""
    readings = load_raw_fuel(spark, data_dir).drop("respondent")
    series = Series((), ties=("type_name", "reading_id")).planned_for(readings)
    blocks = series.blocks(readings)
    features = WindowFeatures(
        lags=(1, 24, 168), diffs=(24,), rolling=(("mean", 24), ("max", 168))
    )

    def compute(padded_df: DataFrame) -> DataFrame:
        return add_window_features(
            blocks.number(padded_df, "position"), series, features
        )

    suffixes = [
        "lag_1",
        "lag_24",
        "lag_168",
        "diff_24",
        "rolling_mean_24",
        "rolling_max_168",
    ]
    features_df = blocks.slide(readings, compute, before=features.lookback)
    return features_df.select(
        "reading_id", "position", "value", *(f"value_{suffix}" for suffix in suffixes)
    )


def clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags and a 24-hour window that stay aligned despite missing or duplicate hours."""
    return add_clock_windows(*load_latest_fuel(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the readings in each series, labeling the first 80% as train and the rest as test."""
    split_df = split_by_position(load_raw_fuel(spark, data_dir), RAW_FUEL)
    return split_df.selectExpr(
        *READING_COLUMNS, "position", "if(is_train, 'train', 'test') AS split"
    )
