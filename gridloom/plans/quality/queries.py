"""Queries that detect and fix data quality issues in the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.validate import (
    fill_and_report,
    flag_and_report,
    quarantine_invalid_readings,
)
from gridloom.operators.cleaning import nullify_non_finite, drop_leading_nulls
from gridloom.operators.fill import score_fill_strategies
from gridloom.operators.gaps import fill_hourly_grid, find_gaps
from gridloom.operators.quality import describe_readings, profile_columns
from gridloom.operators.windows import WindowFeatures, add_window_features
from gridloom.plans.inputs import (
    FUEL,
    RAW_FUEL,
    READING_COLUMNS,
    load_complete_fuel,
    load_fuel_table,
    load_latest_fuel,
    load_raw_fuel,
)
from gridloom.sources.tables import load_table
from gridloom.workspace import checkpoint, new_folder


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return them with all their rejection reasons."""
    fuel_types = load_table(spark, data_dir, "fuel_types")
    quarantine = quarantine_invalid_readings(
        load_fuel_table(spark, data_dir), fuel_types, new_folder(spark, "validation")
    )
    return quarantine.select(
        "reading_id", "respondent", "type_name", "period", "reasons"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's shape and missing values, returning one row per column."""
    return profile_columns(load_fuel_table(spark, data_dir))


def describe_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the time and numeric columns after cleaning."""
    return describe_readings(load_complete_fuel(spark, data_dir))


def trim_leading_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the readings before each series' first non-null value."""
    return drop_leading_nulls(load_raw_fuel(spark, data_dir), RAW_FUEL)


def fill_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values by time-based interpolation within each series."""
    filled = fill_and_report(load_raw_fuel(spark, data_dir), RAW_FUEL, "interpolate")
    return filled.selectExpr(*READING_COLUMNS, "n_filled > 0 AS was_filled")


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing numeric and string values within each series."""
    return _carried(spark, data_dir, "forward_fill")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing numeric and string values within each series."""
    return _carried(spark, data_dir, "backward_fill")


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the value column and its lag and difference features with each column's global mean."""
    features = add_window_features(
        load_raw_fuel(spark, data_dir), RAW_FUEL, WindowFeatures(lags=(24,), diffs=(1,))
    )
    return fill_and_report(
        checkpoint(features.drop("respondent", "period")), RAW_FUEL, "mean"
    )


def fill_strategy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each fill strategy reconstructs the known values of each series."""
    return score_fill_strategies(*load_latest_fuel(spark, data_dir))


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the missing hours in each series and interpolate their values."""
    return fill_hourly_grid(*load_latest_fuel(spark, data_dir, hourly=True))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each range of consecutive hours in which a labelled series has no valid value."""
    return find_gaps(
        load_raw_fuel(spark, data_dir).filter("type_name IS NOT NULL"), RAW_FUEL
    )


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, flagging outliers by the IQR rule using exact global quartiles."""
    return flag_and_report(
        load_raw_fuel(spark, data_dir).select("reading_id", "value"), "iqr"
    )


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, flagging those more than three standard deviations from the global mean."""
    return flag_and_report(load_raw_fuel(spark, data_dir), "zscore")


def _carried(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    readings = load_fuel_table(spark, data_dir).select(
        *READING_COLUMNS, "respondent_name", "fueltype", "value_units"
    )
    return fill_and_report(nullify_non_finite(readings), RAW_FUEL, strategy).drop(
        "n_filled"
    )
