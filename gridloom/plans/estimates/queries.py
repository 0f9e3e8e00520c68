"""Approximate queries that accept a small, bounded error to run in a single pass with fixed memory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.sketches import (
    add_estimated_percentile,
    bands_from_summaries,
    estimate_distinct_readings,
    estimate_quartiles,
    flag_outliers_approx,
    summarize_days,
)
from gridloom.plans.inputs import (
    FIRST_DAY,
    FUEL,
    LAST_DAY,
    load_complete_fuel,
    load_fuel_table,
    load_raw_fuel,
)
from gridloom.sources.files import write_parquet
from gridloom.workspace import new_folder


def approx_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum per series."""
    return estimate_quartiles(load_complete_fuel(spark, data_dir), FUEL.keys)


def approx_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier readings with the IQR rule, using approximate global quartiles."""
    return flag_outliers_approx(
        load_raw_fuel(spark, data_dir).select("reading_id", "value")
    )


def approx_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reading's global percentile rank to within 0.01."""
    return add_estimated_percentile(
        load_raw_fuel(spark, data_dir).select("reading_id", "value")
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct readings per month across overlapping snapshots, for sizing a compaction."""
    return estimate_distinct_readings(load_fuel_table(spark, data_dir))


def approx_profile_bands(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Write a sketch per date, fuel and hour, then merge them into hourly percentile bands for a date range."""
    summaries = write_parquet(
        summarize_days(load_complete_fuel(spark, data_dir)),
        new_folder(spark, "day-summaries"),
    )
    return bands_from_summaries(summaries, start_date, end_date)
