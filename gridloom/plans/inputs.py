"""Shared views of the input tables used by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.cleaning import nullify_non_finite, filter_complete_readings
from gridloom.operators.mix import HOUR_KEYS
from gridloom.operators.series import Series
from gridloom.operators.versions import (
    CurrentReadings,
    current_demand,
    deduplicate_fuel,
)
from gridloom.sources.pages import PAGE_KEY
from gridloom.sources.tables import load_table, repartition_small_scan

# Raw series can have duplicate hours, with ties broken by arrival order; current series have one row per hour.
RAW_FUEL = Series(("respondent", "type_name"), ties=("reading_id",))
RAW_DEMAND = Series(("respondent",), ties=("demand_id", "copy_id"))
FUEL = Series(("respondent", "type_name"))

READING_COLUMNS = ("reading_id", "respondent", "type_name", "period", "value")

# Default two-week date range for reports.
FIRST_DAY = date(2024, 2, 26)
LAST_DAY = date(2024, 3, 10)


def load_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged responses of the paginated API."""
    return repartition_small_scan(load_table(spark, data_dir, "api_pages"), *PAGE_KEY)


def load_fuel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw fuel readings as stored."""
    return load_table(spark, data_dir, "fuel_readings")


def load_raw_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fuel readings, replacing non-finite values with null."""
    return nullify_non_finite(load_fuel_table(spark, data_dir)).select(*READING_COLUMNS)


def load_complete_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fuel readings that have a label and a finite value, including duplicates."""
    return filter_complete_readings(load_fuel_table(spark, data_dir)).select(
        *READING_COLUMNS
    )


def load_latest_fuel(
    spark: SparkSession, data_dir: str, hourly: bool = False
) -> CurrentReadings:
    """Load the latest valid value per respondent, fuel and period."""
    return deduplicate_fuel(load_fuel_table(spark, data_dir), hourly)


def load_latest_mix(
    spark: SparkSession, data_dir: str, hourly: bool = False
) -> DataFrame:
    """Load the same rows as ``load_latest_fuel``, partitioned to colocate all fuels for each hour."""
    return deduplicate_fuel(
        load_fuel_table(spark, data_dir), hourly, together=HOUR_KEYS
    ).rows


def load_raw_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all demand readings, replacing non-finite values with null.

    Redelivered rows are exact duplicates, so ``copy_id`` (a hash of the file path and row index)
    distinguishes them and lets a heavily duplicated key be split across tasks.
    """
    copy_id = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return nullify_non_finite(
        load_table(spark, data_dir, "demand_readings").withColumn("copy_id", copy_id)
    )


def load_latest_demand(
    spark: SparkSession, data_dir: str, hourly: bool = False
) -> CurrentReadings:
    """Load the latest finite demand value per respondent and period."""
    return current_demand(load_table(spark, data_dir, "demand_readings"), hourly)
