"""Queries that serve the dashboard and its users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.jobs.dashboard import refresh_dashboard
from gridloom.operators.cleaning import select_readings
from gridloom.operators.ordering import first_n_per_group, latest_n_per_series
from gridloom.operators.profiles import (
    coverage_by_respondent,
    profile_by_hour,
    profiles_for_requests,
)
from gridloom.operators.series import Series
from gridloom.operators.versions import deduplicate_fuel
from gridloom.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    load_complete_fuel,
    load_fuel_table,
    load_latest_demand,
    load_latest_fuel,
    load_latest_mix,
    load_raw_fuel,
)
from gridloom.sources.http import MAX_PAGES, PAGE_LENGTH
from gridloom.sources.tables import load_table
from gridloom.workspace import new_folder

_TIME_ORDER = ("period", "type_name", "reading_id")


def hourly_profile(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compute average generation by fuel and hour of day for a date range, across all respondents."""
    return profile_by_hour(
        select_readings(load_complete_fuel(spark, data_dir), first=first, last=last)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Rebuild both charts' data from each respondent's latest snapshot and return the hourly profile."""
    return refresh_dashboard(
        load_fuel_table(spark, data_dir), new_folder(spark, "dashboard"), first, last
    )


def dashboard_request_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly profile by fuel for each dashboard request's date range."""
    return profiles_for_requests(
        load_complete_fuel(spark, data_dir),
        load_table(spark, data_dir, "dashboard_requests"),
    )


def date_range_extract(
    spark: SparkSession,
    data_dir: str,
    respondents: Sequence[str] = ("ZQNT",),
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Return the raw readings for the given respondents and date range."""
    return select_readings(load_raw_fuel(spark, data_dir), respondents, first, last)


def earliest_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each respondent's earliest complete readings as a preview."""
    return first_n_per_group(
        load_complete_fuel(spark, data_dir), ["respondent"], _TIME_ORDER, count
    )


def latest_readings(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return up to ``max_pages`` API pages of each respondent's latest raw rows, with page numbers."""
    respondent_series = Series(("respondent",), ties=("type_name", "reading_id"))
    latest = latest_n_per_series(
        load_raw_fuel(spark, data_dir), respondent_series, max_pages * PAGE_LENGTH
    )
    return latest.withColumn(
        "page_no", F.ceil(F.col("position") / PAGE_LENGTH).cast("int")
    )


def respondent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each respondent's date range and whether it has multiple rows per hour."""
    return coverage_by_respondent(load_fuel_table(spark, data_dir))
