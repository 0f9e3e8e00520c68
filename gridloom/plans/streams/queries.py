"""Queries that replay a stored table through a streaming job in micro-batches and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.pages import PAGE_KEY
from gridloom.sources.tables import load_table
from gridloom.streaming.demand import CurrentDemand, DemandFeatures, ForecastErrors
from gridloom.streaming.fuel import (
    HourlyProfile,
    OutlierAlerts,
    PeriodMix,
    ReportingSessions,
)
from gridloom.streaming.job import StreamJob
from gridloom.streaming.landing import CleanReadings, PageIngest
from gridloom.workspace import new_folder

# The column that defines each table's arrival order.
_ARRIVAL_COLUMNS = {
    "api_pages": "received_at",
    "fuel_readings": "reading_id",
    "demand_readings": "demand_id",
}


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each accepted page exactly once and return its typed records."""
    records = _replay(PageIngest, spark, data_dir)
    return records.select(
        *PAGE_KEY, "record_no", "period", "respondent", "type_name", "value"
    )


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings on arrival and return the complete ones with their time features."""
    cleaned = _replay(CleanReadings, spark, data_dir)
    leading_columns = ["reading_id", "respondent", "type_name"]
    return cleaned.select(*leading_columns, *cleaned.drop(*leading_columns).columns)


def stream_current_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest demand row per respondent and period, handling duplicate, revised and late rows."""
    return _replay(CurrentDemand, spark, data_dir)


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute lag and rolling features of demand."""
    features = [
        "lag_1",
        "lag_24",
        "lag_168",
        "diff_1",
        "rolling_mean_24",
        "rolling_std_24",
    ]
    output = _replay(DemandFeatures, spark, data_dir)
    return output.select(
        "respondent", "period", "value", *(f"value_{name}" for name in features)
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily errors of the seasonal naive (same hour yesterday) demand forecast."""
    return _replay(ForecastErrors, spark, data_dir)


def stream_period_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each hour's total generation and dominant fuel as revisions arrive."""
    return _replay(PeriodMix, spark, data_dir)


def stream_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the dashboard's average generation by respondent, fuel and hour of day."""
    return _replay(HourlyProfile, spark, data_dir)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each respondent's readings so that feed outages appear as gaps between sessions."""
    return _replay(ReportingSessions, spark, data_dir)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that were more than three standard deviations from their series' historical mean on arrival."""
    return _replay(OutlierAlerts, spark, data_dir)


def _replay(job_cls: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    df = load_table(spark, data_dir, job_cls.table)
    return job_cls(spark, new_folder(spark, "stream")).replay(
        df, _ARRIVAL_COLUMNS[job_cls.table]
    )
