"""Rebuild the tables behind the dashboard's two charts, and serve point-in-time queries on snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.as_of import join_as_of
from gridloom.operators.cleaning import filter_complete_readings, select_readings
from gridloom.operators.joins import join_lookup
from gridloom.operators.profiles import date_bounds, profile_by_hour
from gridloom.operators.versions import latest_snapshots
from gridloom.sources.files import write_parquet
from gridloom.sources.zones import Zones
from gridloom.workspace import checkpoint


def refresh_dashboard(
    readings: DataFrame,
    root: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Overwrite ``bounds``, ``mix`` and ``profile`` under ``root`` from each respondent's latest snapshot.

    The charts cover ``start_date`` through ``end_date``, defaulting to the respondent's bounds. Returns the profile.
    """
    latest_df = latest_snapshots(readings).withColumnRenamed(
        "fetched_at", "snapshot_at"
    )
    return _write_charts(latest_df, "snapshot_at", root, start_date, end_date)


def refresh_dashboard_from_zone(
    zones: Zones,
    root: str,
    zone: str = "model_ready",
    run_id: int | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Like ``refresh_dashboard``, but read one ETL run's snapshot, defaulting to each respondent's latest."""
    entries = zones.newest(zone) if run_id is None else zones.find(zone, run_id)
    return _write_charts(
        zones.readings(zone, entries), "run_id", root, start_date, end_date
    )


def query_snapshots_as_of(
    requests: DataFrame, zones: Zones, zone: str = "model_ready"
) -> DataFrame:
    """For each request, return the respondent's latest ``run_id`` as of the request and its summary for the dates.

    Each snapshot is pre-aggregated to daily rows, bounded by its page limit. Duplicate queries are computed once.
    """
    requests_df = requests.select(
        "request_id", "respondent", "requested_at", "date_from", "date_to"
    )
    runs = zones.ledger(zone).selectExpr(
        "respondent", "stamp AS requested_at", "run_id"
    )
    requests_df = checkpoint(
        join_as_of(
            requests_df, runs, ["respondent"], "requested_at", "request_id", "run_id"
        )
    )

    def summarize(df: DataFrame, *keys: str) -> DataFrame:
        aggregations = {
            "n_rows": F.sum,
            "value_sum": F.sum,
            "first_period": F.min,
            "last_period": F.max,
        }
        return df.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )

    query_keys = ["run_id", "date_from", "date_to"]
    readings = zones.read(zone).withColumnRenamed("value", "value_sum")
    readings = readings.selectExpr(
        "*",
        "date(period) AS day",
        "1 AS n_rows",
        "period AS first_period",
        "period AS last_period",
    )
    daily_df = checkpoint(requests_df.select(*query_keys).distinct()).join(
        checkpoint(summarize(readings, "run_id", "day")), "run_id"
    )
    results = summarize(
        daily_df.filter(
            "day BETWEEN coalesce(date_from, day) AND coalesce(date_to, day)"
        ),
        *query_keys,
    )
    return (
        join_lookup(requests_df, results, query_keys)
        .fillna(0, ["n_rows", "value_sum"])
        .select(
            "request_id", "run_id", "n_rows", "value_sum", "first_period", "last_period"
        )
    )


def _write_charts(
    df: DataFrame,
    snapshot_column: str,
    root: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Write the chart tables. ``df`` must contain one snapshot per respondent, identified by ``snapshot_column``."""
    df = checkpoint(
        filter_complete_readings(df).select(
            "respondent", snapshot_column, "type_name", "period", "value"
        )
    )
    bounds = write_parquet(
        date_bounds(df, ["respondent", snapshot_column]), f"{root}/bounds"
    )

    filtered_df = select_readings(df, first=start_date, last=end_date)
    write_parquet(
        filtered_df.groupBy("respondent", "period", "type_name").agg(
            F.sum("value").alias("value")
        ),
        f"{root}/mix",
    )
    profile = profile_by_hour(filtered_df, ["respondent", "type_name"]).join(
        bounds, "respondent"
    )
    columns = [
        "respondent",
        "type_name",
        "hour",
        snapshot_column,
        "date_from",
        "date_to",
        "n_readings",
        "avg_value",
    ]
    return write_parquet(profile.select(*columns), f"{root}/profile")
