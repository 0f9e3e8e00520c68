"""Queries that ingest, clean and audit source data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.jobs.clean_files import (
    audit_files,
    validate_files,
    clean_files,
    load_with_quarantine,
)
from gridloom.jobs.dashboard import query_snapshots_as_of, refresh_dashboard_from_zone
from gridloom.jobs.etl import extract, pending_batches, promote, run_etl
from gridloom.jobs.forecast import evaluate_arima
from gridloom.jobs.ingest import PageSource, ingest_runs, read_snapshots
from gridloom.operators.versions import deduplicate_fuel
from gridloom.plans.inputs import load_api_pages
from gridloom.sources.pages import (
    PAGE_KEY,
    audit_overlaps,
    pages_of,
    parse_pages,
    text_records,
)
from gridloom.sources.tables import load_table
from gridloom.sources.zones import ZONE_VERSION, Zones
from gridloom.workspace import new_folder


def ingest_api_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one raw CSV snapshot per successful run and read the records back."""
    root = new_folder(spark, "ingest")
    ingest_runs(
        load_table(spark, data_dir, "fetch_runs"), load_api_pages(spark, data_dir), root
    )
    return read_snapshots(spark, root).select(
        "run_id", "position", "period", "respondent", "type_name", "value"
    )


def json_page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages into records of raw strings, listing the names of any unexpected fields."""
    records = text_records(
        parse_pages(load_api_pages(spark, data_dir), numbers_as_written=True)
    )
    new_fields = F.coalesce(F.sort_array(F.map_keys("other_fields")), F.array()).alias(
        "new_fields"
    )
    fields = ("period", "respondent", "type_name", "value", "value_units")
    return records.select(*PAGE_KEY, "record_no", *fields, new_fields)


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's pages for duplicate or conflicting readings."""
    return audit_overlaps(
        load_table(spark, data_dir, "fetch_runs"), load_api_pages(spark, data_dir)
    )


def etl_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every fetch through the three zones and return the model-ready rows."""
    runs, source, zones = _setup_etl_from_log(spark, data_dir)
    run_etl(runs, source, zones)
    return zones.read("model_ready").drop("stamp", "position")


def etl_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every fetch through the three zones and return a status code (200 or 500) for each."""
    return run_etl(*_setup_etl_from_log(spark, data_dir))


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the ETL while it writes the last zone, rerun it twice, and list the stored snapshots."""
    runs, source, zones = _setup_etl_from_log(spark, data_dir)
    extract(runs, source, zones, runs_per_commit=runs.count() // 2 + 1)
    batches = pending_batches(zones, "processed")
    for batch in batches:
        promote(zones, "processed", batch)
        if batch != batches[-1]:
            promote(zones, "model_ready", batch)
        else:
            # Simulate a crash: stage part of the last batch without committing it.
            zones.log("model_ready").stage(
                zones.log("processed").read([batch]).sample(0.5, seed=0), batch
            )
    for _ in range(2):
        run_etl(runs, source, zones)
    return zones.inventory().select(
        "run_id", "zone", "n_rows", "value_sum", "first_period", "last_period"
    )


def etl_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, rebuild the dashboard from each respondent's latest model-ready snapshot, and return its profile."""
    zones = _load_zones(spark, data_dir)
    return refresh_dashboard_from_zone(zones, f"{zones.root}/dashboard")


def etl_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, fit ARIMA(1,1,1) to each fuel's latest model-ready values, and forecast the last 20%."""
    zones = _load_zones(spark, data_dir)
    current = deduplicate_fuel(zones.readings("model_ready"), version=ZONE_VERSION)
    forecasts, _ = evaluate_arima(*current, f"{zones.root}/arima")
    return forecasts.selectExpr(
        "respondent",
        "type_name",
        "period",
        "actual",
        "ar[0] AS ar",
        "ma[0] AS ma",
        "forecast",
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL and serve each dashboard request from the latest snapshot as of the request time."""
    return query_snapshots_as_of(
        load_table(spark, data_dir, "dashboard_requests"), _load_zones(spark, data_dir)
    )


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned, time-sorted file for each valid raw file and return the cleaned rows."""
    return clean_files(
        load_table(spark, data_dir, "raw_files"), new_folder(spark, "clean")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's row and column counts before and after cleaning, or its rejection reason."""
    return audit_files(validate_files(load_table(spark, data_dir, "raw_files"))).drop(
        "object_key"
    )


def csv_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files with varying schemas into one typed table, quarantining invalid records."""
    return load_with_quarantine(
        load_table(spark, data_dir, "raw_files"), new_folder(spark, "csv-scan")
    )


def _setup_etl_from_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PageSource, Zones]:
    """Return the fetch runs, a page source backed by the response log, and empty zones."""
    source = partial(pages_of, pages=load_api_pages(spark, data_dir))
    return (
        load_table(spark, data_dir, "fetch_runs"),
        source,
        Zones(spark, new_folder(spark, "zones")),
    )


def _load_zones(spark: SparkSession, data_dir: str) -> Zones:
    runs, source, zones = _setup_etl_from_log(spark, data_dir)
    run_etl(runs, source, zones)
    return zones
