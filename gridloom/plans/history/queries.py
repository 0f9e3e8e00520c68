"""Queries over overlapping snapshots. The merge queries repeat one merge to simulate a retry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.clock import start_of_day
from gridloom.jobs.current import (
    merge_fetched_runs,
    merge_stored_readings,
    refresh_features,
    upsert_snapshots,
)
from gridloom.operators.cleaning import nullify_non_finite, filter_complete_readings
from gridloom.operators.ordering import build_range_filters
from gridloom.operators.versions import (
    FUEL_KEY,
    FUEL_VERSION,
    build_version_history,
    count_snapshot_changes,
)
from gridloom.operators.windows import WindowFeatures
from gridloom.plans.inputs import FUEL, load_fuel_table, load_api_pages
from gridloom.sources.merged_table import MergedTable
from gridloom.sources.pages import assemble_runs
from gridloom.sources.tables import load_table
from gridloom.workspace import new_folder

LAST_REFRESH = date(2024, 3, 6)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reading with its validity interval."""
    return build_version_history(nullify_non_finite(load_fuel_table(spark, data_dir)))


def snapshot_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised, unchanged and late readings in each snapshot."""
    return count_snapshot_changes(nullify_non_finite(load_fuel_table(spark, data_dir)))


def snapshot_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Upsert raw readings in arrival order into a table holding the latest row per fuel and hour."""
    table = MergedTable(spark, new_folder(spark, "current"))
    readings = load_fuel_table(spark, data_dir)
    batch_filters = build_range_filters(readings, "reading_id", batches)
    for batch_filter in (*batch_filters, batch_filters[0]):
        upsert_snapshots(table, readings.filter(batch_filter))
    return table.read()


def merge_fetches_into_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current readings, merge in newly fetched runs, and label each row with its source."""
    table = MergedTable(spark, new_folder(spark, "current"))
    merge_stored_readings(table, load_fuel_table(spark, data_dir))
    fetched_runs = assemble_runs(
        load_table(spark, data_dir, "fetch_runs"), load_api_pages(spark, data_dir)
    )
    for _ in range(2):
        merge_fetched_runs(table, fetched_runs)
    return table.read().selectExpr(
        *FUEL_KEY, "fetched_at", "value", "if(from_api, 'api', 'stored') AS source"
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, last_refresh: date = LAST_REFRESH
) -> DataFrame:
    """Build a feature table as of ``last_refresh``, apply later fetches, and label each row with its merge action."""
    features = WindowFeatures(lags=(1, 24, 168), rolling=(("max", 168),))
    readings = filter_complete_readings(load_fuel_table(spark, data_dir))
    is_new = F.col("fetched_at") >= start_of_day(last_refresh)
    table = MergedTable(spark, new_folder(spark, "features"))
    refresh_features(table, readings.filter(~is_new), FUEL, FUEL_VERSION, features)
    old_version = table.version()
    for _ in range(2):
        refresh_features(table, readings.filter(is_new), FUEL, FUEL_VERSION, features)

    action = (
        F.when(F.col("inserted_in") > old_version, "inserted")
        .when(F.col("updated_in") > old_version, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *FUEL_KEY, "value", *features.names("value"), action.alias("action")
    )
