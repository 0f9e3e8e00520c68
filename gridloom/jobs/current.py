"""Incrementally update the tables of current readings and their features as snapshots arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.clock import epoch, hours
from gridloom.operators.cleaning import nullify_non_finite, filter_complete_readings
from gridloom.operators.cuts import repartition_if_groups_fit
from gridloom.operators.joins import join_lookup, null_safe_join
from gridloom.operators.ordering import first_n_per_group
from gridloom.operators.series import Series
from gridloom.operators.versions import FUEL_KEY, FUEL_VERSION, latest_per_key
from gridloom.operators.windows import WindowFeatures, add_window_features
from gridloom.sources.merged_table import MergedTable
from gridloom.sources.pages import FetchedRuns
from gridloom.workspace import checkpoint

# Deduplication order for valid readings: latest fetch, then the API over the raw zone, then the later record.
_PRECEDENCE = ("fetched_at", "from_api", "origin_id", "position")


def upsert_snapshots(table: MergedTable, readings: DataFrame) -> None:
    """Upsert raw readings, keeping the latest row per respondent, fuel and period even if its value is null.

    Upserts are idempotent, and the result does not depend on their order.
    """
    updates = nullify_non_finite(readings).select(
        *FUEL_KEY, "reading_id", "fetched_at", "value"
    )
    table.keep_latest(updates, FUEL_KEY, FUEL_VERSION)


def merge_stored_readings(table: MergedTable, readings: DataFrame) -> None:
    """Merge the raw zone's valid readings into a table that fetched runs can then update."""
    _upsert_valid_readings(
        table,
        readings.selectExpr(
            "*", "false AS from_api", "reading_id AS origin_id", "0L AS position"
        ),
    )


def merge_fetched_runs(table: MergedTable, runs: FetchedRuns) -> None:
    """Merge valid records from successful runs, using each run's respondent and start time."""
    run_metadata = runs.outcomes.selectExpr(
        "run_id", "respondent", "started_at AS fetched_at", "true AS from_api"
    )
    records = (
        runs.records.drop("respondent")
        .join(run_metadata, "run_id")
        .withColumnRenamed("run_id", "origin_id")
    )
    _upsert_valid_readings(
        table, checkpoint(records.select(*FUEL_KEY, "value", *_PRECEDENCE))
    )


def refresh_features(
    table: MergedTable,
    updates: DataFrame,
    series: Series,
    version_columns: Sequence[str],
    features: WindowFeatures,
) -> None:
    """Apply valid new, late-arriving and revised readings to a table of values and window features.

    Only series with updates are recomputed, starting from their earliest updated period, and only
    changed rows are upserted. ``inserted_in`` is the table version in which a row first appeared,
    and ``updated_in`` is the version in which its value or a feature last changed.
    """
    merge_keys = [*series.keys, series.time]
    updates = updates.select(*merge_keys, *version_columns, series.value)
    next_version = F.lit(table.version() + 1)
    if not table.version():
        updates, n_partitions = repartition_if_groups_fit(updates, series.keys)
        features_df = _with_features(
            latest_per_key(updates, merge_keys, version_columns),
            series,
            features,
            n_partitions,
        )
        table.upsert(
            features_df.withColumns(
                {"inserted_in": next_version, "updated_in": next_version}
            ),
            merge_keys,
        )
        return

    source_version = F.struct(*version_columns)
    values = F.struct(series.value, *features.names(series.value))
    old_state = F.struct(
        source_version.alias("source"),
        values.alias("numbers"),
        "inserted_in",
        "updated_in",
        "is_context",
    )
    existing_df = _get_rows_to_recompute(table, updates, series, features.lookback)
    candidates = existing_df.select(
        *updates.columns, old_state.alias("_old")
    ).unionByName(updates, allowMissingColumns=True)
    candidates, n_partitions = repartition_if_groups_fit(
        checkpoint(candidates), series.keys
    )
    merged_df = (
        candidates.groupBy(*reversed(merge_keys))
        .agg(
            F.max(F.struct(*version_columns, series.value)).alias("_newest"),
            F.first("_old", ignorenulls=True).alias("_old"),
        )
        .select(*merge_keys, "_newest.*", "_old")
    )
    values_unchanged = values.eqNullSafe(F.col("_old.numbers"))
    skip_upsert = F.col("_old.is_context") | (
        values_unchanged & source_version.eqNullSafe(F.col("_old.source"))
    )
    audit_columns = {
        "inserted_in": F.coalesce("_old.inserted_in", next_version),
        "updated_in": F.when(values_unchanged, F.col("_old.updated_in")).otherwise(
            next_version
        ),
    }
    changed_df = _with_features(merged_df, series, features, n_partitions).filter(
        F.isnull("_old") | ~skip_upsert
    )
    table.upsert(changed_df.withColumns(audit_columns).drop("_old"), merge_keys)


def _with_features(
    df: DataFrame, series: Series, features: WindowFeatures, n_partitions: int
) -> DataFrame:
    if n_partitions:
        return add_window_features(df, series.left_whole(n_partitions), features)
    return add_window_features(checkpoint(df), series, features)


def _upsert_valid_readings(table: MergedTable, readings: DataFrame) -> None:
    updates = filter_complete_readings(readings).select(
        *FUEL_KEY, "value", *_PRECEDENCE
    )
    table.keep_latest(updates, FUEL_KEY, _PRECEDENCE)


def _get_rows_to_recompute(
    table: MergedTable, updates: DataFrame, series: Series, lookback: int
) -> DataFrame:
    """Return each series' stored rows from its earliest update on, plus ``lookback`` prior rows flagged ``is_context``.

    Only the buckets containing these series are read. Older partitions are read only for series with
    too few rows in the preceding ``2 * lookback`` hours.
    """
    start_times = checkpoint(
        updates.groupBy(*series.keys).agg(F.min(series.time).alias("_since"))
    )

    def read_series_rows(selected_series: DataFrame, partitions: set[int]) -> DataFrame:
        df = join_lookup(
            table.read(partitions),
            selected_series,
            series.keys,
            "inner",
            selected_series.count(),
        )
        return df.withColumn("is_context", series.time_column < F.col("_since"))

    older_partitions, recent_partitions = table.partitions_around(
        start_times.withColumn(series.time, F.col("_since") - hours(2 * lookback))
    )
    affected_df = read_series_rows(start_times, recent_partitions)
    if older_partitions:
        full_lookback_df = (
            affected_df.filter("is_context")
            .groupBy(*series.keys)
            .count()
            .filter(f"count >= {lookback}")
        )
        short_lookback_df = checkpoint(
            null_safe_join(start_times, full_lookback_df, series.keys, "left_anti")
        )
        lookback_partitions, _ = table.partitions_around(
            short_lookback_df.withColumn(series.time, F.col("_since"))
        )
        affected_df = affected_df.unionByName(
            read_series_rows(short_lookback_df, older_partitions & lookback_partitions)
        )
    history_df = affected_df.filter("is_context").withColumn(
        "_age", epoch() - series.time_column
    )
    context_df = first_n_per_group(history_df, series.keys, ["_age"], lookback).drop(
        "_age", "position"
    )
    return affected_df.filter("NOT is_context").unionByName(context_df)
