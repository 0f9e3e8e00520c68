"""Data-quality checks and summaries of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import FRIDAY, time_features
from gridloom.functions.clock import epoch, seconds_between
from gridloom.functions.names import numeric_columns, quoted, require_columns
from gridloom.functions.numbers import finite_or_null, is_finite
from gridloom.operators.blocks import Blocks
from gridloom.operators.cleaning import READING_COLUMNS
from gridloom.operators.distribution import column_entries, describe_entries
from gridloom.operators.joins import join_lookup


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and missing count (nulls, NaN and infinities)."""
    profiles = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        col = F.col(quoted(name))
        n_missing = F.count("*") - F.count(
            finite_or_null(col) if data_type in ("double", "float") else col
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                n_missing.alias("n_missing"),
            )
        )
    return df.agg(F.array(*profiles).alias("columns")).selectExpr(
        "inline(columns)",
        "aggregate(columns.n_missing, 0L, (total, n) -> total + n) AS total_missing",
    )


def add_validation_errors(readings: DataFrame, fuel_types: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of the validation checks each raw reading fails; empty if it is valid.

    A label is known if it matches a ``type_name`` in ``fuel_types``.
    """
    require_columns(readings, READING_COLUMNS)
    blocks = Blocks.plan(
        readings, ["period", "respondent", "fetched_at", "type_name"], ["reading_id"]
    )
    label, value = F.col("type_name"), F.col("value")
    error_conditions = {
        "missing_label": label.isNull(),
        "unknown_label": label.isNotNull() & F.isnull("_is_known"),
        "missing_value": value.isNull(),
        "non_finite_value": ~is_finite(value),
        "repeated_in_snapshot": label.isNotNull()
        & (F.col("reading_id") < F.col("_last_id")),
    }
    error_codes = F.concat_ws(
        ",", *[F.when(condition, code) for code, condition in error_conditions.items()]
    )
    reasons = F.when(error_codes == "", F.array()).otherwise(F.split(error_codes, ","))
    df = blocks.with_totals(readings, {"_last_id": F.max("reading_id")})
    df = join_lookup(
        df,
        fuel_types.selectExpr("type_name", "true AS _is_known").distinct(),
        ["type_name"],
    )
    return df.withColumn("reasons", reasons).drop("_last_id", "_is_known")


def describe_readings(readings: DataFrame) -> DataFrame:
    """Summarize complete readings using the processed zone's schema, with ``period`` in epoch seconds.

    All columns except ``value`` depend only on the period, so they are computed once per distinct period.
    """
    period = F.col("period")
    time_cols = time_features(period, FRIDAY) | {
        "period": seconds_between(epoch(), period)
    }
    period_counts = readings.groupBy("period").count().withColumns(time_cols)
    cols = numeric_columns(period_counts, exclude=["count"])
    value_counts = readings.groupBy("value").count()
    entries = column_entries(value_counts, ["value"], "count").unionByName(
        column_entries(period_counts, cols, "count")
    )
    summary = describe_entries(entries, ["value", *cols])
    return summary.withColumn(
        "std", F.when(F.col("column_name") != "period", F.col("std"))
    )
