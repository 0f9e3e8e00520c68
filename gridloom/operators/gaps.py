"""Gap detection, gap filling and sessionization for hourly time series.

Each operator first reduces a series to one row per clock hour. Window sizes are therefore bounded
by the time range (8,784 rows a year), regardless of how many raw rows a series has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.clock import from_epoch_hour, to_epoch_hour, hours
from gridloom.functions.names import quoted
from gridloom.operators.cuts import repartition_if_groups_fit
from gridloom.operators.series import Series

# Gaps are exploded in chunks of this many hours, so that a long gap does not have to fit in one array.
HOURS_PER_CHUNK = 1024


def find_gaps(df: DataFrame, series: Series) -> DataFrame:
    """Return one row per run of consecutive hours without a value, between a series' first and last row.

    ``n_absent`` counts the hours that have no row at all, and ``kind`` is whole, leading, trailing or inner.
    """
    keys = [quoted(key) for key in series.keys]
    window = Window.partitionBy(*keys).orderBy("hour")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    rows, _ = repartition_if_groups_fit(df, series.keys)
    observed_hours = (
        rows.groupBy(*keys, to_epoch_hour(series.time_column).alias("hour"))
        .agg((F.count(series.value_column) > 0).alias("covered"))
        .withColumns(
            {
                "place": F.row_number().over(window),
                "first_hour": F.first("hour").over(window),
                "is_last": F.lead("hour").over(window).isNull(),
            }
        )
        .withColumn(
            "opened",
            F.last(
                F.expr("if(covered, struct(hour, place), NULL)"), ignorenulls=True
            ).over(preceding),
        )
    )
    # Emit each gap from the row that ends it: the next hour with a value, or the series' last row.
    gaps = observed_hours.filter("covered OR is_last").selectExpr(
        *keys,
        "coalesce(opened.hour + 1, first_hour) AS from_hour",
        "hour - int(covered) AS to_hour",
        "place - int(covered) - coalesce(opened.place, 0) AS n_blank",
        "if(opened IS NULL, if(covered, 'leading', 'whole'), if(covered, 'inner', 'trailing')) AS kind",
    )
    return gaps.filter("from_hour <= to_hour").select(
        *keys,
        from_epoch_hour(F.col("from_hour")).alias("gap_start"),
        from_epoch_hour(F.col("to_hour")).alias("gap_end"),
        F.expr("to_hour - from_hour + 1 AS n_hours"),
        F.expr("to_hour - from_hour + 1 - n_blank AS n_absent"),
        "kind",
    )


def fill_hourly_grid(hourly: DataFrame, series: Series) -> DataFrame:
    """Insert an interpolated row, flagged ``is_filled``, for each missing hour. Expects one value per whole hour."""
    keys = [quoted(key) for key in series.keys]
    time = series.time_column
    value = series.value_column
    window = Window.partitionBy(*keys).orderBy(time)
    intervals = hourly.withColumns(
        {
            "_span": F.coalesce(
                F.lead(to_epoch_hour(time)).over(window) - to_epoch_hour(time), F.lit(1)
            ),
            "_rise": F.lead(value).over(window) - value,
        }
    )
    offset = F.col("_offset")
    return (
        intervals.withColumn(
            "_piece", F.expr(f"explode(sequence(0L, _span - 1, {HOURS_PER_CHUNK}L))")
        )
        .withColumn(
            "_offset",
            F.expr(
                f"explode(sequence(_piece, least(_piece + {HOURS_PER_CHUNK}, _span) - 1))"
            ),
        )
        .select(
            *keys,
            (time + hours(offset)).alias(series.time),
            F.when(offset == 0, value)
            .otherwise(value + F.expr("_rise * _offset / _span"))
            .alias(series.value),
            (offset > 0).alias("is_filled"),
        )
    )


def hourly_sessions(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate readings into one session per key and clock hour, as input for ``merge_sessions``."""
    return (
        readings.groupBy(*keys, to_epoch_hour(F.col("period")).alias("_hour"))
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("n_readings"),
            F.max("value").alias("peak_value"),
        )
        .drop("_hour")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap_hours: int
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``max_gap_hours`` (1 or more) apart."""
    if max_gap_hours < 1:
        raise ValueError("max_gap_hours must be at least 1")
    window = Window.partitionBy(*keys).orderBy("first_period")
    prev_max_end = F.max("last_period").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_breaks", F.col("first_period") > prev_max_end + hours(max_gap_hours)
        )
        .withColumn("_session", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("_session")
    )
