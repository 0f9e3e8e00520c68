"""Dashboard aggregates: average output by hour of day and data coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.clock import to_epoch_day
from gridloom.operators.joins import join_lookup, null_safe_join

# Lengths, in days, of the aligned, pre-aggregated spans that a requested range is split into.
SPAN_DAYS = (1, 8, 64, 512)


def profile_by_hour(
    readings: DataFrame, group_by: Sequence[str] = ("type_name",), *extra_aggs: Column
) -> DataFrame:
    """Compute the count and mean of complete readings per group and hour of day, plus any ``extra_aggs``."""
    return readings.groupBy(*group_by, F.hour("period").alias("hour")).agg(
        F.count("*").alias("n_readings"), F.avg("value").alias("avg_value"), *extra_aggs
    )


def date_bounds(readings: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the first and last calendar date of each group as ``date_from`` and ``date_to``."""
    return readings.groupBy(*group_by).agg(
        F.min("period").cast("date").alias("date_from"),
        F.max("period").cast("date").alias("date_to"),
    )


def coverage_by_respondent(readings: DataFrame) -> DataFrame:
    """Return each respondent's date bounds, row, period and fuel counts, and maximum rows per period."""
    respondent = F.col("respondent")
    period = F.col("period")
    label = F.col("type_name")
    counts = readings.groupingSets(
        [[respondent, period], [respondent, label]], respondent, period, label
    ).count()
    rows_in_period = F.when(period.isNotNull(), F.col("count"))
    return counts.groupBy("respondent").agg(
        F.min(period).cast("date").alias("first_date"),
        F.max(period).cast("date").alias("last_date"),
        F.sum(rows_in_period).alias("n_rows"),
        F.count(period).alias("n_periods"),
        F.count(label).alias("n_fuels"),
        F.max(rows_in_period).alias("max_rows_per_period"),
    )


def profiles_for_requests(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the hourly profile by fuel for each request's respondent and inclusive date range (null is unbounded).

    A range join would pair every request for a high-volume respondent with all of its readings. Instead,
    complete readings are pre-aggregated over aligned spans of days, and each distinct range is
    equi-joined to the few spans that cover it. The 24 hours stay pivoted into columns until the final step.
    """
    day = to_epoch_day(F.col("period"))
    hourly_aggs = {
        f"{func}_{hour}": f"{func}(if(hour = {hour}, value, NULL))"
        for hour in range(24)
        for func in ("count", "sum")
    }
    rollup_aggs = [F.expr(f"sum({name}) AS {name}") for name in hourly_aggs]
    span_structs = ", ".join(
        f"struct({days} AS days, floor(day / {days}) AS span)" for days in SPAN_DAYS
    )
    span_totals = (
        readings.withColumn("hour", F.hour("period"))
        .groupBy("respondent", "type_name", day.alias("day"))
        .agg(*[F.expr(f"{sql} AS {name}") for name, sql in hourly_aggs.items()])
        .selectExpr("*", f"inline(array({span_structs}))")
        .groupBy("respondent", "days", "span", "type_name")
        .agg(*rollup_aggs)
    )

    bounds = readings.groupBy("respondent").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    request_ranges = join_lookup(requests, bounds, ["respondent"], "inner").select(
        "request_id",
        "respondent",
        F.greatest(F.unix_date("date_from"), "first_day").alias("start"),
        (F.least(F.unix_date("date_to"), "last_day") + 1).alias("stop"),
    )
    range_keys = ["respondent", "start", "stop"]
    range_totals = (
        _split_into_spans(
            request_ranges.filter("start < stop").select(*range_keys).distinct()
        )
        .hint("merge")
        .join(span_totals, ["respondent", "days", "span"])
        .groupBy(*range_keys, "type_name")
        .agg(*rollup_aggs)
    )
    stack_args = ", ".join(f"{hour}, count_{hour}, sum_{hour}" for hour in range(24))
    return (
        null_safe_join(request_ranges, range_totals, range_keys, "inner")
        .selectExpr(
            "request_id",
            "type_name",
            f"stack(24, {stack_args}) AS (hour, n_readings, total)",
        )
        .filter("n_readings > 0")
        .selectExpr(
            "request_id",
            "type_name",
            "hour",
            "n_readings",
            "total / n_readings AS avg_value",
        )
    )


def _split_into_spans(ranges: DataFrame) -> DataFrame:
    """Split each day range ``[start, stop)`` into the largest aligned spans that fit, one row per span."""

    def sequence_sql(start: str, stop: str) -> str:
        return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"

    levels = []
    for days, parent_days in zip(SPAN_DAYS, (*SPAN_DAYS[1:], None)):
        start, stop = f"ceil(start / {days})", f"floor(stop / {days})"
        spans = sequence_sql(start, stop)
        if parent_days:
            # Exclude the middle of the range, which is covered by whole spans of the next size.
            ratio = parent_days // days
            left = f"ceil(start / {parent_days}) * {ratio}"
            right = f"floor(stop / {parent_days}) * {ratio}"
            spans = f"if({left} < {right}, concat({sequence_sql(start, left)}, {sequence_sql(right, stop)}), {spans})"
        levels.append(f"struct({days} AS days, {spans} AS spans)")
    return ranges.selectExpr("*", f"inline(array({', '.join(levels)}))").withColumn(
        "span", F.explode("spans")
    )
