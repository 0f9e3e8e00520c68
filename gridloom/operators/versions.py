"""Deduplication and change history for readings from overlapping snapshots."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.clock import floor_to_hour
from gridloom.functions.names import quoted
from gridloom.functions.numbers import is_finite
from gridloom.operators.blocks import Blocks
from gridloom.operators.cleaning import filter_complete_readings
from gridloom.operators.cuts import repartition_if_groups_fit
from gridloom.operators.joins import join_lookup
from gridloom.operators.series import Series
from gridloom.workspace import checkpoint

# Key columns identify a reading; version columns order its versions from oldest to latest.
FUEL_KEY = ("respondent", "type_name", "period")
FUEL_VERSION = ("fetched_at", "reading_id")
DEMAND_KEY = ("respondent", "period")
DEMAND_VERSION = ("fetched_at", "demand_id")


class CurrentReadings(NamedTuple):
    """Deduplicated ``rows`` with one finite value per series and period, and their ``series`` definition."""

    rows: DataFrame
    series: Series


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` per key, using partial aggregation before the shuffle."""
    non_key_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*non_key_cols), F.struct(*map(quoted, version)))
    # The sort-based aggregate is fastest with the most selective key first, and ``keys`` lists it last.
    latest_df = df.groupBy(*map(quoted, reversed(keys))).agg(latest_row.alias("_row"))
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def deduplicate_fuel(
    readings: DataFrame,
    hourly: bool = False,
    together: Sequence[str] = FUEL_KEY[:-1],
    version: Sequence[str] = FUEL_VERSION,
) -> CurrentReadings:
    """Keep the latest complete reading, by ``version``, per respondent, fuel and period (clock hour if ``hourly``).

    ``together`` is the subset of that key that the next step groups by, so both steps can share a shuffle.
    """
    return _deduplicate_readings(
        filter_complete_readings(readings), FUEL_KEY, version, hourly, together
    )


def current_demand(readings: DataFrame, hourly: bool = False) -> CurrentReadings:
    """Keep the latest finite demand value per respondent and period (clock hour if ``hourly``)."""
    return _deduplicate_readings(
        readings.filter(is_finite(F.col("value"))),
        DEMAND_KEY,
        DEMAND_VERSION,
        hourly,
        DEMAND_KEY[:-1],
    )


def latest_snapshots(readings: DataFrame) -> DataFrame:
    """Return the rows of each respondent's most recently fetched snapshot."""
    latest_fetches = readings.groupBy("respondent").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return join_lookup(
        readings, latest_fetches, ["respondent", "fetched_at"], "left_semi"
    )


def build_version_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each reading, with validity intervals based on fetch time."""
    values_df, blocks = _snapshot_values_with_previous(readings)
    versions_df = values_df.filter("previous IS NULL OR NOT value <=> previous.value")
    versions_df = blocks.number(blocks.reusable(versions_df), "version")
    valid_to = F.lead("fetched_at").over(blocks.window())
    return blocks.slide(
        versions_df, lambda df: df.withColumn("valid_to", valid_to), after=1
    ).selectExpr(
        *FUEL_KEY,
        "int(version) AS version",
        "value",
        "fetched_at AS valid_from",
        "valid_to",
        "value - previous.value AS revision",
    )


def count_snapshot_changes(readings: DataFrame) -> DataFrame:
    """Count the new, revised, unchanged and late-arriving readings in each snapshot.

    A new reading is late if an earlier snapshot for the same respondent already contained a later period.
    """
    keys = ["respondent", "fetched_at"]
    aggs = {
        "n_rows": "sum(n_rows)",
        "n_new": "count_if(previous IS NULL)",
        "n_revised": "count_if(previous IS NOT NULL AND NOT value <=> previous.value)",
        "n_unchanged": "count_if(previous IS NOT NULL AND value <=> previous.value)",
    }
    values_df, _ = _snapshot_values_with_previous(readings)
    counts_df = checkpoint(
        values_df.groupBy(*keys, "period").agg(
            *[F.expr(f"{c} AS {n}") for n, c in aggs.items()]
        )
    )

    ends = counts_df.groupBy(*keys).agg(F.max("period").alias("reached"))
    high_watermarks = Blocks.plan(ends, ["respondent"], ["fetched_at"]).earlier_max(
        ends, {"reached": F.col("reached")}
    )
    return (
        join_lookup(counts_df, high_watermarks, keys)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in aggs],
            F.expr("sum(if(period < reached, n_new, 0)) AS n_late"),
        )
    )


def _deduplicate_readings(
    valid_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    hourly: bool,
    together: Sequence[str],
) -> CurrentReadings:
    df = valid_df.select(*keys, *version, "value")
    if hourly:
        df = df.withColumn("period", floor_to_hour(F.col("period")))
    df, n_partitions = repartition_if_groups_fit(df, together)
    if not n_partitions:
        # Without repartitioning, the aggregate would sort an entire input split at a time.
        df, _ = repartition_if_groups_fit(df, keys)
    series = Series(tuple(keys[:-1]))
    if n_partitions and tuple(together) == series.keys:
        series = series.left_whole(n_partitions)
    latest_value = F.max_by("value", F.struct(*version))
    # The aggregate sorts by its grouping keys, so repartitioned rows come out in the order the next step needs.
    group_by = list(dict.fromkeys([*together, *keys])) if n_partitions else keys[::-1]
    return CurrentReadings(
        df.groupBy(*group_by).agg(latest_value.alias("value")).select(*keys, "value"),
        series,
    )


def _snapshot_values_with_previous(readings: DataFrame) -> tuple[DataFrame, Blocks]:
    """Return each reading's value per snapshot with the prior snapshot's as ``previous``, plus the block plan."""
    keys = FUEL_KEY[::-1]
    df, n_tasks = repartition_if_groups_fit(
        readings.select(*keys, *FUEL_VERSION, "value"), keys
    )
    values_df = df.groupBy(*keys, "fetched_at").agg(
        F.max_by("value", "reading_id").alias("value"), F.count("*").alias("n_rows")
    )
    blocks = (
        Blocks(keys, ("fetched_at",), tasks=n_tasks)
        if n_tasks
        else Blocks.plan(values_df, keys, ["fetched_at"])
    )
    previous = F.lag(F.struct("value")).over(blocks.window())
    df = blocks.reusable(blocks.label(values_df))
    return (
        blocks.slide(
            df, lambda padded_df: padded_df.withColumn("previous", previous), before=1
        ),
        blocks,
    )
