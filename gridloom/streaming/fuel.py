"""Streaming jobs that maintain the fuel mix, hourly profile, reporting sessions and outlier alerts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numbers import is_finite, percentage
from gridloom.operators.blocks import Blocks
from gridloom.operators.cleaning import filter_complete_readings
from gridloom.operators.gaps import hourly_sessions, merge_sessions
from gridloom.operators.joins import join_lookup
from gridloom.operators.mix import HOUR_KEYS, leader
from gridloom.operators.outliers import ZSCORE_LIMIT
from gridloom.operators.profiles import profile_by_hour
from gridloom.operators.versions import FUEL_KEY, FUEL_VERSION, latest_per_key
from gridloom.streaming.job import StreamJob
from gridloom.workspace import checkpoint

_SERIES = ("respondent", "type_name")


@dataclass
class PeriodMix(StreamJob):
    """Maintain hourly total generation and dominant fuel. Stores the latest readings so revisions replace old values."""

    table = "fuel_readings"

    def __post_init__(self) -> None:
        self.readings = self.dated_table("readings")
        self.hours = self.dated_table("hours")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_readings(stream_df).select(
            *FUEL_KEY, *FUEL_VERSION, "value"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.keep_latest(batch_df, FUEL_KEY, FUEL_VERSION, batch_id)
        if not self.hours.lags_behind(self.readings):
            return
        hourly_df = (
            self.readings.lookup(batch_df.select(*HOUR_KEYS))
            .groupBy(*HOUR_KEYS)
            .agg(
                F.count("*").cast("int").alias("n_fuels"),
                F.sum("value").alias("total_generation"),
                leader()["label"].alias("dominant_fuel"),
                percentage(F.max("value"), F.sum("value")).alias("dominant_percentage"),
            )
        )
        self.hours.upsert(hourly_df, HOUR_KEYS, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


@dataclass
class HourlyProfile(StreamJob):
    """Maintain average generation by respondent, fuel and hour of day. State is bounded at 24 rows per series."""

    table = "fuel_readings"

    def __post_init__(self) -> None:
        self.profile = self.respondent_table("profile")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return profile_by_hour(
            filter_complete_readings(stream_df),
            _SERIES,
            F.max("period").alias("last_period"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profile.keep_latest(
            checkpoint(batch_df), [*_SERIES, "hour"], ["n_readings"]
        )

    def result(self) -> DataFrame:
        return self.profile.read()


@dataclass
class ReportingSessions(StreamJob):
    """Sessionize readings per respondent. A late-arriving reading can merge two existing sessions."""

    table = "fuel_readings"

    max_gap_hours: int = 3

    def __post_init__(self) -> None:
        self.sessions = self.respondent_table("sessions")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_finite(F.col("value"))).select(
            "respondent", "period", "value"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.sessions.has_applied(batch_id):
            keys = ["respondent"]
            sessions_df = hourly_sessions(batch_df, keys)
            self.sessions.merge(
                sessions_df,
                keys,
                lambda df: merge_sessions(df, keys, self.max_gap_hours),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.sessions.read()


@dataclass
class OutlierAlerts(StreamJob):
    """Flag outliers by z-score against earlier readings of the same series. Files must arrive in id order.

    The state per series is a count, plus the sums of offsets and squared offsets from its first value.
    Using offsets keeps the variance numerically stable, and they are all 0 if and only if the series is constant.
    """

    table = "fuel_readings"

    min_history: int = 24

    def __post_init__(self) -> None:
        self.history = self.log("history")
        self.alerts = self.log("alerts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_readings(stream_df).select(
            "reading_id", *_SERIES, "period", "value"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self._history_before(batch_df, batch_id)
        readings_df = join_lookup(batch_df, history_df, _SERIES).withColumn(
            "offset", F.expr("value - origin")
        )
        terms = {
            "n": F.lit(1),
            "total": F.col("offset"),
            "squares": F.expr("offset * offset"),
        }
        self.alerts.append(self._alerts(readings_df, terms), batch_id)
        combined_df = history_df.unionByName(
            readings_df.withColumns(terms).select(*history_df.columns)
        )
        self.history.append(
            combined_df.groupBy(*_SERIES, "origin").agg(
                *[F.sum(c).alias(c) for c in terms]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _history_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each series' state as of the previous batch, with zeroed state for series new in this batch."""
        initial_df = batch_df.groupBy(*_SERIES).agg(
            F.min_by("value", "reading_id").alias("origin")
        )
        initial_df = initial_df.selectExpr(
            "*", "0L AS n", "0D AS total", "0D AS squares"
        )
        prior_batches = self.history.batches(before=batch_id)
        return (
            latest_per_key(
                initial_df.unionByName(self.history.read(prior_batches[-1:])),
                _SERIES,
                ["n"],
            )
            if prior_batches
            else initial_df
        )

    def _alerts(self, df: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
        blocks = Blocks.plan(df, _SERIES, ["reading_id"])
        running_df = blocks.running_sums(
            df, {f"batch_{name}": term for name, term in terms.items()}, inclusive=False
        )
        variance = (
            "greatest(try_divide(squares - try_divide(total * total, n), n - 1), 0)"
        )
        return (
            running_df.withColumns(
                {name: F.col(name) + F.col(f"batch_{name}") for name in terms}
            )
            .withColumn(
                "zscore",
                F.expr(f"try_divide(offset - try_divide(total, n), sqrt({variance}))"),
            )
            .filter((F.col("n") >= self.min_history) & (F.abs("zscore") > ZSCORE_LIMIT))
            .selectExpr(
                "reading_id", *_SERIES, "period", "value", "n AS n_history", "zscore"
            )
        )
