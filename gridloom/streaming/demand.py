"""Streaming jobs that incrementally update demand, its features and its baseline forecast errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.forecasting.baselines import daily_naive_errors
from gridloom.functions.numbers import is_finite
from gridloom.jobs.current import refresh_features
from gridloom.operators.cleaning import nullify_non_finite
from gridloom.operators.series import Series
from gridloom.operators.versions import DEMAND_KEY, DEMAND_VERSION
from gridloom.operators.windows import WindowFeatures, rolling_grid
from gridloom.streaming.job import StreamJob, drop_seen_keys
from gridloom.workspace import checkpoint

ONLINE_FEATURES = WindowFeatures(
    lags=(1, 24, 168), rolling=rolling_grid([24], ["mean", "std"]), diffs=(1,)
)


@dataclass
class CurrentDemand(StreamJob):
    """Maintain the latest row, even if its value is null, and the version count per respondent and period."""

    table = "demand_readings"

    def __post_init__(self) -> None:
        self.versions = self.log("versions")
        self.current = self.dated_table("current")

    def transform(self, stream: DataFrame) -> DataFrame:
        return nullify_non_finite(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.current.has_applied(batch_id):
            return
        self.versions.append(
            drop_seen_keys(batch.distinct(), ["demand_id"], self.versions, batch_id),
            batch_id,
        )
        new_versions = self.versions.read([batch_id]).withColumn("n_versions", F.lit(1))
        self.current.merge(new_versions, DEMAND_KEY, self._fold, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()

    @staticmethod
    def _fold(rows: DataFrame) -> DataFrame:
        latest_reading = F.max_by(
            F.struct("demand_id", "fetched_at", "value"), F.struct(*DEMAND_VERSION)
        )
        return (
            rows.groupBy(*reversed(DEMAND_KEY))
            .agg(
                latest_reading.alias("newest"), F.sum("n_versions").alias("n_versions")
            )
            .select(*DEMAND_KEY, "newest.*", "n_versions")
        )


@dataclass
class DemandFeatures(StreamJob):
    """Maintain window features of the latest finite demand, recomputing them when late or revised readings arrive."""

    table = "demand_readings"

    features: WindowFeatures = ONLINE_FEATURES

    def __post_init__(self) -> None:
        self.stored = self.dated_table("features")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_finite(F.col("value")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        refresh_features(
            self.stored, batch, Series(("respondent",)), DEMAND_VERSION, self.features
        )

    def result(self) -> DataFrame:
        return self.stored.read().select(
            *DEMAND_KEY, "value", *self.features.names("value")
        )


@dataclass
class ForecastErrors(StreamJob):
    """Maintain daily errors per respondent for a seasonal naive demand forecast (same hour of the previous day)."""

    table = "demand_readings"

    def __post_init__(self) -> None:
        self.demand = self.dated_table("demand", "day")
        self.scores = self.dated_table("scores", "day")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_finite(F.col("value"))).withColumn(
            "day", F.col("period").cast("date")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.demand.keep_latest(batch, DEMAND_KEY, DEMAND_VERSION, batch_id)
        if not self.scores.lags_behind(self.demand):
            return
        # A reading is the actual for its own day and the forecast for the next, so it affects both days' scores.
        # Scoring a day also requires the previous day's readings.
        days = checkpoint(batch.select("respondent", "day").distinct())
        required, affected = (
            days.selectExpr("respondent", f"explode(sequence({start}, day + 1)) AS day")
            for start in ("day - 1", "day")
        )
        scores = daily_naive_errors(self.demand.lookup(required)).join(
            affected, affected.columns, "left_semi"
        )
        self.scores.upsert(scores, affected.columns, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()
