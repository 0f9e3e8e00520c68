"""A nonlinear model shared by all series that forecasts from a window of past values.

The model is a network with one fixed, random hidden layer and direct links (Pao, Park and Sobajic,
1994). Only the output weights are learned, so training takes a few passes in which each task computes
partial sums of the normal equations. Inputs are quantized to binary fixed-point values, which makes
those sums exact and the model independent of how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import time_features
from gridloom.operators.arrays import from_matrix, to_floats, to_matrix
from gridloom.operators.ordering import TRAIN_SHARE, split_by_position
from gridloom.operators.series import Series
from gridloom.sources.filesystem import read_json, write_json

CALENDAR_INPUTS = ("hour_sin", "hour_cos", "day_sin", "day_cos", "is_weekend")
ROLLING_INPUT_WIDTHS = (6, 24)
HIDDEN_UNITS = 64
MIN_TRAIN = 48

# Values are centred on the window's level, divided by this fraction of the series' scale, and clipped to limit spikes.
_SCALE_UNIT = 0.2
_INPUT_LIMIT = 4.0
# Each pass fits the residuals clipped to its limit, which approximates a Huber loss.
_ERROR_LIMITS = (4.0, 0.5, 0.25)
_PENALTY = 1.0


@dataclass(frozen=True, eq=False)
class SharedModel:
    """Predicts the next ``horizon`` values of a series from its last ``history`` values."""

    history: int
    horizon: int
    hidden_weights: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def untrained(cls, history: int, horizon: int) -> SharedModel:
        """Create a model with zero output weights, which predicts the level of its input window."""
        n_inputs = 1 + history + 4 * len(ROLLING_INPUT_WIDTHS) + len(CALENDAR_INPUTS)
        hidden_weights = np.random.default_rng(0).normal(
            0, n_inputs**-0.5, (n_inputs, HIDDEN_UNITS)
        )
        return cls(
            history,
            horizon,
            _quantize(hidden_weights),
            np.zeros((n_inputs + HIDDEN_UNITS, horizon)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedModel:
        """Load a model written by ``save``."""
        state = read_json(spark, path)
        return cls(
            state["history"],
            state["horizon"],
            np.array(state["hidden"]),
            np.array(state["output"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document."""
        weights = {
            "hidden": self.hidden_weights.tolist(),
            "output": self.output_weights.tolist(),
        }
        write_json(
            spark, path, {"history": self.history, "horizon": self.horizon} | weights
        )

    def windows(
        self, df: DataFrame, series: Series, train_share: float = TRAIN_SHARE
    ) -> DataFrame:
        """Build samples from series without nulls: every training window, and test windows with stride ``horizon``.

        A series' ``scale`` is its mean absolute training value. Series with too few training rows are dropped.
        """
        series = series.planned_for(df)
        blocks = series.blocks(df)
        value = series.value_column
        split_df = split_by_position(blocks.label(df), series, train_share).filter(
            F.col("n_train") >= MIN_TRAIN
        )
        split_df = blocks.with_totals(
            blocks.reusable(split_df),
            {"scale": F.avg(F.when(F.col("is_train"), F.abs(value)))},
        )
        past_window = blocks.window().rowsBetween(1 - self.history, 0)
        future_window = blocks.window().rowsBetween(1, self.horizon)
        array_columns = {
            "past": F.collect_list(value).over(past_window),
            "future": F.collect_list(value).over(future_window),
            "times": F.collect_list(series.time_column).over(future_window),
        }
        calendar = time_features(F.get("times", 0))
        return (
            blocks.slide(
                split_df,
                lambda padded_df: padded_df.withColumns(array_columns),
                self.history - 1,
                self.horizon,
            )
            .withColumn("is_train", F.expr(f"position + {self.horizon} <= n_train"))
            .filter(
                f"is_train OR (position >= n_train AND (position - n_train) % {self.horizon} = 0)"
            )
            .filter(f"size(past) = {self.history} AND size(future) > 0")
            .withColumn(
                "calendar", F.array(*[calendar[name] for name in CALENDAR_INPUTS])
            )
            .selectExpr(
                *series.keys,
                "is_train",
                "if(scale = 0, 1, scale) AS scale",
                "calendar",
                *array_columns,
            )
        )

    def fit(self, windows: DataFrame) -> SharedModel:
        """Fit on the training samples in ``windows``, which are read once per pass."""
        samples = windows.filter("is_train").select(
            "past", "calendar", "scale", "future"
        )
        model = self
        for error_limit in _ERROR_LIMITS:
            model = model._improved(samples, error_limit)
        return model

    def predict(self, windows: DataFrame, series: Series) -> DataFrame:
        """Return one row per test value: keys, time, ``step`` within the horizon, ``actual`` and ``prediction``."""

        def forecast(past: pa.Array, calendar: pa.Array, scale: pa.Array) -> pa.Array:
            features, level, scale_factor = self._features(past, calendar, scale)
            return from_matrix(level + scale_factor * (features @ self.output_weights))

        predictions = F.arrow_udf(forecast, "array<double>")(
            "past", "calendar", "scale"
        )
        return (
            windows.filter("NOT is_train")
            .withColumn("predictions", predictions)
            .select("*", F.posexplode("future").alias("place", "actual"))
            .selectExpr(
                *series.keys,
                f"times[place] AS {series.time}",
                "place + 1 AS step",
                "actual",
                "predictions[place] AS prediction",
            )
        )

    def _features(
        self, past: pa.Array, calendar: pa.Array, scale: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return the feature matrix, plus the level and scale factor needed to denormalize predictions."""
        values = to_matrix(past)
        scale_factor = _SCALE_UNIT * to_floats(scale)[:, None]
        level = np.median(values[:, -3:], axis=1, keepdims=True)
        lags = _quantize(
            np.clip((values - level) / scale_factor, -_INPUT_LIMIT, _INPUT_LIMIT)
        )
        rolling_stats = [
            statistic(lags[:, -width:], axis=1)
            for width in ROLLING_INPUT_WIDTHS
            for statistic in (np.mean, np.std, np.min, np.max)
        ]
        inputs = _quantize(
            np.column_stack(
                (np.ones(len(lags)), lags, *rolling_stats, to_matrix(calendar))
            )
        )
        return (
            np.hstack((inputs, _quantize(np.maximum(inputs @ self.hidden_weights, 0)))),
            level,
            scale_factor,
        )

    def _improved(self, samples: DataFrame, error_limit: float) -> SharedModel:
        n_features = len(self.output_weights)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_features, n_features + self.horizon))
            for batch in batches:
                features, level, scale_factor = self._features(
                    batch["past"], batch["calendar"], batch["scale"]
                )
                residuals = (
                    to_matrix(batch["future"]) - level
                ) / scale_factor - features @ self.output_weights
                sums += features.T @ np.hstack(
                    (features, _quantize(np.clip(residuals, -error_limit, error_limit)))
                )
            yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

        totals = (
            samples.mapInArrow(compute_partial_sums, "cell bigint, part double")
            .groupBy("cell")
            .sum("part")
            .toArrow()
        )
        sums = np.zeros((n_features, n_features + self.horizon))
        sums.flat[totals["cell"].to_numpy()] = to_floats(totals["sum(part)"])
        rhs = sums[:, n_features:] - _PENALTY * self.output_weights
        weight_update = np.linalg.solve(
            sums[:, :n_features] + _PENALTY * np.eye(n_features), rhs
        )
        return replace(
            self, output_weights=_quantize(self.output_weights + weight_update, bits=24)
        )


def _quantize(values: np.ndarray, bits: int = 8) -> np.ndarray:
    return np.round(values * 2**bits) / 2**bits
