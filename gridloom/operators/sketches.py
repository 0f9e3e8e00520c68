"""Approximate aggregates from fixed-size, mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.functions.numbers import double_array
from gridloom.operators.distribution import QUARTILES
from gridloom.operators.outliers import outside_quartiles

# ``percentile_approx`` has a rank error of about 1 / accuracy.
TABLE_ACCURACY = 10_000
GROUP_ACCURACY = 1_000
# Number of evenly spaced quantiles used to estimate ranks; the error is at most half their spacing.
RANK_QUANTILES = 250
# A KLL sketch of this size has a rank error of about 0.4%.
KLL_SIZE = 800
# A HyperLogLog sketch with 2^14 registers has a relative error of about 0.8%.
HLL_BITS = 14

BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_quartiles(
    df: DataFrame, group_by: Sequence[str], column: str = "value"
) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum per group."""
    value = quoted(column)
    estimates = F.percentile_approx(value, list(QUARTILES.values()), GROUP_ACCURACY)
    return df.groupBy(*map(quoted, group_by)).agg(
        F.count(value).alias("n"),
        F.min(value).alias("min_value"),
        *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
        F.max(value).alias("max_value"),
    )


def flag_outliers_approx(df: DataFrame, column: str = "value") -> DataFrame:
    """Add the approximate global quartiles ``q1`` and ``q3``, and an ``is_outlier`` flag based on the IQR rule."""
    value = F.col(quoted(column))
    (estimates,) = df.agg(
        F.percentile_approx(value, [0.25, 0.75], TABLE_ACCURACY)
    ).first()
    q1, q3 = (F.lit(estimate).cast("double") for estimate in estimates or (None, None))
    return df.withColumns(
        {"q1": q1, "q3": q3, "is_outlier": outside_quartiles(value, q1, q3)}
    )


def add_estimated_percentile(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``<column>_percentile``, estimated from approximate quantiles without shuffling the rows.

    A frequent value spans several quantiles and gets the midpoint of their range, like ties in an exact ranking.
    """
    value = F.col(quoted(column))
    fractions = double_array((np.arange(RANK_QUANTILES) + 0.5) / RANK_QUANTILES)
    n_values, quantiles = df.agg(
        F.count(value), F.percentile_approx(value, fractions, TABLE_ACCURACY)
    ).first()
    if not n_values:
        return df.withColumn(f"{column}_percentile", F.lit(None).cast("double"))

    # The estimate increases by half a step at each quantile and by another half just above it.
    # Adding 0 normalizes -0.0 to 0.0; the bucket search would otherwise order it below 0.0.
    quantiles = np.array(quantiles) + 0.0
    edges, half_steps = np.unique(
        [quantiles, np.nextafter(quantiles, np.inf)], return_counts=True
    )
    percentiles = np.cumsum([0, *half_steps]) / (2 * RANK_QUANTILES) + 0.5 / n_values
    bucketizer = Bucketizer(
        splits=[-np.inf, *edges.tolist(), np.inf], inputCol="_entry", outputCol="_step"
    )
    estimate = F.get(
        double_array(np.minimum(percentiles, 1)), F.col("_step").cast("int")
    )
    bucketized_df = bucketizer.transform(df.withColumn("_entry", value + 0.0))
    return bucketized_df.withColumn(f"{column}_percentile", estimate).drop(
        "_entry", "_step"
    )


def estimate_distinct_readings(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings and series per month. A null month marks the grand total."""
    # xxhash64 skips null inputs, so include a null indicator for the label.
    series_keys = ["respondent", "type_name", F.isnull("type_name")]
    monthly_df = readings.groupBy(
        F.trunc(F.col("period").cast("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*series_keys, "period"), HLL_BITS).alias(
            "n_readings"
        ),
        F.hll_sketch_agg(F.xxhash64(*series_keys), HLL_BITS).alias("n_series"),
    )
    sketches = ("n_readings", "n_series")
    total_df = monthly_df.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in sketches],
    )
    combined_df = monthly_df.unionByName(total_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketches}
    )


def summarize_days(readings: DataFrame) -> DataFrame:
    """Aggregate complete readings into a count and a KLL quantile sketch per date, fuel and hour of day."""
    return readings.groupBy(
        F.col("period").cast("date").alias("day"),
        "type_name",
        F.hour("period").alias("hour"),
    ).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double("value", KLL_SIZE).alias("sketch"),
    )


def bands_from_summaries(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the ``summarize_days`` sketches in an inclusive date range into p10/p50/p90 bands per fuel and hour."""
    return (
        summaries.filter(F.col("day").between(start_date, end_date))
        .groupBy("type_name", "hour")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .withColumn(
            "bands",
            F.kll_sketch_get_quantile_double("sketch", F.lit(list(BANDS.values()))),
        )
        .select(
            "type_name",
            "hour",
            "n",
            *[F.col("bands")[i].alias(name) for i, name in enumerate(BANDS)],
        )
    )
