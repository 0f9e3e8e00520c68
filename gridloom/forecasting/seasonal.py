"""Classical additive decomposition of hourly series into trend, daily and weekly components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.clock import to_epoch_hour
from gridloom.functions.names import quoted
from gridloom.operators.series import Series

HOURS_PER_WEEK = 168


def decompose(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Add ``trend``, ``daily``, ``weekly``, the seasonally ``adjusted`` value and the ``remainder``.

    ``hourly_df`` must have one finite value per series and whole hour, so the time span bounds task size.
    The trend is a centred moving average over one week of wall-clock hours, ignoring missing hours.
    ``daily`` is the mean detrended value per hour of day, and ``weekly`` is the mean per day of week
    after removing both ``trend`` and ``daily``. All windows share one shuffle.
    """
    keys = [quoted(key) for key in series.keys]
    time = series.time_column
    value = series.value_column
    window = Window.partitionBy(*keys).orderBy("_hour")
    half_width = HOURS_PER_WEEK // 2

    def centred_total(agg: Column) -> Column:
        """Aggregate over a centred week. Its length is even, so the two endpoints get half weight."""
        first, last = (
            F.zeroifnull(agg.over(window.rangeBetween(offset, offset)))
            for offset in (-half_width, half_width)
        )
        return (
            agg.over(window.rangeBetween(-half_width, half_width)) - (first + last) / 2
        )

    detrended = value - F.col("trend")
    return (
        hourly_df.repartition(
            series.blocks(hourly_df).task_count(hourly_df.sparkSession), *keys
        )
        .withColumn("_hour", to_epoch_hour(time))
        .withColumn(
            "trend", centred_total(F.sum(value)) / centred_total(F.count(value))
        )
        .withColumn(
            "daily", F.avg(detrended).over(Window.partitionBy(*keys, F.hour(time)))
        )
        .withColumn(
            "weekly",
            F.avg(detrended - F.col("daily")).over(
                Window.partitionBy(*keys, F.weekday(time))
            ),
        )
        .withColumn("adjusted", value - F.col("daily") - F.col("weekly"))
        .withColumn("remainder", F.col("adjusted") - F.col("trend"))
        .drop("_hour")
    )
