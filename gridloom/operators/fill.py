"""Missing value imputation and evaluation of the fill strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.clock import seconds_between
from gridloom.functions.names import numeric_columns, quoted
from gridloom.functions.numbers import root_mean_square
from gridloom.operators.interpolation import interpolate
from gridloom.operators.series import Series

STRATEGIES = ("interpolate", "forward_fill", "backward_fill", "mean")


def fillable_columns(df: DataFrame, series: Series, strategy: str) -> list[str]:
    """Return the default columns for ``strategy``: any type for forward and backward fill, otherwise numeric only."""
    if strategy in ("forward_fill", "backward_fill"):
        return [name for name in df.columns if name not in series.identity]
    return numeric_columns(df, exclude=series.identity)


def fill_missing(
    df: DataFrame,
    series: Series,
    strategy: str = "interpolate",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill the nulls in each column independently, leaving non-null values unchanged.

    ``interpolate`` interpolates linearly in time between neighbouring values in the series,
    ``forward_fill`` and ``backward_fill`` propagate the nearest non-null value with no distance limit,
    and ``mean`` uses the column's mean over the whole table.
    """
    if strategy not in STRATEGIES:
        raise ValueError(
            f"Unknown fill strategy {strategy!r}; choose from {STRATEGIES}"
        )
    columns = (
        fillable_columns(df, series, strategy) if columns is None else list(columns)
    )
    if not columns:
        return df
    if strategy == "interpolate":
        return interpolate(df, series, columns)
    fill_cols = {name: F.col(quoted(name)) for name in columns}
    if strategy == "mean":
        means = df.agg(*map(F.avg, fill_cols.values())).first()
        return df.withColumns(
            {
                name: F.coalesce(fill_cols[name], F.lit(mean).cast("double"))
                for name, mean in zip(columns, means)
            }
        )
    return series.blocks(df).carry(df, fill_cols, backward=strategy == "backward_fill")


def count_missing(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def score_fill_strategies(df: DataFrame, series: Series) -> DataFrame:
    """Compute the leave-one-out MAE and RMSE of each fill strategy over the interior values of each series.

    Each series must have no nulls and one row per timestamp.
    """
    blocks = series.blocks(df)
    value = series.value_column
    time = series.time_column
    window = blocks.window()
    point = F.struct(time.alias("time"), value.alias("value"))
    neighbours = {
        "_before": F.lag(point).over(window),
        "_after": F.lead(point).over(window),
    }
    totals = {"_sum": F.sum(value), "_n": F.count("*")}
    rows = blocks.slide(
        blocks.reusable(df),
        lambda padded: blocks.with_totals(padded, totals).withColumns(neighbours),
        1,
        1,
    )

    prev_value = F.col("_before.value")
    next_value = F.col("_after.value")
    prev_time = F.col("_before.time")
    weight = seconds_between(prev_time, time) / seconds_between(
        prev_time, F.col("_after.time")
    )
    estimates = {
        "interpolate": prev_value + (next_value - prev_value) * weight,
        "forward_fill": prev_value,
        "backward_fill": next_value,
        "mean": (F.col("_sum") - value) / (F.col("_n") - 1),
    }
    keys = [quoted(key) for key in series.keys]
    scores = [
        F.struct(
            F.avg(F.abs(name)).alias("mae"), root_mean_square(F.col(name)).alias("rmse")
        ).alias(name)
        for name in STRATEGIES
    ]
    return (
        rows.filter("_before IS NOT NULL AND _after IS NOT NULL")
        .select(
            *keys,
            *[(estimate - value).alias(name) for name, estimate in estimates.items()],
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("n_scored"), *scores)
        .unpivot([*keys, "n_scored"], list(STRATEGIES), "strategy", "score")
        .select(*keys, "strategy", "n_scored", "score.*")
    )
