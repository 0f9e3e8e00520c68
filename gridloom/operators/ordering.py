"""Row selection within ordered groups: first N rows, latest N rows and train/test splits."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.clock import to_epoch_day, epoch
from gridloom.functions.names import quoted
from gridloom.operators.blocks import Blocks
from gridloom.operators.joins import join_lookup
from gridloom.operators.series import Series

TRAIN_SHARE = 0.8


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark pushes the limit into each task before the shuffle.
        ranked_df = df.withColumn(
            "position",
            F.row_number().over(Blocks(tuple(keys), tuple(order_by)).window()),
        )
    else:
        ranked_df = Blocks.plan(df, keys, order_by).number(df, "position")
    return ranked_df.filter(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int")
    )


def latest_n_per_series(df: DataFrame, series: Series, n: int) -> DataFrame:
    """Return the latest ``n`` rows of each series, with a 1-based ``position``. Tiebreakers sort ascending.

    Daily row counts determine a cutoff day, so older rows are filtered out before the shuffle.
    """
    keys = [quoted(key) for key in series.keys]
    days_back = -to_epoch_day(series.time_column)
    daily_counts = df.groupBy(*keys, days_back.alias("_days_back")).count()
    cum_counts = Blocks(series.keys, ("_days_back",)).running_sums(
        daily_counts, {"_through": F.col("count")}
    )
    cutoffs = (
        cum_counts.filter(f"_through - count < {n}")
        .groupBy(*keys)
        .agg(F.max("_days_back").alias("_reach"))
    )
    if series.keys:
        recent_df = (
            join_lookup(df, cutoffs, series.keys, "inner")
            .filter(days_back <= F.col("_reach"))
            .drop("_reach")
        )
    else:
        recent_df = df.filter(days_back <= F.lit(cutoffs.first()[0]))
    with_age_df = recent_df.withColumn("_age", epoch() - series.time_column)
    return first_n_per_group(with_age_df, series.keys, ["_age", *series.ties], n).drop(
        "_age"
    )


def split_by_position(
    df: DataFrame, series: Series, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add a 1-based ``position``, ``n_train`` = floor(train_share * series length) and ``is_train``.

    Rows with null values are counted, and the split may fall between two rows with the same timestamp.
    """
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    return (
        series.blocks(df)
        .number(df, "position", length="n_train")
        .withColumn("n_train", F.floor(F.col("n_train") * float(train_share)))
        .withColumn("is_train", F.expr("position <= n_train"))
    )


def held_out(
    df: DataFrame, series: Series, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Return the test split of each series: keys, 1-based ``step``, timestamp and the value as ``actual``."""
    return (
        split_by_position(df, series, train_share)
        .filter("NOT is_train")
        .selectExpr(
            *map(quoted, series.keys),
            "int(position - n_train) AS step",
            quoted(series.time),
            f"{quoted(series.value)} AS actual",
        )
    )


def build_range_filters(df: DataFrame, column: str, n: int) -> list[Column]:
    """Build filters that split non-null ``column`` into up to ``n`` consecutive ranges with similar row counts."""
    col = F.col(quoted(column))
    data_type = df.schema[column].dataType
    fractions = [i / n for i in range(1, n)]
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = (
        fractions
        and df.agg(
            F.percentile_approx(col, fractions, 100 * n).cast("array<string>")
        ).first()[0]
    )
    predicates = [
        F.lit(False),
        *(col <= F.lit(bound).cast(data_type) for bound in bounds or ()),
        F.lit(True),
    ]
    return [
        ~up_to_lower & up_to_upper for up_to_lower, up_to_upper in pairwise(predicates)
    ]
