"""Row-level cleaning: missing values, incomplete rows, calendar features and leading nulls."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import FRIDAY, SATURDAY, time_features
from gridloom.functions.clock import within_dates
from gridloom.functions.names import quoted, require_columns
from gridloom.functions.numbers import finite_or_null, is_finite
from gridloom.operators.series import Series

READING_COLUMNS = ("period", "type_name", "value")


def nullify_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns`` (``value`` by default)."""
    return df.withColumns(
        {name: finite_or_null(F.col(quoted(name))) for name in columns or ("value",)}
    )


def filter_complete_readings(df: DataFrame) -> DataFrame:
    """Keep rows with a period, a type name and a finite value, including zeros, negatives and duplicates."""
    require_columns(df, READING_COLUMNS)
    return df.filter(
        F.isnotnull("period") & F.isnotnull("type_name") & is_finite(F.col("value"))
    )


def add_time_features(
    df: DataFrame, time_col: str = "period", weekend_start: int = SATURDAY
) -> DataFrame:
    """Add the 16 calendar features derived from ``time_col``."""
    return df.withColumns(time_features(F.col(quoted(time_col)), weekend_start))


def clean_readings(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete readings and return ``extra_cols``, the three reading columns and the time features.

    The processed zone counts Friday as part of the weekend, unlike the model features.
    """
    return add_time_features(
        filter_complete_readings(df).select(*extra_cols, *READING_COLUMNS),
        weekend_start=FRIDAY,
    )


def select_readings(
    df: DataFrame,
    respondents: Sequence[str] | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Filter readings by respondent and inclusive date range. ``None`` disables the corresponding filter."""
    in_range = df.filter(within_dates(F.col("period"), first, last))
    return (
        in_range
        if respondents is None
        else in_range.filter(F.col("respondent").isin(list(respondents)))
    )


def drop_leading_nulls(df: DataFrame, series: Series) -> DataFrame:
    """Drop the rows before each series' first non-null value. An all-null series keeps every row."""
    if series.value not in df.columns:
        return df
    blocks = series.blocks(df)
    first_non_null_key = F.min(
        F.when(series.value_column.isNotNull(), blocks.sort_key())
    )
    return (
        blocks.with_totals(df, {"_first": first_non_null_key})
        .filter(F.isnull("_first") | (blocks.sort_key() >= F.col("_first")))
        .drop("_first")
    )
