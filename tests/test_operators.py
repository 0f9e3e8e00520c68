"""Unit tests for individual operators, using hand-computed examples."""

import math
from datetime import date, datetime
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from gridloom.functions.calendar import FRIDAY
from gridloom.functions.clock import floor_to_hour, parse_period
from gridloom.functions.numbers import parse_number
from gridloom.operators.cleaning import (
    add_time_features,
    drop_leading_nulls,
    select_readings,
)
from gridloom.operators.fill import fill_missing
from gridloom.operators.ordering import latest_n_per_series
from gridloom.operators.prefix_sums import add_prefix_sums
from gridloom.operators.rolling import trailing_statistics
from gridloom.operators.series import Series
from gridloom.operators.sketches import add_estimated_percentile
from gridloom.operators.windows import (
    WindowFeatures,
    add_lags,
    add_window_features,
    rolling_grid,
)
from gridloom.plans.inputs import load_raw_fuel
from tests.support.awkward_tables import at_hour
from tests.support.compare import assert_same_rows, collect_column, run_sql

ONE_SERIES = Series(())


@pytest.fixture
def series_of(spark):
    def create_series(values, hours=None):
        rows = [
            (at_hour(hour), v if v is None else float(v))
            for hour, v in zip(hours or range(len(values)), values)
        ]
        return spark.createDataFrame(rows[::-1], "period timestamp_ntz, value double")

    return create_series


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    cases = {" 45 ": 45, "+8": 8, ".5": 0.5, "1.5e3": 1500} | dict.fromkeys(
        ["", "1,204", "12d", "NaN", "1e999", "1\n"]
    )
    parsed_df = spark.createDataFrame(list(cases), "string").select(
        "value", parse_number(F.col("value"))
    )
    assert dict(parsed_df.collect()) == cases


def test_hour_in_dst_gap_is_preserved(spark):
    row = (
        spark.range(1)
        .select(floor_to_hour(parse_period(F.lit("2024-03-10 02:30:00"))))
        .first()
    )
    assert row[0] == datetime(2024, 3, 10, 2)


def test_calendar_flags_use_inclusive_bounds(spark):
    cases = {
        datetime(2024, 1, 5, 7): (4, 0, 0, 0, "winter"),
        datetime(2024, 3, 10, 8): (6, 1, 1, 0, "spring"),
        datetime(2024, 6, 1, 16): (5, 1, 1, 1, "summer"),
        datetime(2024, 8, 26, 17): (0, 0, 1, 1, "summer"),
        datetime(2024, 11, 27, 20): (2, 0, 0, 1, "fall"),
        datetime(2024, 12, 1, 21): (6, 1, 0, 0, "winter"),
    }
    periods_df = spark.createDataFrame(
        [(period,) for period in cases], "period timestamp_ntz"
    )
    flags_df = add_time_features(periods_df).select(
        "day_of_week", "is_weekend", "is_business_hour", "is_peak_hour", "season"
    )
    assert flags_df.collect() == list(cases.values())
    assert collect_column(
        add_time_features(periods_df, weekend_start=FRIDAY), "is_weekend"
    ) == [1, 1, 1, 0, 0, 1]


def test_date_range_includes_entire_end_date(series_of):
    filtered_df = select_readings(
        series_of([1, 2, 3, 4], [23, 24, 47.99, 48]),
        None,
        date(2024, 2, 21),
        date(2024, 2, 21),
    )
    assert collect_column(filtered_df, "value") == [2, 3]


@pytest.mark.parametrize("rolling", [(), rolling_grid([3])], ids=["in SQL", "in NumPy"])
def test_lag_and_change_features_handle_nulls(series_of, rolling):
    features = WindowFeatures(lags=[1], rolling=rolling, diffs=[1], pct_changes=[1])
    result = add_window_features(series_of([0, 2, 3, None, 5, 7]), ONE_SERIES, features)
    assert collect_column(result, "value_lag_1") == [None, 0, 2, 3, None, 5]
    assert collect_column(result, "value_diff_1") == [None, 2, 1, None, None, 2]
    assert collect_column(result, "value_pct_change_1") == approx(
        [None, None, 1 / 2, 0, 2 / 3, 2 / 5]
    )


def test_pct_change_propagates_nulls_without_forward_fill(series_of):
    features = WindowFeatures(pct_changes=[1], pad_changes=False)
    result = add_window_features(series_of([2, None, 5]), ONE_SERIES, features)
    assert collect_column(result, "value_pct_change_1") == [None] * 3


def test_rolling_statistics_require_full_window(series_of):
    features = WindowFeatures(rolling=rolling_grid([3]))
    result = add_window_features(
        series_of([1, 2, 3, None, 5, 7, 9]), ONE_SERIES, features
    )
    assert result.drop("period", "value").dropna(how="all").collect() == [
        (2, 1, 1, 3),
        (7, 2, 5, 9),
    ]


@given(
    st.lists(
        st.tuples(st.floats(-1e9, 1e9), st.integers(1, 40)), min_size=1, max_size=60
    )
)
def test_variable_width_window_statistics_match_numpy(points):
    values = np.array([value for value, _ in points])
    widths = np.array([min(width, i + 1) for i, (_, width) in enumerate(points)])
    windows = [values[end - width : end] for end, width in enumerate(widths, start=1)]
    expected = [
        (w.mean(), w.std(ddof=1) if len(w) > 1 else np.nan, w.min(), w.max())
        for w in windows
    ]
    np.testing.assert_allclose(
        np.transpose(trailing_statistics(values, widths)), expected, atol=1e-5
    )


def test_lags_span_fuel_types_only_without_series_key(spark):
    rows = [
        (at_hour(0), "Gas", 10.0),
        (at_hour(0), "Solar", 1.0),
        (at_hour(1), "Gas", 20.0),
        (at_hour(1), "Solar", 2.0),
    ]
    df = spark.createDataFrame(
        rows, "period timestamp_ntz, `type-name` string, `mw.h` double"
    )
    for series, expected in (
        (Series(("type-name",), value="mw.h"), [None, None, 10, 1]),
        (Series((), ("type-name",), value="mw.h"), [None, 10, 1, 20]),
    ):
        assert (
            collect_column(
                add_lags(df, series, [1]), "mw.h_lag_1", "period", "type-name"
            )
            == expected
        )


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("interpolate", [None, 10, 20, 50, 50]),
        ("forward_fill", [None, 10, 10, 50, 50]),
        ("backward_fill", [10, 10, 50, 50, None]),
        ("mean", [30, 10, 30, 50, 30]),
    ],
)
def test_fill_missing_handles_irregular_intervals(series_of, strategy, expected):
    df = series_of([None, 10, None, 50, None], [0, 1, 2, 5, 6])
    assert collect_column(fill_missing(df, ONE_SERIES, strategy), "value") == expected


def test_drops_leading_nulls_unless_series_is_all_null(series_of):
    assert collect_column(
        drop_leading_nulls(series_of([None, 1, None]), ONE_SERIES), "value"
    ) == [1, None]
    assert collect_column(
        drop_leading_nulls(series_of([None, None]), ONE_SERIES), "value"
    ) == [None, None]


def test_signed_zeros_have_same_estimated_percentile(series_of):
    result = add_estimated_percentile(series_of([-1, -0.0, 0.0, 5, None]))
    assert collect_column(result, "value_percentile") == approx(
        [0.25, 0.625, 0.625, 1, None], abs=0.005
    )


@pytest.mark.parametrize(
    ("keys", "count"), [(("respondent",), 60), (("respondent",), 1100), ((), 1100)]
)
def test_latest_n_per_series_breaks_ties_within_period(
    spark, awkward_dir, cramped, keys, count
):
    latest_df = latest_n_per_series(
        load_raw_fuel(spark, awkward_dir),
        Series(keys, ("type_name", "reading_id")),
        count,
    )
    window_spec = f"PARTITION BY {', '.join(keys) or 'NULL'} ORDER BY period DESC, type_name NULLS LAST, reading_id"
    sql = f"SELECT reading_id, row_number() OVER ({window_spec}) AS position FROM fuel_readings QUALIFY position <= {count}"
    assert_same_rows(
        latest_df.select("reading_id", "position"), run_sql(awkward_dir, sql)
    )


def test_prefix_sums_span_partitions_with_skewed_null_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 > 0, NULL, id % 7) AS key")
    result = (
        add_prefix_sums(df, ["key"], ["id"], {"before": F.col("id")})
        .orderBy("id")
        .collect()
    )
    for key in (None, *range(7)):
        group = [row for row in result if row.key == key]
        assert [row.before + row.id for row in group] == list(
            accumulate(row.id for row in group)
        )
