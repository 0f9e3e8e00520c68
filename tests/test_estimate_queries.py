"""Tests that approximate queries match exact results within their error bounds."""

import numpy as np

from gridloom.plans.estimates import queries
from tests.support.compare import run_sql

COMPLETE_READINGS_SQL = "fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)"


def assert_near_rank(values, estimates, probabilities, tolerance):
    values, n = np.asarray(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (probability + tolerance) * n + 1
        assert (values <= estimate).sum() >= (probability - tolerance) * n - 1


def grouped_values(data_dir, sql):
    return {
        tuple(row.values())[:-1]: row["values"]
        for row in run_sql(data_dir, sql).to_pylist()
    }


def test_series_quartiles(spark, data_dir):
    sql = f"SELECT respondent, type_name, list(value) AS values FROM {COMPLETE_READINGS_SQL} GROUP BY ALL"
    groups = grouped_values(data_dir, sql)
    for row in queries.approx_series_quartiles(spark, data_dir).collect():
        values = groups.pop((row.respondent, row.type_name))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert_near_rank(values, (row.q1, row.median, row.q3), (0.25, 0.5, 0.75), 0.01)
    assert not groups


def test_profile_bands(spark, data_dir):
    sql = f"""
        SELECT type_name, hour(period), list(value) AS values
        FROM {COMPLETE_READINGS_SQL} AND period::DATE BETWEEN '2024-02-26' AND '2024-03-10' GROUP BY ALL
    """
    groups = grouped_values(data_dir, sql)
    for row in queries.approx_profile_bands(spark, data_dir).collect():
        values = groups.pop((row.type_name, row.hour))
        assert row.n == len(values)
        assert_near_rank(values, (row.p10, row.p50, row.p90), (0.1, 0.5, 0.9), 0.02)
    assert not groups


def test_outlier_flags_use_approximate_quartiles(spark, data_dir):
    result_pdf = queries.approx_outliers_iqr(spark, data_dir).toArrow().to_pandas()
    ((q1, q3),) = set(zip(result_pdf["q1"], result_pdf["q3"]))
    assert (
        result_pdf["reading_id"].nunique()
        == len(result_pdf)
        == run_sql(data_dir, "FROM fuel_readings").num_rows
    )
    assert_near_rank(result_pdf["value"].dropna(), (q1, q3), (0.25, 0.75), 0.001)
    is_inlier = result_pdf["value"].isna() | result_pdf["value"].between(
        q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    )
    assert (result_pdf["is_outlier"] == ~is_inlier).all()


def test_percentile_rank_is_within_tolerance_and_monotonic(spark, data_dir):
    result_pdf = (
        queries.approx_percentile_rank(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("value")
    )
    np.testing.assert_allclose(
        result_pdf["value_percentile"], result_pdf["value"].rank(pct=True), atol=0.005
    )
    estimates = result_pdf["value_percentile"].dropna()
    assert estimates.is_monotonic_increasing and estimates.between(0, 1).all()
    assert (result_pdf.groupby("value")["value_percentile"].nunique() == 1).all()


def test_distinct_readings(spark, data_dir):
    sql = """
        SELECT month, count(*) AS n_rows, count(DISTINCT (respondent, type_name, period)) AS n_readings,
               count(DISTINCT (respondent, type_name)) AS n_series
        FROM (SELECT *, date_trunc('month', period)::DATE AS month FROM fuel_readings) GROUP BY ROLLUP (month)
    """
    exact_by_month = {row["month"]: row for row in run_sql(data_dir, sql).to_pylist()}
    for row in queries.approx_distinct_readings(spark, data_dir).collect():
        exact = exact_by_month.pop(row.month)
        assert row.n_rows == exact["n_rows"]
        assert all(
            abs(row[name] - exact[name]) <= max(0.05 * exact[name], 2)
            for name in ("n_readings", "n_series")
        )
    assert not exact_by_month
