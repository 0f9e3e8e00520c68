"""Tests comparing likelihoods with a dense Gaussian reference, and models with closed forms and known parameters."""

import logging
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pytest import approx

from gridloom.forecasting.arima import fit_arima, forecast_arima, score_arima
from gridloom.forecasting.arma import (
    Likelihood,
    likelihood,
    recursive_filter,
    spanned_likelihood,
)
from gridloom.forecasting.day_shapes import cluster_daily_profiles
from gridloom.forecasting.diagnostics import one_step_filter
from gridloom.forecasting.estimation import Estimate, maximize_likelihood
from gridloom.jobs.forecast import (
    publish_outlook,
    train_pooled_models,
    train_shared_model,
)
from gridloom.operators.ordering import held_out
from gridloom.operators.series import Series
from gridloom.plans.inputs import load_fuel_table, load_latest_demand, load_latest_fuel
from gridloom.session import BLOCK_ROWS_KEY, overridden
from tests.support.awkward_tables import at_hour
from tests.support.compare import collect_column
from tests.support.plain_arima import kalman_filter

SERIES_BY_NAME = Series(("name",))


def apply_arma(shocks, ar, ma):
    x = np.convolve(shocks, [1, *ma])[: len(shocks)]
    for t in range(len(x)):
        x[t] += sum(
            coef * x[t - lag] for lag, coef in enumerate(ar, start=1) if lag <= t
        )
    return x


def covariance_matrix(ar, ma, size):
    response = apply_arma(np.eye(1, 4000)[0], ar, ma)
    autocovariance = np.array(
        [response[lag:] @ response[: len(response) - lag] for lag in range(size)]
    )
    return autocovariance[np.abs(np.subtract.outer(range(size), range(size)))]


def dense_likelihood(x, covariance):
    sigma2 = x @ np.linalg.solve(covariance, x) / len(x)
    return (
        -0.5 * (len(x) + np.linalg.slogdet(2 * np.pi * sigma2 * covariance).logabsdet),
        sigma2,
    )


def make_series_df(spark, **series):
    rows = [
        (name, at_hour(hour), float(value))
        for name, values in series.items()
        for hour, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "name string, period timestamp_ntz, value double"
    )


@pytest.mark.parametrize(
    ("ar", "ma"),
    [
        ([], []),
        ([0.7], []),
        ([], [-0.999]),
        ([0.5], [-0.5]),
        ([1.2, -0.5], [0.4]),
        ([0.3], [0.5, 0.2, -0.3]),
    ],
)
def test_likelihood_matches_exact_gaussian(ar, ma):
    x = np.random.default_rng(1).normal(size=41)
    result = likelihood(x, np.array([ar]), np.array([ma]))
    assert_allclose(
        np.ravel(result), dense_likelihood(x, covariance_matrix(ar, ma, len(x)))
    )


@pytest.mark.parametrize(
    ("ar", "ma"), [(0.6, 0.3), (-0.8, 0.9), (0.0, 0.0), (0.98, -0.5)]
)
def test_likelihood_of_sums_over_gaps(ar, ma):
    spans = np.array([3, 1, 1, 7, 2, 1, 30, 1, 1, 2])
    sum_matrix = np.repeat(np.eye(len(spans)), spans, axis=1)
    sums = np.random.default_rng(2).normal(size=len(spans))
    expected = dense_likelihood(
        sums, sum_matrix @ covariance_matrix([ar], [ma], spans.sum()) @ sum_matrix.T
    )
    assert_allclose(
        np.ravel(spanned_likelihood(sums, spans, np.array([[ar]]), np.array([[ma]]))),
        expected,
    )


def test_recursive_filter_matches_naive_recursion():
    shocks = np.random.default_rng(3).normal(size=999)
    assert_allclose(
        recursive_filter(shocks, np.array([-1.9, 0.995])),
        apply_arma(shocks, [1.9, -0.995], []),
        atol=1e-9,
    )


def test_known_coefficients_are_recovered():
    x = apply_arma(np.random.default_rng(4).normal(0, 2, 5000), [0.6], [0.3])
    fit = maximize_likelihood(partial(likelihood, x), 1, 1, len(x))
    assert (*fit.ar, *fit.ma, np.sqrt(fit.sigma2)) == approx((0.6, 0.3, 2), abs=0.05)


def test_optimizer_escapes_local_optimum_at_unit_root():
    def bimodal_likelihood(ar, ma):
        offset = 1 + ma[:, 0]
        return Likelihood(
            np.maximum(-offset, 5 - 1e5 * (offset - 0.012) ** 2) - 10 * (offset > 0.05),
            np.ones(len(ma)),
        )

    unit_root_estimate = Estimate(
        np.empty(0), np.array([-1.0]), 1.0, 0.0, (np.empty(0), np.array([np.pi / 2]))
    )
    assert maximize_likelihood(
        bimodal_likelihood, 0, 1, 100, [unit_root_estimate]
    ).ma == approx([-0.988], abs=1e-4)


@pytest.mark.parametrize(
    ("order", "forecast", "rmse"),
    [((0, 1, 0), 12, 2.160247), ((0, 0, 0), 6.5, 7.544314)],
)
def test_arima_matches_closed_form_solutions(spark, order, forecast, rmse):
    df = make_series_df(spark, ramp=range(1, 16))
    models_df = fit_arima(df, SERIES_BY_NAME, order)
    assert collect_column(forecast_arima(models_df), "forecast", "step") == approx(
        [forecast] * 3
    )
    assert score_arima(models_df, df, SERIES_BY_NAME).first().rmse == approx(rmse)


def test_forecast_inverts_second_order_differencing(spark):
    slopes = np.cumsum(
        apply_arma(np.random.default_rng(5).normal(size=200), [0.5, -0.3], [0.4, 0.2])
    )
    models_df = fit_arima(
        make_series_df(spark, curve=np.cumsum(slopes)),
        SERIES_BY_NAME,
        (2, 2, 2),
        train_share=1,
    )
    model = models_df.first()
    future_slopes = kalman_filter(
        slopes[1:], np.array([model.ar]), np.array([model.ma]), steps=7
    )[2][0]
    assert_allclose(
        collect_column(forecast_arima(models_df, 7), "forecast", "step"),
        slopes.sum() + np.cumsum(future_slopes),
    )


def test_undifferenced_model_estimates_mean_by_generalized_least_squares(spark):
    x = 50 + apply_arma(np.random.default_rng(6).normal(size=60), [0.8], [])
    model = fit_arima(
        make_series_df(spark, level=x), SERIES_BY_NAME, (1, 0, 0), train_share=1
    ).first()
    weights = np.linalg.solve(covariance_matrix(model.ar, [], len(x)), np.ones(len(x)))
    assert model.mean == approx(weights @ x / weights.sum(), abs=1e-3)


def test_fit_reports_status_for_unfittable_series(spark):
    df = make_series_df(
        spark, flat=[3] * 20, huge=[1e300, -1e300] * 10, short=range(12)
    )
    assert collect_column(fit_arima(df, SERIES_BY_NAME), "status", "name") == [
        "constant",
        "failed",
        "too_short",
    ]


def test_shared_model_is_independent_of_partitioning_and_held_out_values(
    spark, awkward_dir, tmp_path
):
    def train_and_predict(df, name):
        predictions_df = train_shared_model(
            df, series, f"{tmp_path}/{name}", history=24, horizon=24
        )
        return collect_column(
            predictions_df.join(first_horizon_df, keys, "left_semi"),
            "prediction",
            *keys,
        )

    demand_df, series = load_latest_demand(spark, awkward_dir)
    keys = ["respondent", "period"]
    test_df = held_out(demand_df, series)
    first_horizon_df = test_df.where("step <= 24")
    perturbed_df = demand_df.join(test_df, keys, "left").select(
        *keys, F.expr("if(step IS NULL, value, -value) AS value")
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": 11}):
        perturbed_predictions = train_and_predict(perturbed_df, "tampered")
    assert train_and_predict(demand_df, "plain") == perturbed_predictions


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_profiles_form_separate_clusters(spark, distinct):
    profiles_df = spark.range(300).selectExpr(
        f"array_repeat(if(id < {distinct}, 1 + id / 1000D, 1D), 24) AS shape"
    )
    clusters = (
        cluster_daily_profiles(profiles_df)
        .groupBy("cluster")
        .agg(F.max("distance"))
        .collect()
    )
    assert [distance for _, distance in clusters] == approx([0] * distinct)


@pytest.mark.parametrize(
    ("keys", "summaries_per_block"), [(("name",), 20), ((), 20), (("name",), 3)]
)
def test_one_step_filter_preserves_state_across_blocks(
    spark, cramped, keys, summaries_per_block
):
    shocks = np.random.default_rng(0).normal(size=599)
    levels = np.concatenate([[5], 5 + apply_arma(shocks, [0.6], [0.999]).cumsum()])
    rows = [
        ("long", at_hour(hour), value) for hour, value in enumerate(levels.tolist())
    ]
    df = spark.createDataFrame(rows, "name string, period timestamp_ntz, value double")
    series = Series(keys).planned_for(df)
    with overridden(spark, {BLOCK_ROWS_KEY: summaries_per_block}):
        first, *residuals = collect_column(
            one_step_filter(df, series, ar=0.6, ma=0.999), "residual"
        )
    assert series.planned.is_split and first is None
    assert_allclose(residuals, shocks, atol=1e-9)


def test_high_order_fit_uses_multistart_and_converges():
    differences = apply_arma(
        np.random.default_rng(0).normal(size=400), [0.5, -0.3], [0.4]
    )
    objective = Mock(wraps=partial(likelihood, differences))
    fit = maximize_likelihood(objective, 4, 3, len(differences))
    assert len(objective.call_args_list[0].args[0]) > 50
    assert (
        maximize_likelihood(objective, 4, 3, len(differences), [fit]).log_likelihood
        < fit.log_likelihood + 0.01
    )


def test_pooled_models_are_saved_with_test_rmse(spark, sample_dir, tmp_path):
    result_pdf = train_pooled_models(
        *load_latest_fuel(spark, sample_dir), ["type_name"], str(tmp_path)
    ).toPandas()
    rmse = ((result_pdf["prediction"] - result_pdf["actual"]) ** 2).groupby(
        result_pdf["type_name"]
    ).mean() ** 0.5
    models = spark.read.parquet(f"{tmp_path}/models").collect()
    assert {model.type_name: model.rmse for model in models} == approx(rmse.to_dict())


def test_publish_outlook_overwrites_previous_output(spark, sample_dir, tmp_path):
    readings_df = load_fuel_table(spark, sample_dir)
    publish_outlook(readings_df, str(tmp_path))
    publish_outlook(readings_df.where("respondent = 'ZQNT'"), str(tmp_path), steps=2)
    outlook_df = spark.read.parquet(f"{tmp_path}/outlook").select("respondent", "step")
    assert sorted(outlook_df.collect()) == [("ZQNT", 1), ("ZQNT", 2)]


@pytest.mark.parametrize("horizon", [1, 2])
def test_shared_model_logs_test_rmse_per_step(
    spark, sample_dir, tmp_path, caplog, horizon
):
    with caplog.at_level(logging.INFO, "gridloom"):
        result_pdf = train_shared_model(
            *load_latest_demand(spark, sample_dir), str(tmp_path), 24, horizon
        ).toPandas()
    rmse = ((result_pdf["prediction"] - result_pdf["actual"]) ** 2).groupby(
        result_pdf["step"]
    ).mean() ** 0.5
    assert caplog.records[-1].args == approx(rmse.to_dict())
