"""Check fitted models against reference Kalman filter and least squares results, and learned models against baselines."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from gridloom.forecasting.arima import fit_arima
from gridloom.jobs.forecast import train_pooled_models
from gridloom.plans.inputs import load_latest_demand, load_latest_fuel
from gridloom.plans.models import queries
from tests.support.compare import assert_same_rows, latest_values
from tests.support.plain_arima import check_first_order_fit, kalman_filter

FUEL_KEYS = ["respondent", "type_name"]


def fuel_series(data_dir):
    return {
        key: rows
        for key, rows in latest_values(data_dir, "fuel_readings").groupby(FUEL_KEYS)
    }


def demand_series(data_dir, hourly=False):
    return {
        key: rows
        for key, rows in latest_values(data_dir, "demand_readings", hourly).groupby(
            "respondent"
        )
    }


def collect_by_respondent(df, *sort_cols):
    return {
        key: rows
        for key, rows in df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols))
        .groupby("respondent")
    }


def split(rows):
    return np.split(rows["value"].to_numpy(), [len(rows) * 4 // 5])


def expected_status(train, minimum=10):
    return (
        "too_short"
        if len(train) < minimum
        else "constant" if len(set(train)) == 1 else "ok"
    )


def rmse(actual, forecast):
    return np.sqrt(np.mean((actual - forecast) ** 2))


def reference_forecast(model, train, steps):
    if model["d"] == 1:
        return kalman_filter(train, model["ar"][None], model["ma"][None], steps)[2][0]
    # A d=0 model of the centered series is equivalent to a d=1 model of its cumulative sum.
    cumsum = np.cumsum([0, *train - model["mean"]])
    return (
        np.diff(
            kalman_filter(cumsum, model["ar"][None], model["ma"][None], steps)[2][0],
            prepend=cumsum[-1],
        )
        + model["mean"]
    )


def fit_ridge(features, target):
    """Return the ridge intercept and weights, using least squares augmented with one row per penalized weight."""
    design = np.vstack(
        (
            np.column_stack((np.ones(len(target)), features)),
            np.eye(features.shape[1] + 1)[1:],
        )
    )
    return np.linalg.lstsq(
        design, np.concatenate((target, np.zeros(features.shape[1])))
    )[0]


def test_arima_fits_and_scores_match_reference(spark, data_dir):
    series = fuel_series(data_dir)
    for row in queries.arima_train_and_score(spark, data_dir).collect():
        train, test = split(series.pop((row.respondent, row.type_name)))
        assert (row.n_train, row.n_test, row.status) == (
            len(train),
            len(test),
            expected_status(train),
        )
        if row.status == "ok":
            log_likelihood, sigma2, forecast = check_first_order_fit(
                train, row.ar, row.ma, len(test)
            )
            assert_allclose(
                (row.log_likelihood, row.sigma2, row.rmse),
                (log_likelihood, sigma2, rmse(test, forecast)),
                1e-7,
            )
        else:
            assert set(row[5:]) == {None}
    assert not series


def test_stored_model_forecasts_match_reference(spark, data_dir):
    result = collect_by_respondent(queries.arima_forecast(spark, data_dir), "step")
    for respondent, rows in demand_series(data_dir).items():
        train, test = split(rows)
        if expected_status(train) == "ok":
            forecasts = result.pop(respondent)
            assert forecasts["step"].tolist() == list(range(1, len(test) + 1))
            assert forecasts["period"].tolist() == rows["period"].tolist()[len(train) :]
            assert forecasts["actual"].tolist() == test.tolist()
            assert_allclose(
                forecasts["forecast"],
                check_first_order_fit(
                    train, *forecasts[["ar", "ma"]].iloc[0], len(test)
                )[2],
            )
    assert not result


def test_generation_outlook_forecasts_from_interpolated_totals(spark, data_dir):
    result = collect_by_respondent(
        queries.arima_generation_outlook(spark, data_dir), "step"
    )
    for respondent, rows in latest_values(
        data_dir, "fuel_readings", hourly=True
    ).groupby("respondent"):
        totals = rows.groupby("period")["value"].sum().asfreq("h").interpolate()
        if expected_status(totals) == "ok":
            forecasts = result.pop(respondent)
            assert set(forecasts["n_train"]) == {len(totals)}
            assert (
                forecasts["period"].tolist()
                == pd.date_range(totals.index[-1], periods=25, freq="h")[1:].tolist()
            )
            expected = check_first_order_fit(
                totals.to_numpy(), *forecasts[["ar", "ma"]].iloc[0], 24
            )[2]
            assert_allclose(forecasts["forecast"], expected, atol=1e-7)
    assert not result


def test_fit_treats_gaps_as_missing_observations(spark, data_dir):
    series = demand_series(data_dir, hourly=True)
    for row in queries.arima_fit_with_gaps(spark, data_dir).collect():
        resampled = series.pop(row.respondent).set_index("period")["value"].asfreq("h")
        assert (row.n_values, row.n_missing) == (
            resampled.count(),
            resampled.isna().sum(),
        )
        assert row.status == expected_status(resampled.dropna())
        if row.status == "ok":
            assert_allclose(
                (row.log_likelihood, row.sigma2),
                check_first_order_fit(resampled.to_numpy(), row.ar, row.ma)[:2],
            )
    assert not series


def test_order_search_finds_local_optima_no_worse_than_nested_models(spark, data_dir):
    def is_stationary_and_invertible(ar, ma):
        return all((np.abs(np.roots([1, *coeffs])) < 1).all() for coeffs in (-ar, ma))

    result = collect_by_respondent(
        queries.arima_order_search(spark, data_dir), "p", "q"
    )
    for respondent, rows in demand_series(data_dir).items():
        train, _ = split(rows)
        if expected_status(train, minimum=30) != "ok":
            continue
        fits = result.pop(respondent)
        assert list(zip(fits["p"], fits["q"])) == [
            (p, q) for p in range(3) for q in range(3)
        ]
        assert fits["is_best"].tolist() == [i == fits["aic"].argmin() for i in range(9)]
        assert_allclose(
            fits["aic"], 2 * (fits["p"] + fits["q"] + 1) - 2 * fits["log_likelihood"]
        )
        for fit in fits.itertuples():
            params = np.concatenate((fit.ar, fit.ma))
            perturbations = 0.01 * np.eye(fit.p + fit.q)
            assert is_stationary_and_invertible(fit.ar, fit.ma)
            candidates = (params, *(params + perturbations), *(params - perturbations))
            feasible = np.array(
                [
                    x
                    for x in candidates
                    if is_stationary_and_invertible(*np.split(x, [fit.p]))
                ]
            )
            log_likelihoods, variances, _ = kalman_filter(
                train, feasible[:, : fit.p], feasible[:, fit.p :]
            )
            assert_allclose(
                (fit.log_likelihood, fit.sigma2),
                (log_likelihoods[0], variances[0]),
                1e-6,
            )
            nested = fits[(fits["p"] <= fit.p) & (fits["q"] <= fit.q)]
            assert (
                max(log_likelihoods.max(), nested["log_likelihood"].max())
                <= fit.log_likelihood + 0.05
            )
    assert not result


def test_orders_are_ranked_by_holdout_rmse(spark, data_dir):
    result = collect_by_respondent(
        queries.arima_order_scores(spark, data_dir), "p", "d", "q"
    )
    fitted_orders = next(iter(result.values()))[["p", "d", "q"]].to_numpy()[2:].tolist()
    fits = [
        collect_by_respondent(
            fit_arima(*load_latest_demand(spark, data_dir), order), "respondent"
        )
        for order in fitted_orders
    ]
    for respondent, rows in demand_series(data_dir).items():
        (train, test), scores = split(rows), result.pop(respondent)
        assert scores["status"].tolist() == [expected_status(train)] * 4
        if expected_status(train) == "ok":
            assert_allclose(
                scores["rmse"].iloc[:2],
                (rmse(test, train.mean()), rmse(test, train[-1])),
            )
            for models, error in zip(fits, scores["rmse"].iloc[2:], strict=True):
                assert_allclose(
                    error,
                    rmse(
                        test,
                        reference_forecast(
                            models[respondent].iloc[0], train, len(test)
                        ),
                    ),
                    1e-6,
                )
            assert scores.loc[scores["is_best"], "rmse"].tolist() == [
                scores["rmse"].min(skipna=False)
            ]
        else:
            assert scores["rmse"].isna().all() and not scores["is_best"].any()
    assert not result


def test_backtest_scores_every_fold(spark, data_dir):
    result = {
        (row.respondent, row.fold): row
        for row in queries.arima_rolling_backtest(spark, data_dir).collect()
    }
    for respondent, rows in demand_series(data_dir).items():
        for fold in range(1, 6):
            n_train = (4 + fold) * len(rows) // 10
            train, test, _ = np.split(rows["value"].to_numpy(), [n_train, n_train + 24])
            if expected_status(train) == "ok":
                row = result.pop((respondent, fold))
                forecast = check_first_order_fit(train, row.ar, row.ma, len(test))[2]
                assert (row.n_train, row.n_test) == (len(train), len(test))
                assert_allclose(
                    (row.rmse, row.naive_rmse),
                    (rmse(test, forecast), rmse(test, train[-1])),
                )
    assert not result


def test_one_step_filter_matches_reference(spark, data_dir):
    expected = []
    for rows in fuel_series(data_dir).values():
        previous, diff, residual = None, 0.0, 0.0
        for row in rows.to_dict("records"):
            if previous is not None:
                row["prediction"] = previous + 0.6 * diff + 0.3 * residual
                row["residual"] = residual = row["value"] - row["prediction"]
                diff = row["value"] - previous
            previous = row["value"]
            expected.append(row)
    assert_same_rows(queries.arima_one_step_filter(spark, data_dir), expected)


def test_linear_model_per_fuel_matches_ridge_reference(spark, data_dir, tmp_path):
    train_pooled_models(
        *load_latest_fuel(spark, data_dir), ["type_name"], str(tmp_path)
    )
    stored_models = {
        model.type_name: model
        for model in spark.read.parquet(f"{tmp_path}/models").collect()
    }
    rows = latest_values(data_dir, "fuel_readings")
    series = rows.groupby(FUEL_KEYS)["value"]
    angle = 2 * np.pi * rows["period"].dt.hour / 24
    features = np.column_stack(
        (*(series.shift(lag) for lag in (1, 2, 3, 24)), np.sin(angle), np.cos(angle))
    )
    is_train = series.cumcount() < series.transform("size") * 4 // 5
    rows["prediction"] = np.nan
    for fuel_type in rows["type_name"].unique():
        valid_mask = (rows["type_name"] == fuel_type) & np.isfinite(features).all(
            axis=1
        )
        train_mask = valid_mask & is_train
        test_mask = valid_mask & ~is_train
        if train_mask.sum() >= 50:
            weights = fit_ridge(features[train_mask], rows["value"][train_mask])
            assert_allclose(
                sorted(stored_models[fuel_type].coefficients.values()),
                sorted(weights),
                atol=1e-6,
            )
            assert_allclose(
                stored_models[fuel_type].coefficients["intercept"],
                weights[0],
                atol=1e-6,
            )
            rows.loc[test_mask, "prediction"] = (
                weights[0] + features[test_mask] @ weights[1:]
            )
    expected = rows.dropna().rename(columns={"value": "actual"})
    assert_same_rows(queries.linear_fuel_model(spark, data_dir), expected, atol=1e-6)


def test_recursive_forecast_matches_reference(spark, data_dir):
    expected = []
    for respondent, rows in demand_series(data_dir).items():
        values = rows["value"].tolist()
        if len(values) >= 72:
            weights = fit_ridge(
                np.column_stack((values[23:-1], values[22:-2], values[:-24])),
                values[24:],
            )
            for step in range(1, 49):
                values.append(weights @ (1, values[-1], values[-2], values[-24]))
                period = rows["period"].iloc[-1] + pd.Timedelta(hours=step)
                expected.append(
                    {
                        "respondent": respondent,
                        "step": step,
                        "period": period,
                        "forecast": values[-1],
                    }
                )
    assert_same_rows(queries.recursive_demand_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "horizon"),
    [(queries.global_demand_model, 1), (queries.sequence_model_forecast, 24)],
)
def test_global_model_beats_naive_baseline(spark, data_dir, query, horizon):
    result = collect_by_respondent(query(spark, data_dir), "period")
    errors = np.zeros(2)
    for respondent, rows in demand_series(data_dir).items():
        train, test = split(rows)
        if len(train) >= 48:
            predictions = result.pop(respondent)
            test_idx = np.arange(len(test))
            assert (
                predictions["period"].tolist() == rows["period"].tolist()[len(train) :]
            )
            assert predictions["actual"].tolist() == test.tolist()
            assert horizon == 1 or (predictions["step"] == test_idx % horizon + 1).all()
            baseline = rows["value"].to_numpy()[
                len(train) - 1 + test_idx // horizon * horizon
            ]
            errors += np.abs(test - [predictions["prediction"], baseline]).sum(
                axis=1
            ) / (np.abs(train).mean() or 1)
    assert not result
    assert errors[0] < errors[1]


def test_daily_shapes_are_assigned_to_nearest_centroid(spark, data_dir):
    result = queries.daily_shape_clusters(spark, data_dir)
    readings = latest_values(data_dir, "demand_readings", hourly=True)
    expected = [
        {
            "respondent": respondent,
            "day": day,
            "shape": (values / values.mean()).tolist(),
        }
        for (respondent, day), values in readings.groupby(
            ["respondent", readings["period"].dt.date]
        )["value"]
        if len(values) == 24 and values.mean() > 0
    ]
    assert_same_rows(result.select("respondent", "day", "shape"), expected)

    assignments = result.toArrow().to_pandas()
    shapes = np.stack(assignments["shape"])
    clusters = assignments["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.column_stack(
        [
            np.linalg.norm(shapes - shapes[clusters == k].mean(0), axis=1)
            for k in range(4)
        ]
    )
    assert_allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), clusters],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
