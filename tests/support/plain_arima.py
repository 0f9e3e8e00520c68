"""A sequential reference Kalman filter for ARIMA(p, 1, q), used to validate the vectorized implementations."""

from itertools import product

import numpy as np

GRID = np.array(list(product(np.linspace(-0.9, 0.9, 19), repeat=2)))


def kalman_filter(
    levels: np.ndarray, ar: np.ndarray, ma: np.ndarray, steps: int = 0
) -> tuple[np.ndarray, ...]:
    """Return the concentrated log-likelihood, variance MLE and forecasts for each row of coefficients.

    NaN marks a missing observation. The state vector is the ARMA state followed by the level.
    """
    n_models = len(ar)
    arma_dim = max(ar.shape[1], ma.shape[1] + 1)
    transition = np.zeros((n_models, arma_dim + 1, arma_dim + 1))
    selection = np.zeros((n_models, arma_dim + 1, 1))
    transition[:, :arma_dim, :arma_dim] = np.eye(arma_dim, k=1)
    transition[:, : ar.shape[1], 0] = ar
    transition[:, arma_dim] = transition[:, 0] + np.eye(arma_dim + 1)[arma_dim]
    selection[:, [0, arma_dim], 0], selection[:, 1 : ma.shape[1] + 1, 0] = 1, ma
    noise_cov = selection @ selection.mT

    state = np.zeros((n_models, arma_dim + 1, 1))
    state_cov = np.zeros_like(noise_cov)
    state[:, arma_dim] = levels[0]
    for model, (arma_transition, arma_noise_cov) in enumerate(
        zip(transition[:, :arma_dim, :arma_dim], noise_cov[:, :arma_dim, :arma_dim])
    ):
        stationary_cov = np.linalg.solve(
            np.eye(arma_dim * arma_dim) - np.kron(arma_transition, arma_transition),
            arma_noise_cov.ravel(),
        )
        state_cov[model, :arma_dim, :arma_dim] = stationary_cov.reshape(
            arma_dim, arma_dim
        )

    sum_squares = 0
    sum_log_variances = 0
    predictions = []
    for level in (*levels[1:], *[np.nan] * steps):
        state = transition @ state
        state_cov = transition @ state_cov @ transition.mT + noise_cov
        predictions.append(state[:, arma_dim, 0])
        if not np.isnan(level):
            innovation = level - state[:, arma_dim:]
            variance = state_cov[:, arma_dim:, arma_dim:]
            cross_cov = state_cov[:, :, arma_dim:]
            sum_squares = sum_squares + innovation**2 / variance
            sum_log_variances = sum_log_variances + np.log(variance)
            state = state + cross_cov * innovation / variance
            state_cov = state_cov - cross_cov @ cross_cov.mT / variance
            state_cov = (state_cov + state_cov.mT) / 2
    n = np.isfinite(levels).sum() - 1
    log_likelihood = -0.5 * (
        n * (np.log(2 * np.pi * sum_squares / n) + 1) + sum_log_variances
    )
    return (
        log_likelihood.ravel(),
        sum_squares.ravel() / n,
        np.array(predictions[len(levels) - 1 :]).T,
    )


def check_first_order_fit(
    levels: np.ndarray, ar: float, ma: float, steps: int = 1
) -> tuple[float, float, np.ndarray]:
    """Return an ARIMA(1,1,1) fit's log-likelihood, variance and forecasts, asserting no grid point has a higher likelihood."""
    assert abs(ar) < 1 and abs(ma) < 1
    candidates = np.vstack(([ar, ma], GRID))
    log_likelihoods, variances, forecasts = kalman_filter(
        levels, candidates[:, :1], candidates[:, 1:], steps
    )
    assert log_likelihoods[0] >= log_likelihoods.max() - 1e-6
    return log_likelihoods[0], variances[0], forecasts[0]
