"""Exact Gaussian likelihoods of ARMA models, vectorized over candidate coefficients.

The model is ``x[t] = sum(ar[i] * x[t-1-i]) + e[t] + sum(ma[j] * e[t-1-j])``. Each row of the ``ar``
and ``ma`` matrices is one candidate. There are no loops over time steps, so long series only
require array operations.
"""

from typing import NamedTuple

import numpy as np

_NEGLIGIBLE = 1e-18
_TINY = np.finfo(np.float64).tiny


class Likelihood(NamedTuple):
    """The maximum-likelihood noise variance and the corresponding log-likelihood for each candidate."""

    log_likelihood: np.ndarray
    sigma2: np.ndarray


def recursive_filter(x: np.ndarray, feedback: np.ndarray) -> np.ndarray:
    """Solve ``y[t] + sum(feedback[j] * y[t-1-j]) = x[t]`` along the last axis, with zero initial conditions.

    Uses recursive doubling: multiplying both sides by the lag polynomial at -B gives a recursion in
    B squared. Each pass doubles the stride until it reaches the series length or the feedback
    coefficients become negligible.
    """
    degree, length = feedback.shape[-1], x.shape[-1]
    y = x + np.zeros((*feedback.shape[:-1], 1))
    coeffs, stride = [1.0, *(feedback[..., lag, None] for lag in range(degree))], 1
    while stride < length and any(
        np.abs(coeff).max() > _NEGLIGIBLE for coeff in coeffs[1:]
    ):
        alternating = [-coeff if lag % 2 else coeff for lag, coeff in enumerate(coeffs)]
        for lag, term in [
            (lag, alternating[lag] * y[..., : -lag * stride])
            for lag in range(1, degree + 1)
        ]:
            y[..., lag * stride :] += term
        coeffs = [
            sum(
                alternating[lag] * coeffs[power - lag]
                for lag in range(max(power - degree, 0), min(power, degree) + 1)
            )
            for power in range(0, 2 * degree + 1, 2)
        ]
        stride *= 2
    return y


def likelihood(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> Likelihood:
    """Compute the likelihood of a zero-mean series with no missing values.

    Residuals computed from a zero initial state differ from the true shocks by a linear function of
    the unknown initial state, which is integrated out in closed form (Ljung and Box, 1979).
    """
    # Only the MA coefficients require a pass over the series, and adjacent candidates often share them.
    is_new_ma = np.concatenate(([True], (ma[1:] != ma[:-1]).any(axis=1)))
    basis = _residual_basis(x, ar.shape[1], ma[is_new_ma])
    gram = (basis @ basis.mT)[is_new_ma.cumsum() - 1]
    weights, initial_sum_sq, log_determinant = _marginalize_initial_state(gram, ar, ma)
    # Inner products suffer catastrophic cancellation in a near-perfect fit, so for a single (final)
    # model, sum the squared shocks directly.
    shock_sum_sq = (
        np.sum((weights.mT @ basis) ** 2)
        if len(ar) == 1
        else (weights.mT @ gram @ weights).ravel()
    )
    return _concentrated_likelihood(
        shock_sum_sq + initial_sum_sq, log_determinant, len(x)
    )


def expected_shocks(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Return the expected shocks ``e`` given all of ``x``, for one model with coefficient vectors ``ar`` and ``ma``."""
    basis = _residual_basis(x, len(ar), ma[None])
    weights, _, _ = _marginalize_initial_state(basis @ basis.mT, ar[None], ma[None])
    return (weights.mT @ basis).ravel()


def spanned_likelihood(
    sums: np.ndarray, spans: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> Likelihood:
    """Compute the ARMA(1,1) likelihood given only the ``sums`` over consecutive intervals of lengths ``spans``.

    Subtracting from each sum the part predicted by the previous sum gives a tridiagonal covariance matrix.
    """
    decay = ar ** np.arange(spans.max())
    cum_decay = np.cumsum(decay, axis=1)
    # Impulse response of a span's sum and of the next value, indexed by the shock's distance from the span's end.
    sum_irf = 1 + (ar + ma) * (cum_decay - decay)
    next_irf = (ar + ma) * decay
    sum_variance, next_variance, covariance = (
        np.cumsum(product, axis=1)
        for product in (sum_irf * sum_irf, next_irf * next_irf, sum_irf * next_irf)
    )
    gain = ar * decay / cum_decay
    residual_variance = (
        next_variance - 2 * gain * covariance + gain * gain * sum_variance
    )
    residual_covariance = covariance - gain * sum_variance

    span_idx = spans - 1
    prev_span_idx = spans[:-1] - 1
    weight = cum_decay[:, span_idx]
    state_variance = np.hstack(
        ((ar + ma) ** 2 / (1 - ar * ar), residual_variance[:, prev_span_idx])
    )
    variances = sum_variance[:, span_idx] + weight * weight * state_variance
    residuals = np.tile(sums, (len(ar), 1))
    residuals[:, 1:] -= weight[:, 1:] * gain[:, prev_span_idx] * sums[:-1]
    off_diag = np.zeros_like(residuals)
    off_diag[:, :-1] = weight[:, 1:] * residual_covariance[:, prev_span_idx]
    return _concentrated_likelihood(
        *_tridiagonal_quadratic_form(variances, off_diag, residuals), len(sums)
    )


def _concentrated_likelihood(
    sum_sq: np.ndarray, log_determinant: np.ndarray, length: int
) -> Likelihood:
    sigma2 = np.maximum(sum_sq / length, _TINY)
    log_likelihood = -0.5 * (
        length * (np.log(2 * np.pi * sigma2) + 1) + log_determinant
    )
    return Likelihood(
        np.where((sum_sq > 0) & np.isfinite(log_likelihood), log_likelihood, -np.inf),
        sigma2,
    )


def _residual_basis(x: np.ndarray, p: int, ma: np.ndarray) -> np.ndarray:
    """Stack, per MA candidate, the filtered series at lags 0..p and the filtered unit impulse at each initial lag."""
    length, state_dim = len(x), max(p, ma.shape[1])
    filtered = recursive_filter(np.stack((x, np.arange(length) == 0)), ma[:, None, :])
    basis = np.zeros((len(ma), p + 1 + state_dim, length))
    shifts = [(0, lag) for lag in range(p + 1)] + [(1, lag) for lag in range(state_dim)]
    for row, (source, lag) in enumerate(shifts):
        basis[:, row, lag:] = filtered[:, source, : length - lag]
    return basis


def _marginalize_initial_state(
    gram: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integrate out the unknown initial state.

    Returns the basis weights of the expected shocks, the expected initial state's contribution to
    the sum of squares, and the log-determinant.
    """
    n_lags = ar.shape[1] + 1
    lag_weights = np.hstack((np.ones((len(ar), 1)), -ar))[:, :, None]
    prior_cov = _initial_state_covariance(ar, ma)
    system = np.eye(prior_cov.shape[1]) + gram[:, n_lags:, n_lags:] @ prior_cov
    solution = np.linalg.solve(system, gram[:, n_lags:, :n_lags] @ lag_weights)
    state = prior_cov @ solution
    return (
        np.hstack((lag_weights, -state)),
        (solution.mT @ state).ravel(),
        np.linalg.slogdet(system).logabsdet,
    )


def _initial_state_covariance(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Compute the stationary covariance of the presample contribution to the first max(p, q) values."""
    n_models = len(ar)
    dim = max(ar.shape[1], ma.shape[1])
    transition = np.tile(np.eye(dim, k=1), (n_models, 1, 1))
    transition[:, : ar.shape[1], :1] = ar[:, :, None]
    loading = transition[:, :, :1].copy()
    loading[:, : ma.shape[1]] += ma[:, :, None]
    kronecker = np.einsum("cij,ckl->cikjl", transition, transition).reshape(
        n_models, dim * dim, dim * dim
    )
    noise_cov = (loading @ loading.mT).reshape(n_models, dim * dim, 1)
    return np.linalg.solve(np.eye(dim * dim) - kronecker, noise_cov).reshape(
        n_models, dim, dim
    )


def _tridiagonal_quadratic_form(
    diag: np.ndarray, off_diag: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``z' C^-1 z`` and ``log det C`` per row for a tridiagonal ``C``, using cyclic reduction."""
    sum_sq = np.zeros(len(z))
    log_determinant = np.zeros(len(z))
    ones = np.ones((len(z), 1))
    zeros = np.zeros((len(z), 1))
    while z.shape[1]:
        if z.shape[1] % 2 == 0:
            diag = np.hstack((diag, ones))
            off_diag = np.hstack((off_diag, zeros))
            z = np.hstack((z, zeros))
        pivots = diag[:, ::2]
        scaled_z = z[:, ::2] / diag[:, ::2]
        sum_sq += (z[:, ::2] * scaled_z).sum(axis=1)
        log_determinant += np.log(pivots).sum(axis=1)
        left = off_diag[:, :-1:2]
        right = off_diag[:, 1::2]
        z = z[:, 1::2] - left * scaled_z[:, :-1] - right * scaled_z[:, 1:]
        diag = (
            diag[:, 1::2] - left * left / pivots[:, :-1] - right * right / pivots[:, 1:]
        )
        off_diag = -right * off_diag[:, 2::2] / pivots[:, 1:]
    return sum_sq, log_determinant
