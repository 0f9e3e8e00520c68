"""Maximum-likelihood estimation of ARMA coefficients: a grid search followed by Newton's method.

The model is parameterized by angles whose sines are partial autocorrelations, so every point is a
stationary and invertible model (Monahan, 1984). The search is deterministic and stops only when no
step improves the likelihood, which must happen because the likelihood is bounded on that closed region.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

from gridloom.forecasting.arma import Likelihood

# Maximum absolute partial autocorrelation, which keeps models strictly stationary.
_STATIONARITY_BOUND = 0.9999
# The starting grid has about this many points, at most 19 (-0.9, -0.8, ..., 0.9) per coefficient.
_GRID_POINTS = 361
_FINITE_DIFFERENCE_STEP = 1e-4
_STEP_SIZES = np.array([2.0, 1.0, 0.5, 0.2, 0.05, 0.01])
_CONVERGENCE_TOLERANCE = 1e-4
_PERTURBATIONS = (-0.01, 0.01)
_MIN_RESTART_GAIN = 0.01
# Candidates are evaluated in batches of at most this many series entries to bound memory usage.
_ENTRIES_PER_CALL = 1_000_000


class Estimate(NamedTuple):
    """A fitted ARMA model. ``angles`` holds its AR and MA parameters in the search space."""

    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    log_likelihood: float
    angles: tuple[np.ndarray, np.ndarray]


def maximize_likelihood(
    likelihood_fn: Callable[[np.ndarray, np.ndarray], Likelihood],
    p: int,
    q: int,
    series_length: int,
    nested_models: Sequence[Estimate] = (),
) -> Estimate:
    """Fit an ARMA(p, q) model whose likelihood is at least that of each of the ``nested_models``."""
    batch_size = max(_ENTRIES_PER_CALL // series_length, 1)

    def objective(points: np.ndarray) -> np.ndarray:
        ar = _angles_to_coefficients(points[:, :p])
        ma = -_angles_to_coefficients(points[:, p:])
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        )
        return np.concatenate(
            [likelihood_fn(ar[batch], ma[batch]).log_likelihood for batch in batches]
        )

    warm_starts = [
        np.concatenate(
            [
                np.pad(angles, (0, order - len(angles)))
                for angles, order in zip(model.angles, (p, q))
            ]
        )
        for model in nested_models
    ]
    starts = np.vstack((_build_start_grid(p + q), *warm_starts))
    best = (
        _maximize_with_restarts(objective, starts[objective(starts).argmax()], p)
        if p + q
        else starts[0]
    )
    ar = _angles_to_coefficients(best[None, :p])
    ma = -_angles_to_coefficients(best[None, p:])
    fit = likelihood_fn(ar, ma)
    return Estimate(
        ar[0],
        ma[0],
        float(fit.sigma2[0]),
        float(fit.log_likelihood[0]),
        (best[:p], best[p:]),
    )


def _maximize_with_restarts(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray, p: int
) -> np.ndarray:
    """Find a local maximum, restarting while perturbing a single coefficient improves the objective.

    The likelihood is flat where an MA root touches the unit circle, so the optimizer can stall there.
    """
    basis = np.eye(len(point))
    while True:
        point = _find_local_maximum(objective, point)
        coefficients = np.hstack(
            (
                _angles_to_coefficients(point[None, :p]),
                _angles_to_coefficients(point[None, p:]),
            )
        )
        perturbed = coefficients + np.vstack(
            [delta * basis for delta in _PERTURBATIONS]
        )
        candidates = np.vstack(
            (
                point,
                np.hstack(
                    (
                        _coefficients_to_angles(perturbed[:, :p]),
                        _coefficients_to_angles(perturbed[:, p:]),
                    )
                ),
            )
        )
        scores = objective(candidates)
        if not scores.max() > scores[0] + _MIN_RESTART_GAIN:
            break
        point = candidates[scores.argmax()]
    return point


def _find_local_maximum(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    n_params = len(point)
    basis = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    directions = np.vstack((basis, *(basis[i] + basis[j] for i, j in pairs)))
    stencil = _FINITE_DIFFERENCE_STEP * np.vstack(
        (np.zeros(n_params), directions, -directions)
    )
    while True:
        stencil_scores = objective(point + stencil)
        if not np.isfinite(stencil_scores).all():
            break
        current_score, (forward, backward) = stencil_scores[0], stencil_scores[
            1:
        ].reshape(2, -1)
        gradient = (forward - backward)[:n_params] / (2 * _FINITE_DIFFERENCE_STEP)
        second_derivs = (
            forward + backward - 2 * current_score
        ) / _FINITE_DIFFERENCE_STEP**2
        hessian = np.diag(second_derivs[:n_params])
        for (i, j), pair_deriv in zip(pairs, second_derivs[n_params:]):
            hessian[i, j] = hessian[j, i] = (
                pair_deriv - second_derivs[i] - second_derivs[j]
            ) / 2

        # Use absolute eigenvalues so the step is an ascent direction even near a saddle point.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ np.clip(
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-6), -0.5, 0.5
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        candidates = point + _STEP_SIZES[:, None] * step
        scores = objective(candidates)
        if scores.max() > current_score:
            point = candidates[scores.argmax()]
        if not scores.max() > current_score + _CONVERGENCE_TOLERANCE:
            break
    return point


def _angles_to_coefficients(angles: np.ndarray) -> np.ndarray:
    """Convert angles to autoregressive coefficients using the Durbin-Levinson recursion."""
    coefficients = _STATIONARITY_BOUND * np.sin(angles)
    for lag in range(1, angles.shape[1]):
        coefficients[:, :lag] -= (
            coefficients[:, lag, None] * coefficients[:, lag - 1 :: -1]
        )
    return coefficients


def _coefficients_to_angles(coefficients: np.ndarray) -> np.ndarray:
    """Invert ``_angles_to_coefficients``, clipping non-stationary models to the stationarity boundary."""
    pacf = coefficients.copy()
    for lag in reversed(range(1, pacf.shape[1])):
        reflection = np.clip(
            pacf[:, lag, None], -_STATIONARITY_BOUND, _STATIONARITY_BOUND
        )
        pacf[:, :lag] = (pacf[:, :lag] + reflection * pacf[:, lag - 1 :: -1]) / (
            1 - reflection * reflection
        )
    return np.arcsin(np.clip(pacf / _STATIONARITY_BOUND, -1, 1))


def _build_start_grid(n_params: int) -> np.ndarray:
    """Build the starting grid, varying the last coefficient slowest so adjacent points share their MA part."""
    points_per_axis = min(round(_GRID_POINTS ** (1 / max(n_params, 1))), 19)
    axis = np.arcsin(
        np.linspace(-0.9, 0.9, max(points_per_axis, 3)) / _STATIONARITY_BOUND
    )
    if points_per_axis > 2:
        return np.array(list(product(axis, repeat=n_params)))[:, ::-1]
    # A full grid would be too large with this many coefficients, so vary two at a time.
    planes = combinations(np.eye(n_params), 2)
    return np.unique(
        [a * x + b * y for x, y in planes for a, b in product(axis, axis)], axis=0
    )[:, ::-1]
