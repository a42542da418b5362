"""Newton solver for maximum likelihood estimation, where each evaluation is a full pass over the data.

Passes dominate the cost, and Newton's method needs only about five for a well-behaved fit. Under complete
or quasi-complete separation there is no finite optimum, which the solver must detect early.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 500

# The fit has converged when no coefficient update changes the log odds by more than this.
_LOG_ODDS_TOLERANCE = 1e-8
# Without a finite optimum the steps never shrink, so stop when the expected deviance reduction is below this.
_DEVIANCE_TOLERANCE = 1e-9
# Also stop when rounding error degrades the steps so much that a backtracked step gains less than this.
_DEVIANCE_STALL_TOLERANCE = 1e-6
# Relative errors of the summed deviance and of the information matrix eigenvalues, respectively.
_DEVIANCE_EPSILON = 1e-12
_EIGENVALUE_EPSILON = 1e-14


class DevianceEvaluation(NamedTuple):
    """The deviance, score (log-likelihood gradient) and information matrix (negative Hessian) at given coefficients."""

    deviance: float
    score: np.ndarray
    information: np.ndarray


def minimise_deviance(
    evaluate: Callable[[np.ndarray], DevianceEvaluation],
    initial_guess: np.ndarray,
    feature_scales: np.ndarray,
) -> tuple[np.ndarray, DevianceEvaluation]:
    """Minimise the deviance and return the fitted coefficients and the last evaluation.

    ``feature_scales`` converts each coefficient's step to the log-odds scale.
    """
    coefficients = initial_guess
    current_eval = evaluate(initial_guess)
    previous_gain, step_divisor = math.inf, 1
    for _ in range(MAX_PASSES):
        step = solve_newton_step(current_eval.information, current_eval.score)
        gain = step @ current_eval.score
        if np.abs(step * feature_scales).max() < _LOG_ODDS_TOLERANCE:
            return coefficients + step, current_eval
        if max(gain, previous_gain) < _DEVIANCE_TOLERANCE:
            return coefficients, current_eval

        trial = (
            coefficients
            + step * _compute_step_multiplier(gain, previous_gain) / step_divisor
        )
        trial_eval = evaluate(trial)
        if trial_eval.deviance > current_eval.deviance * (1 + _DEVIANCE_EPSILON):
            step_divisor *= 4
        elif (
            step_divisor > 1
            and current_eval.deviance - trial_eval.deviance < _DEVIANCE_STALL_TOLERANCE
        ):
            return trial, trial_eval
        else:
            coefficients = trial
            current_eval = trial_eval
            previous_gain = gain
            step_divisor = 1
    raise ArithmeticError(f"the fit did not converge in {MAX_PASSES} passes")


def solve_newton_step(information: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, ignoring directions whose eigenvalues are numerically zero."""
    eigenvalues, eigenvectors = _eigendecompose(information)
    is_nonzero = eigenvalues > 10 * _EIGENVALUE_EPSILON
    return eigenvectors[:, is_nonzero] @ (
        score @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )


def compute_standard_errors(information: np.ndarray) -> np.ndarray:
    """Compute the coefficients' standard errors, which are very large along numerically singular directions."""
    eigenvalues, eigenvectors = _eigendecompose(information)
    return np.sqrt(eigenvectors**2 @ (1 / np.maximum(eigenvalues, _EIGENVALUE_EPSILON)))


def _eigendecompose(information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Scale to a unit diagonal first, so feature units do not affect which eigenvalues are treated as zero.
    norms = np.sqrt(np.maximum(np.diag(information), 1e-100))
    eigenvalues, eigenvectors = np.linalg.eigh(information / np.outer(norms, norms))
    return eigenvalues, eigenvectors / norms[:, None]


def _compute_step_multiplier(gain: float, previous_gain: float) -> float:
    """Return the number of Newton steps to take at once.

    When only diverging coefficients are still changing, each step is identical and divides the gain
    (the expected deviance reduction) by e.
    """
    is_diverging = (
        _DEVIANCE_TOLERANCE < gain < 0.1
        and previous_gain / 4 < gain < previous_gain / 2
    )
    return 1 + math.log(gain / _DEVIANCE_TOLERANCE) if is_diverging else 1.0
