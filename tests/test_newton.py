"""Tests for Newton step selection on small synthetic problems, evaluated in memory so many cases run quickly."""

import numpy as np
import pytest

from quadrel.operators.collinearity import independent_columns
from quadrel.operators.newton import (
    DevianceEvaluation,
    minimise_deviance,
    compute_standard_errors,
)
from tests.support import slow


def fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, list[DevianceEvaluation]]:
    """Fit a logistic regression and return its coefficients and the deviance evaluation from each pass."""
    evaluations, signs = [], 2 * y - 1

    def evaluate_deviance(coefficients):
        losses = np.logaddexp(0, -signs * (x @ coefficients))
        error_probs = -np.expm1(-losses)
        evaluations.append(
            DevianceEvaluation(
                2 * losses.sum(),
                (signs * error_probs) @ x,
                (x.T * error_probs * np.exp(-losses)) @ x,
            )
        )
        return evaluations[-1]

    return (
        minimise_deviance(
            evaluate_deviance, np.zeros(x.shape[1]), np.abs(x).max(axis=0)
        )[0],
        evaluations,
    )


def test_well_posed_fit_converges_in_few_passes():
    rng = np.random.default_rng(0)
    x = rng.normal(0, [1, 1e4, 1e-4], (500, 3))
    y = (rng.logistic(x[:, 0]) > 0).astype(float)
    coefficients, evaluations = fit(np.column_stack([np.ones(len(y)), x]), y)
    expected, std_errors, _ = slow.fit_logit(x, y)
    assert len(evaluations) <= 6
    assert coefficients == pytest.approx(expected) and compute_standard_errors(
        evaluations[-1].information
    ) == pytest.approx(std_errors)


@pytest.mark.parametrize("seed", range(12))
def test_fit_terminates_when_rare_levels_and_outliers_exhaust_float_precision(seed):
    rng, n_rows = np.random.default_rng(seed), 120
    counts = rng.poisson(5, (n_rows, 5)) + 2.0**31 * rng.choice(
        [-1, 0, 1], (n_rows, 5), p=[0.01, 0.98, 0.01]
    )
    scaled = (counts - counts.min(axis=0)) / np.ptp(counts, axis=0)
    x = np.column_stack([np.ones(n_rows), scaled, rng.random((n_rows, 100)) < 0.01])
    _, evaluations = fit(
        x[:, independent_columns(x.T @ x, range(x.shape[1]))],
        rng.integers(0, 2, n_rows),
    )
    assert evaluations[-1].deviance == pytest.approx(
        min(evaluation.deviance for evaluation in evaluations)
    )
    assert compute_standard_errors(evaluations[-1].information).max() > 1e3
