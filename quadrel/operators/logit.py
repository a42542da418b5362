"""Logistic regression with standard errors, fitted by Newton's method over distributed sums.

Each pass over the data aggregates the deviance, score and information matrix. MLlib's binomial GLM
iterates the same way, but reports no standard errors when the information matrix is singular, cannot
identify diverging coefficients, and cannot warm start after features are dropped. Rare categories
with a single outcome (quasi-complete separation) make all three cases common.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from quadrel.frames import create_literal_df
from quadrel.functions.numbers import logistic
from quadrel.operators.collinearity import independent_columns
from quadrel.operators.encoding import (
    MAX_MATRIX_FEATURES,
    Feature,
    plain_features,
    weighted_sum,
)
from quadrel.operators.feature_matrix import FeatureMatrix
from quadrel.operators.newton import (
    DevianceEvaluation,
    minimise_deviance,
    solve_newton_step,
    compute_standard_errors,
)

INTERCEPT = Feature("intercept", "1D")

Z_95 = 1.959964
MIN_P_VALUE = 1e-9

# After fitting, a diverging coefficient's standard error on the log-odds scale is far above this threshold.
_UNBOUNDED_LOG_ODDS = 1e3
_MAX_INITIAL_STEP = 5.0


@dataclass(frozen=True)
class Estimate:
    """A fitted coefficient. ``is_finite`` is false if it has no finite maximum likelihood estimate."""

    feature: Feature
    coefficient: float
    std_error: float
    is_finite: bool

    @property
    def z_score(self) -> float:
        """The Wald statistic."""
        return self.coefficient / self.std_error

    @property
    def p_value(self) -> float:
        """The two-sided p-value of :attr:`z_score` under the standard normal distribution."""
        return math.erfc(abs(self.z_score) / math.sqrt(2))

    @property
    def odds(self) -> tuple[float, float, float]:
        """The odds ratio and the bounds of its 95% Wald confidence interval."""
        with np.errstate(over="ignore"):
            return tuple(
                np.exp(
                    self.coefficient + Z_95 * self.std_error * np.array([0, -1, 1])
                ).tolist()
            )


@dataclass(frozen=True)
class LogitModel:
    """A fitted model: estimates keyed by design matrix column (0 is the intercept) and their information matrix."""

    estimates: dict[int, Estimate]
    deviance: float
    information: np.ndarray

    @property
    def is_finite(self) -> bool:
        """Whether the likelihood has a finite optimum."""
        return all(estimate.is_finite for estimate in self.estimates.values())

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the features' input columns."""
        return logistic(
            weighted_sum(
                (estimate.feature, estimate.coefficient)
                for estimate in self.estimates.values()
            )
        )


class LogitDesign:
    """A design matrix that can be reused across fits. Column 0 is the intercept, followed by ``features``.

    ``weight`` names a frequency weight column. ``penalty`` is the L2 regularisation strength: the loss
    includes ``penalty`` times half the sum of squared coefficients, excluding the intercept.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[Feature],
        label: str,
        weight: str | None = None,
        penalty: float = 0.0,
        max_features: int = MAX_MATRIX_FEATURES,
    ):
        self.features = [INTERCEPT, *features]
        n_columns = len(self.features)
        label_and_weight = (
            plain_features([label, weight])
            if weight
            else [*plain_features([label]), INTERCEPT]
        )
        self._matrix = FeatureMatrix(
            df, [*self.features, *label_and_weight], max_features
        )
        self._label_and_weight = [n_columns, n_columns + 1]
        self._penalties = np.array([0.0] + [penalty] * len(features))

        sums = self._matrix.total(_moments, (n_columns + 4, n_columns))
        self.gram, (self._positive_sums, absolute_sums, log_sums, nonzero_counts) = (
            sums[:n_columns],
            sums[n_columns:],
        )
        self.n_rows = int(np.rint(self.gram[0, 0]))
        # Per-feature scales for converting a coefficient change to log odds: one close to the largest
        # magnitude, and the geometric mean of the non-zero magnitudes, which is robust to outliers.
        self._large_values = np.diag(self.gram) / np.maximum(
            absolute_sums, np.finfo(float).tiny
        )
        self._typical_values = np.exp(
            log_sums / np.maximum(nonzero_counts, np.finfo(float).tiny)
        )

    def independent_columns(self) -> list[int]:
        """Return the indices of the intercept and the features that are not constant or collinear with earlier ones."""
        return independent_columns(self.gram, range(len(self.features))) or [0]

    def fit(
        self, columns: Sequence[int] | None = None, start: LogitModel | None = None
    ) -> LogitModel:
        """Fit a model on ``columns``, which defaults to the linearly independent columns.

        ``start`` is a model fitted on a superset of ``columns``, used as a warm start to save passes.
        """
        columns = list(columns or self.independent_columns())
        if self._positive_sums[0] in (0, self.gram[0, 0]):
            return self._one_class_model(columns)
        guess = (
            self._guess_from_rate(columns)
            if start is None
            else _compute_warm_start(columns, start)
        )
        coefficients, last_eval = minimise_deviance(
            partial(self._measure, columns), guess, self._large_values[columns]
        )
        return self._model(columns, coefficients, last_eval)

    def _guess_from_rate(self, columns: list[int]) -> np.ndarray:
        """Compute initial coefficients with one Newton step from the base rate, using the Gram matrix to skip a pass."""
        base_rate = self._positive_sums[0] / self.gram[0, 0]
        hessian = base_rate * (1 - base_rate) * self.gram[
            np.ix_(columns, columns)
        ] + np.diag(self._penalties[columns])
        guess = solve_newton_step(
            hessian, self._positive_sums[columns] - base_rate * self.gram[0, columns]
        )
        # Cap the step: for a rare outcome it can overshoot so far that the working weights vanish.
        guess /= max(
            1.0, np.abs(guess * self._large_values[columns]).max() / _MAX_INITIAL_STEP
        )
        guess[0] += math.log(base_rate / (1 - base_rate))
        return guess

    def _measure(
        self, columns: list[int], coefficients: np.ndarray
    ) -> DevianceEvaluation:
        """Compute the penalised deviance, score and information matrix in one pass over the data."""
        shape = (len(columns) + 2, len(columns))
        sums = self._matrix.total(
            partial(_compute_derivatives, coefficients),
            shape,
            columns + self._label_and_weight,
        )
        penalties = self._penalties[columns]
        l2_grad = penalties * coefficients
        return DevianceEvaluation(
            sums[0, 0] + l2_grad @ coefficients,
            sums[1] - l2_grad,
            sums[2:] + np.diag(penalties),
        )

    def _model(
        self,
        columns: list[int],
        coefficients: np.ndarray,
        last_eval: DevianceEvaluation,
    ) -> LogitModel:
        std_errors = compute_standard_errors(last_eval.information)
        is_finite = std_errors * self._typical_values[columns] < _UNBOUNDED_LOG_ODDS
        column_stats = zip(
            columns, coefficients.tolist(), std_errors.tolist(), is_finite.tolist()
        )
        estimates = {
            column: Estimate(self.features[column], *stats)
            for column, *stats in column_stats
        }
        return LogitModel(estimates, float(last_eval.deviance), last_eval.information)

    def _one_class_model(self, columns: list[int]) -> LogitModel:
        intercept = (
            math.copysign(math.inf, self._positive_sums[0] - 0.5)
            if self.n_rows
            else 0.0
        )
        estimates = {
            column: Estimate(
                self.features[column], 0.0 if column else intercept, math.inf, False
            )
            for column in columns
        }
        return LogitModel(estimates, 0.0, np.zeros((len(columns), len(columns))))


def backward_eliminate(
    design: LogitDesign, alpha: float = 0.05
) -> tuple[LogitModel, dict[int, int]]:
    """Repeatedly drop all insignificant or diverging features and refit, until there are none to drop.

    Returns the final model and a mapping from each dropped column to the iteration that dropped it.
    Constant and collinear columns are dropped before the first fit and map to 0.
    """
    model = design.fit()
    drop_iterations = {
        column: 0
        for column in range(len(design.features))
        if column not in model.estimates
    }
    iteration = 1
    while columns_to_drop := [
        column
        for column, estimate in model.estimates.items()
        if column and (not estimate.is_finite or estimate.p_value > alpha)
    ]:
        drop_iterations |= dict.fromkeys(columns_to_drop, iteration)
        model = design.fit(
            [column for column in model.estimates if column not in columns_to_drop],
            start=model,
        )
        iteration += 1
    return model, drop_iterations


def build_coefficient_table(
    spark: SparkSession, design: LogitDesign, model: LogitModel, columns: Sequence[int]
) -> DataFrame:
    """Build a table of coefficients, Wald tests and odds ratio confidence intervals for ``columns``.

    Statistics are null for columns not in the model, and for all columns if the model has no finite optimum.
    """

    def get_statistics(column: int) -> tuple:
        est = model.estimates.get(column)
        if est is None or not model.is_finite:
            return (None,) * 6
        return (
            est.coefficient,
            est.std_error,
            est.z_score,
            max(est.p_value, MIN_P_VALUE),
            *est.odds[1:],
        )

    deviance = model.deviance if model.is_finite else None
    return create_literal_df(
        spark,
        [
            (
                design.features[column].name,
                *get_statistics(column),
                design.n_rows,
                deviance,
            )
            for column in columns
        ],
        """term string, coefficient double, std_error double, z_score double, p_value double,
        odds_low double, odds_high double, n_rows bigint, deviance double""",
    )


def _moments(block: np.ndarray) -> np.ndarray:
    """Return a block's weighted Gram matrix stacked above four rows of weighted column sums.

    The sums are over positive-class rows, absolute values, log absolute values and non-zero indicators.
    """
    x = block[:, :-2]
    labels = block[:, -2]
    weights = block[:, -1]
    abs_x = np.abs(x)
    log_abs_x = np.log(abs_x, out=np.zeros_like(abs_x), where=abs_x > 0)
    sums = [
        (labels * weights) @ x,
        weights @ abs_x,
        weights @ log_abs_x,
        weights @ (abs_x > 0),
    ]
    return np.vstack([(x.T * weights) @ x, *sums])


def _compute_derivatives(coefficients: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a block's deviance, score and information matrix as one stacked array.

    Avoids catastrophic cancellation by never subtracting a probability near 1 from 1.
    """
    x = block[:, :-2]
    signs = 2 * block[:, -2] - 1
    weights = block[:, -1]
    losses = np.logaddexp(0, -signs * (x @ coefficients))
    abs_residuals = -np.expm1(-losses) * weights
    deviance = np.full(len(coefficients), 2 * weights @ losses)
    weighted_xt = x.T * np.sqrt(abs_residuals * np.exp(-losses))
    return np.vstack(
        [deviance, (signs * abs_residuals) @ x, weighted_xt @ weighted_xt.T]
    )


def _compute_warm_start(columns: list[int], full_model: LogitModel) -> np.ndarray:
    """Return the optimum of the full model's quadratic approximation, with the dropped coefficients fixed at 0."""
    indices = [list(full_model.estimates).index(column) for column in columns]
    score = full_model.information[indices] @ [
        estimate.coefficient for estimate in full_model.estimates.values()
    ]
    return solve_newton_step(full_model.information[np.ix_(indices, indices)], score)
