"""Multicollinearity diagnostics computed from the features' Gram matrix."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quadrel.frames import create_literal_df
from quadrel.operators.encoding import Feature
from quadrel.operators.feature_matrix import FeatureMatrix

# A column is linearly dependent if its residual sum of squares is below this fraction of its sum of squares.
DEPENDENCE_TOLERANCE = 1e-11


def independent_columns(gram: np.ndarray, candidates: Iterable[int]) -> list[int]:
    """Return the candidates that are neither all zero nor a linear combination of earlier candidates."""
    residual = gram.astype(np.float64)
    basis = []
    for column in candidates:
        pivot = residual[column].copy()
        if pivot[column] > DEPENDENCE_TOLERANCE * gram[column, column]:
            basis.append(column)
            residual -= np.outer(pivot, pivot / pivot[column])
    return basis


def inflation_factors(gram: np.ndarray) -> list[float | None]:
    """Return the uncentred variance inflation factor (VIF) per column, or ``None`` if all zero or exactly collinear."""
    vifs: list[float | None] = [None] * len(gram)
    basis = independent_columns(gram, range(len(gram)))
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    cosines = gram / np.outer(norms, norms)
    inverse = np.linalg.inv(cosines[np.ix_(basis, basis)])
    # A basis column with a non-zero coefficient in a dependent column's linear combination is also collinear.
    coefficient_matrix = inverse @ np.delete(cosines[basis], basis, axis=1)
    for column, vif, coefficients in zip(basis, np.diag(inverse), coefficient_matrix):
        if (coefficients**2 / vif <= DEPENDENCE_TOLERANCE).all():
            vifs[column] = max(1.0, float(vif))
    return vifs


def variance_inflation(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return :func:`inflation_factors` per feature, largest first. One pass replaces a regression per feature."""
    n_features = len(features)
    gram = FeatureMatrix(df, features).total(
        lambda block: block.T @ block, (n_features, n_features)
    )
    return inflation_table(df.sparkSession, features, gram)


def inflation_table(
    spark: SparkSession, features: Sequence[Feature], gram: np.ndarray
) -> DataFrame:
    """Build the :func:`variance_inflation` result from a precomputed Gram matrix."""
    vifs = zip((feature.name for feature in features), inflation_factors(gram))
    return create_literal_df(
        spark,
        sorted(vifs, key=lambda pair: -(pair[1] or 0)),
        "feature string, vif double",
    )
