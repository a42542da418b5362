"""Univariate feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, expr, inline, var_pop

from quadrel.functions.sql_text import quoted
from quadrel.operators.encoding import Feature, feature_entries

# Scores equal to this many significant digits are treated as ties, e.g. those of two complementary indicators.
SIGNIFICANT_DIGITS = 9


def anova_f_scores(
    train_df: DataFrame, features: Sequence[Feature], label_col: str
) -> list[float | None]:
    """Compute each feature's one-way ANOVA F-score between classes 0 and 1.

    The score is ``None`` if a class is missing or both classes have zero variance.
    """
    # Add a sentinel entry at axis -1 to every row to count the rows in each class.
    entries = concat(
        feature_entries(features), expr("array(struct(-1 AS axis, 0D AS value))")
    )
    grouped = train_df.select(
        col(quoted(label_col)).alias("label"), inline(entries)
    ).groupBy("axis", "label")
    moments = grouped.agg(
        *(agg_func("value") for agg_func in (count, avg, var_pop, F.min, F.max)),
        count("*"),
    )
    class_stats = {(axis, label): stats for axis, label, *stats in moments.collect()}
    if (-1, 0) not in class_stats or (-1, 1) not in class_stats:
        return [None] * len(features)

    def compute_class_moments(axis: int, label: int) -> tuple[int, float, float]:
        """Return the count, mean and sum of squared deviations, including the implicit zeros of sparse features."""
        n_values, mean, variance, min_value, max_value, n_entries = class_stats.get(
            (axis, label), (0,) * 6
        )
        n_zeros = class_stats[-1, label][0] - n_entries
        if not n_values:
            return n_zeros, 0.0, 0.0
        size = n_values + n_zeros
        return (
            size,
            mean * n_values / size,
            n_values * (variance * (min_value < max_value) + mean**2 * n_zeros / size),
        )

    def compute_f_score(axis: int) -> float | None:
        (n_0, mean_0, ss_within_0), (n_1, mean_1, ss_within_1) = compute_class_moments(
            axis, 0
        ), compute_class_moments(axis, 1)
        if not (n_0 and n_1 and ss_within_0 + ss_within_1):
            return None
        return (
            (mean_1 - mean_0) ** 2
            * n_0
            * n_1
            / (n_0 + n_1)
            * (n_0 + n_1 - 2)
            / (ss_within_0 + ss_within_1)
        )

    return list(map(compute_f_score, range(len(features))))


def select_k_best(
    features: Sequence[Feature], scores: Sequence[float | None], k: int
) -> list[Feature]:
    """Return the top ``k`` features by descending score, breaking ties by ascending name."""
    sort_keys = [
        (-float(f"{score:.{SIGNIFICANT_DIGITS}g}"), feature.name, idx)
        for idx, (feature, score) in enumerate(zip(features, scores))
        if score is not None
    ]
    return [features[idx] for *_, idx in sorted(sort_keys)[:k]]
