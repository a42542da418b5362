"""Tests for encoding, regression, collinearity, clustering and evaluation on small synthetic DataFrames."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, lit

from quadrel.frames import create_literal_df
from quadrel.operators.clustering import kmeans_segments
from quadrel.operators.collinearity import variance_inflation
from quadrel.operators.encoding import (
    Feature,
    Scaling,
    active_indicators,
    assemble_features,
    assemble_sparse,
    fit_features,
    plain_features,
    weighted_sum,
)
from quadrel.operators.evaluation import approx_roc_auc, compare_models
from quadrel.operators.feature_matrix import FeatureMatrix
from quadrel.operators.logit import (
    LogitDesign,
    backward_eliminate,
    build_coefficient_table,
)
from quadrel.operators.matrix import sum_over_batches
from quadrel.operators.selection import anova_f_scores, select_k_best
from quadrel.operators.silhouette import CELL, with_cells, with_silhouettes
from tests.support import slow
from tests.support.compare import assert_rows


def make_double_frame(spark, **columns):
    """Create a DataFrame of double columns from equal-length sequences."""
    rows = np.column_stack(list(columns.values())).astype(float).tolist()
    return create_literal_df(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )


def with_vectors(df):
    return df.withColumn("point", array_to_vector(col("point")))


def make_logit_design(spark, y, **features):
    return LogitDesign(
        make_double_frame(spark, y=y, **features), plain_features(list(features)), "y"
    )


@pytest.fixture(scope="module")
def sample():
    """Return a signal feature, a noise feature and a binary label that depends on the signal."""
    rng = np.random.default_rng(3)
    signal = rng.normal(50, 10, 600)
    noise = rng.normal(0, 1, 600)
    return (
        signal,
        noise,
        (rng.random(600) < 1 / (1 + np.exp(5 - signal / 10))).astype(float),
    )


def test_encoding_uses_only_training_statistics_and_categories(spark):
    schema = "x int, flat int, `a.b` string"
    train_df = create_literal_df(
        spark, [(1, 5, "[10-20)"), (2, 5, "it's"), (3, 5, None)], schema
    )
    features = fit_features(
        train_df, {"x": Scaling.STANDARD, "flat": Scaling.MIN_MAX}, ["a.b"]
    )
    encoded_df = assemble_features(
        create_literal_df(spark, [(3, 9, "it's"), (0, 5, "unseen")], schema), features
    )
    assert encoded_df.schema["features"].metadata == {
        "names": ["x", "flat", "a.b_[10-20)", "a.b_it's"]
    }
    assert np.allclose(
        [row.features for row in encoded_df.collect()],
        [[1.5**0.5, 0, 0, 1], [-(6**0.5), 0, 0, 0]],
    )
    assert [
        feature.name for feature in fit_features(train_df, {}, ["a.b"], drop_first=True)
    ] == ["a.b_it's"]


def test_max_features_applies_to_feature_matrix_but_not_encoding(spark):
    features = fit_features(spark.range(5000), {}, ["id"])
    assert len(features) == 5000
    with pytest.raises(ValueError, match="max_features"):
        FeatureMatrix(spark.range(5000), features)


def test_tree_aggregation_combines_partial_sums(spark):
    def sum_and_count(batch):
        return np.array([batch["id"].to_numpy().sum(), batch.num_rows])

    assert sum_over_batches(
        spark.range(100, numPartitions=9), sum_and_count, (2,), fan_in=2
    ).tolist() == [4950, 100]


def test_all_feature_representations_match_dense_vector(spark):
    # The indicators of the two categorical columns interleave when sorted by name: a_a, a_b_x, a_b_y, a_c.
    rows = [
        (1, "a", "x"),
        (2, "c", "y"),
        (4, None, "x"),
        (8, "c", None),
        (9, "unseen", "y"),
    ]
    df = create_literal_df(spark, rows, "n int, a string, a_b string")
    features = fit_features(df.filter("n < 9"), {"n": Scaling.MIN_MAX}, ["a", "a_b"])
    weights = [0.5, 2.0, -3.0, 5.0, 7.0]
    representations_df = assemble_features(df, features).select(
        "features", weighted_sum(zip(features, weights)), active_indicators(features)
    )
    vectors, sums, names = zip(*representations_df.collect())
    assert [
        row.features.toArray().tolist()
        for row in assemble_sparse(df, features).collect()
    ] == list(vectors)
    assert sums == pytest.approx(np.dot(vectors, weights))
    assert names == ("a_a|a_b_x", "a_b_y|a_c", "a_b_x", "a_c", "a_b_y")
    submatrix = np.array(vectors)[:, [4, 0, 2]]
    gram_matrix = FeatureMatrix(df, features).total(
        lambda block: block.T @ block, (3, 3), columns=[4, 0, 2]
    )
    np.testing.assert_allclose(gram_matrix, submatrix.T @ submatrix)


def test_well_posed_logit_fit_matches_mllib(spark, sample):
    signal, noise, y = sample
    model = make_logit_design(spark, y, signal=signal, noise=noise).fit()
    assembler = VectorAssembler(inputCols=["signal", "noise"], outputCol="features")
    train_df = assembler.transform(
        make_double_frame(spark, label=y, signal=signal, noise=noise)
    )
    glm = GeneralizedLinearRegression(family="binomial", tol=1e-12).fit(train_df)
    intercept_last = [model.estimates[column] for column in (1, 2, 0)]
    assert [est.coefficient for est in intercept_last] == pytest.approx(
        [*glm.coefficients, glm.intercept], rel=1e-9
    )
    assert [est.std_error for est in intercept_last] == pytest.approx(
        glm.summary.coefficientStandardErrors, rel=1e-7
    )
    assert [est.p_value for est in intercept_last] == pytest.approx(
        glm.summary.pValues, abs=1e-8
    )
    assert model.deviance == pytest.approx(glm.summary.deviance)


def test_drops_constant_and_collinear_features_before_first_fit(spark, sample):
    signal, noise, y = sample
    design = make_logit_design(
        spark,
        y,
        zero=0 * y,
        signal=signal,
        flat=0 * y + 7,
        noise=noise,
        mix=3 + signal - 2 * noise,
    )
    model, elimination_rounds = backward_eliminate(design)
    assert elimination_rounds == {1: 0, 3: 0, 5: 0, 4: 1}
    assert [est.coefficient for est in model.estimates.values()] == pytest.approx(
        slow.fit_logit(signal, y)[0]
    )


@pytest.mark.parametrize("rare_is_base", [False, True])
def test_separated_category_has_no_finite_estimate_and_does_not_affect_other_features(
    spark, sample, rare_is_base
):
    signal, _, y = sample
    is_rare = np.isin(np.arange(len(y)), np.flatnonzero(y)[:3])
    design = make_logit_design(spark, y, signal=signal, dummy=is_rare != rare_is_base)
    model = design.fit()
    coefficients, std_errors, _ = slow.fit_logit(signal[~is_rare], y[~is_rare])
    assert [est.is_finite for est in model.estimates.values()] == [
        not rare_is_base,
        True,
        False,
    ]
    assert (
        model.estimates[1].coefficient,
        model.estimates[1].std_error,
    ) == pytest.approx((coefficients[1], std_errors[1]))
    assert build_coefficient_table(spark, design, model, [1]).first() == (
        "signal",
        *[None] * 6,
        len(y),
        None,
    )
    final_model, elimination_rounds = backward_eliminate(design)
    assert elimination_rounds == {2: 1}
    assert final_model.estimates[1].coefficient == pytest.approx(
        slow.fit_logit(signal, y)[0][1]
    )


@pytest.mark.parametrize(
    ("x", "y"),
    [
        pytest.param([1, 2, 3, 4], [0, 0, 1, 1], id="separated"),
        pytest.param([30, 45, 45, 80], [0, 0, 1, 1], id="separated but for a tie"),
        pytest.param([1, 2, 3, 4], [1, 1, 1, 1], id="one class"),
    ],
)
def test_separation_has_no_finite_optimum(spark, x, y):
    assert not make_logit_design(spark, y, x=x).fit().is_finite


@pytest.mark.parametrize("outcome", [0, 1])
def test_logit_fit_converges_with_extreme_outlier(spark, sample, outcome):
    signal = np.append(sample[0], 2e9)
    y = np.append(sample[2], outcome)
    model = make_logit_design(spark, y, signal=signal).fit()
    assert model.is_finite
    assert [est.coefficient for est in model.estimates.values()] == pytest.approx(
        slow.fit_logit(signal, y, steps=100)[0]
    )


def test_vif_matches_per_feature_regression(spark):
    a, b, c, d = np.random.default_rng(0).random((4, 50))
    columns = {
        "a": a,
        "b": b,
        "zero": 0 * a,
        "c": c + a,
        "a_and_b": a + 2 * b,
        "d": d * 1e6,
    }
    matrix = np.column_stack(list(columns.values()))
    expected = [
        (name, slow.compute_vif(matrix, index)) for index, name in enumerate(columns)
    ]
    assert [vif is None for _, vif in expected] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    assert_rows(
        variance_inflation(
            make_double_frame(spark, **columns), plain_features(list(columns))
        ),
        expected,
    )


def test_f_scores_require_within_class_variance_and_selection_breaks_ties_by_name(
    spark,
):
    df = make_double_frame(
        spark, y=[0, 0, 1, 1], x=[1, 3, 4, 8], same_as_class=[0, 0, 1, 1]
    )
    assert anova_f_scores(df, plain_features(["x", "same_as_class"]), "y") == [
        pytest.approx(3.2),
        None,
    ]
    assert anova_f_scores(df.filter("y = 1"), plain_features(["x"]), "y") == [None]
    features = [Feature(name, "") for name in "cbad"]
    assert [
        feature.name
        for feature in select_k_best(features, [5, 2 + 1e-12, 2, None], k=9)
    ] == ["c", "a", "b"]


def test_tier_numbers_do_not_depend_on_seed(spark):
    rows = [
        (key, [float(key // 10 * 100), key % 2 / 10], 90 - key) for key in range(30)
    ]
    points_df = with_vectors(
        create_literal_df(spark, rows, "id int, point array<double>, volume int")
    )
    for seed in (1, 2):
        segments_df = kmeans_segments(
            points_df, "point", 2, "id", "volume", k=3, seed=seed
        ).rows
        assert_rows(
            segments_df.select("id", "tier", "centre_distance"),
            [(key, 2 - key // 10, 0.05) for key in range(30)],
        )


def test_no_tier_is_empty_when_nearly_all_points_are_equal(spark):
    coordinates = [0.0] * 500 + [1e-3, 1.0, 1e3]
    points_df = create_literal_df(
        spark,
        [(key, [x]) for key, x in enumerate(coordinates)],
        "id int, point array<double>",
    )
    points_df = with_vectors(points_df)
    tier_counts_df = (
        kmeans_segments(points_df, "point", 1, "id", "id", k=4)
        .rows.groupBy("tier")
        .count()
    )
    assert_rows(tier_counts_df, [(0, 500), (1, 1), (2, 1), (3, 1)])
    identical_point_segments = kmeans_segments(
        points_df.filter("id < 9"), "point", 1, "id", "id", k=4
    )
    assert_rows(identical_point_segments.rows.select("tier").distinct(), [(0,)])


@pytest.mark.parametrize(
    ("sizes", "max_moments", "tolerance"),
    [((30, 10, 1), 1 << 20, 0), ((30, 10, 1), 40, 0), ((3000, 1000, 1), 1 << 20, 0.02)],
)
def test_silhouette_scores_match_reference_for_skewed_overlapping_clusters(
    spark, sizes, max_moments, tolerance
):
    rng = np.random.default_rng(0)
    labels = np.repeat(range(3), sizes)
    points = (
        rng.normal(0, 1, (len(labels), 2))
        + 20 * ((labels == 1) | (rng.random(len(labels)) < 0.3))[:, None]
    )
    rows = zip(range(len(labels)), points.tolist(), labels.tolist())
    df = with_vectors(
        create_literal_df(spark, rows, "id int, point array<double>, g int")
    )
    df = with_cells(df, "point") if tolerance else df.withColumn(CELL, col("id"))
    scored_rows = (
        with_silhouettes(df, "point", "g", "score", max_moments)
        .select("id", "score")
        .collect()
    )
    actual = [score for _, score in sorted(scored_rows)]
    np.testing.assert_allclose(
        actual, slow.compute_silhouette_scores(points, labels), atol=tolerance + 1e-7
    )


def test_exact_auc_matches_mllib(spark, sample):
    scored_df = make_double_frame(
        spark, label=sample[2], score=np.floor(sample[0]) / 100
    ).withColumn("model", lit("m"))
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert compare_models(
        scored_df, "model", "label", "score"
    ).first().roc_auc == pytest.approx(expected)


@pytest.mark.parametrize(
    "squeeze",
    [lambda x: 0.5 + x * 1e-9, np.floor, np.zeros_like],
    ids=["narrow", "tied", "constant"],
)
def test_approx_auc_is_within_tolerance_across_score_distributions(spark, squeeze):
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.02).astype(int)
    scores = squeeze(rng.normal(labels, 1))
    estimate = approx_roc_auc(
        make_double_frame(spark, label=labels, score=scores), [], "label", "score"
    ).first()
    assert math.isclose(
        estimate.roc_auc, slow.compute_auc(labels, scores), abs_tol=0.003
    )
