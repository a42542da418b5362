"""Test the readmission models on full tables against NumPy reference implementations."""

import math

import numpy as np
import pandas as pd

from quadrel.plans.readmission import plain_sql, queries
from quadrel.plans.readmission.cohort import clean_export, read_export
from quadrel.plans.readmission.features import (
    CATEGORIES,
    DIAGNOSIS_CATEGORIES,
    SCALED_COUNTS,
)
from quadrel.plans.readmission.study import run_study_on_export
from quadrel.sources.formats import CSV
from quadrel.sources.stored import read_published
from quadrel.sources.tables import ENCOUNTER_COUNT_COLUMNS, read_table
from tests.support import slow
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.data import connect_duckdb


def stays(
    data_dir: str, required_columns, source_sql: str = plain_sql.STAYS
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the distinct encounters with no nulls in the required columns, and their readmission labels."""
    encounters = (
        connect_duckdb(data_dir)
        .execute(
            f"SELECT *, {plain_sql.CHAPTERS} FROM ({source_sql}) ORDER BY encounter_id"
        )
        .df()
    )
    complete_cases = encounters.dropna(subset=list(required_columns))
    return complete_cases, complete_cases["readmitted_flag"].to_numpy(float)


def encode_features(
    df: pd.DataFrame, numeric_columns, categorical_columns, scaled_columns=()
) -> pd.DataFrame:
    values = df[[*numeric_columns, *scaled_columns]].astype(float)
    for name in scaled_columns:
        values[name] = (
            (values[name] - values[name].min())
            / (values[name].max() - values[name].min())
        ).fillna(0)
    dummies = pd.get_dummies(
        df[list(categorical_columns)].astype(object), drop_first=True, dtype=float
    )
    return pd.concat([values, dummies], axis=1)


def test_logit_summary(spark, filled_dir):
    encounters, y = stays(filled_dir, ENCOUNTER_COUNT_COLUMNS)
    coefficients, std_errors, deviance = slow.fit_logit(
        encounters[list(ENCOUNTER_COUNT_COLUMNS)].to_numpy(float), y
    )
    expected = []
    for term, beta, std_error in zip(
        ["intercept", *ENCOUNTER_COUNT_COLUMNS],
        coefficients.tolist(),
        std_errors.tolist(),
    ):
        p_value = max(1e-9, math.erfc(abs(beta / std_error) / math.sqrt(2)))
        odds_ratio_ci = [
            math.exp(beta + sign * 1.959964 * std_error) for sign in (-1, 1)
        ]
        expected.append(
            (
                term,
                beta,
                std_error,
                beta / std_error,
                p_value,
                *odds_ratio_ci,
                len(y),
                float(deviance),
            )
        )
    assert_rows(
        queries.readmission_logit_summary(spark, filled_dir), expected, tolerance=1e-7
    )


def test_backward_elimination(spark, filled_dir):
    encounters, y = stays(filled_dir, ENCOUNTER_COUNT_COLUMNS)
    features = encode_features(
        encounters,
        ENCOUNTER_COUNT_COLUMNS,
        ["race", "discharge_disposition_id", "admission_source_id", "insulin"],
    )
    elimination_rounds, coefficients = slow.run_backward_elimination(features, y)
    expected = [
        (name, elimination_rounds.get(name), coefficients.get(name))
        for name in features
    ]
    assert_rows(queries.readmission_backward_elimination(spark, filled_dir), expected)


def test_variance_inflation(spark, filled_dir):
    features = encode_features(
        stays(filled_dir, ENCOUNTER_COUNT_COLUMNS)[0],
        [],
        ["race", "age", "admission_source_id", "insulin"],
        ENCOUNTER_COUNT_COLUMNS,
    )
    expected = [
        (name, slow.compute_vif(features.to_numpy(), column))
        for column, name in enumerate(features)
    ]
    assert_rows(queries.readmission_variance_inflation(spark, filled_dir), expected)


def test_effect_of_measuring_hba1c(spark, filled_dir):
    severity_columns = ["time_in_hospital", "number_diagnoses"]
    encounters, y = stays(filled_dir, ["a1cresult", "race", "age", *severity_columns])
    hba1c_tested = (encounters["a1cresult"] != "None").to_numpy(float)
    controls = encode_features(
        encounters, severity_columns, ["race", "age", "diag_1_category"]
    )
    expected = []
    for name, x in [
        ("crude", hba1c_tested),
        ("adjusted", np.column_stack([hba1c_tested, controls])),
    ]:
        coefficients, std_errors, _ = slow.fit_logit(x, y)
        odds_ratio_with_ci = [
            math.exp(coefficients[1] + sign * 1.959964 * std_errors[1])
            for sign in (0, -1, 1)
        ]
        expected.append((name, len(y), int(hba1c_tested.sum()), *odds_ratio_with_ci))
    assert_rows(
        queries.hba1c_adjusted_effect(spark, filled_dir), expected, tolerance=1e-7
    )


def test_feature_vectors_match_expected_names_and_values(spark, given):
    cohort, _ = stays(given, [], plain_sql.COHORT)
    expected = encode_features(cohort, DIAGNOSIS_CATEGORIES, CATEGORIES, SCALED_COUNTS)
    vectors_df = queries.readmission_feature_vectors(spark, given)
    assert vectors_df.schema["features"].metadata["names"] == list(expected)
    assert np.allclose([row.features for row in sorted(vectors_df.collect())], expected)


def test_cleans_csv_export_and_publishes_cohort_funnel(spark, rough, tmp_path):
    CSV.write(read_table(spark, rough, "encounters"), f"{tmp_path}/export")
    assert_matches_sql(
        clean_export(spark, f"{tmp_path}/export", str(tmp_path)),
        plain_sql.CLEANED_EXPORT,
        rough,
    )
    funnel_df = read_published(spark, f"{tmp_path}/funnel")
    assert_matches_sql(funnel_df, plain_sql.READMISSION_COHORT_FUNNEL, rough)


def test_large_export_file_is_read_into_multiple_partitions(spark, given, tmp_path):
    encounters_df = read_table(spark, given, "encounters")
    CSV.write(
        encounters_df.selectExpr("*", "explode(sequence(1, 8))").coalesce(1),
        f"{tmp_path}/export",
    )
    [csv_path] = tmp_path.glob("export/*.csv")
    export_df = read_export(spark, str(csv_path), multi_line=False)
    assert (
        export_df.rdd.getNumPartitions() > 1
        and export_df.count() == 8 * encounters_df.count()
    )


def test_study_matches_in_memory_reference(spark, filled_dir, tmp_path):
    cohort, y = stays(filled_dir, [], plain_sql.COHORT)
    features = encode_features(cohort, DIAGNOSIS_CATEGORIES, CATEGORIES, SCALED_COUNTS)
    is_test = np.array([slow.is_held_out(key, 0.2) for key in cohort["encounter_id"]])
    _, coefficients = slow.run_backward_elimination(features[~is_test], y[~is_test])
    x_selected = features[list(coefficients)[1:]].to_numpy()
    y_prob = 1 / (
        1
        + np.exp(
            -coefficients["intercept"] - x_selected @ list(coefficients.values())[1:]
        )
    )

    CSV.write(read_table(spark, filled_dir, "encounters"), f"{tmp_path}/export")
    predictions_df = run_study_on_export(spark, f"{tmp_path}/export", str(tmp_path))
    expected_columns = [
        cohort["encounter_id"],
        is_test,
        y.astype(int),
        y_prob,
        (y_prob > 0.5).astype(int),
    ]
    assert_rows(predictions_df, zip(*(column.tolist() for column in expected_columns)))

    def read_report(name):
        return read_published(spark, f"{tmp_path}/{name}")

    vifs = [
        None,
        *(
            slow.compute_vif(x_selected[~is_test], column)
            for column in range(x_selected.shape[1])
        ),
    ]
    for terms_df in (
        read_report("coefficients"),
        queries.readmission_study_coefficients(spark, filled_dir),
    ):
        assert_rows(
            terms_df.select("term", "coefficient", "vif"),
            zip(coefficients, coefficients.values(), vifs),
        )
    expected_metrics = [
        (
            is_test_split,
            float(((y_prob > 0.5) == y)[mask].mean()),
            slow.compute_auc(y[mask], y_prob[mask]),
            slow.compute_auc(y[mask], 1 * (y_prob[mask] > 0.5)),
        )
        for is_test_split, mask in [(True, is_test), (False, ~is_test)]
    ]
    assert_rows(
        read_report("metrics").select("is_test", "accuracy", "roc_auc", "label_auc"),
        expected_metrics,
        tolerance=1e-5,
    )
    assert (
        read_report("test_roc_curve").agg({"true_positives": "max"}).first()[0]
        == y[is_test].sum()
    )
    assert (
        read_report("test_precision_recall_curve").agg({"n_flagged": "max"}).first()[0]
        == is_test.sum()
    )
    assert_matches_sql(
        read_report("nulls"),
        f"SELECT * EXCLUDE (n_distinct) FROM ({plain_sql.ENCOUNTER_COLUMN_PROFILE})",
        filled_dir,
    )


def test_area_under_study_roc_curve_matches_test_auc(spark, given):
    [metrics] = (
        queries.readmission_study_metrics(spark, given).where("is_test").collect()
    )
    fpr, tpr = zip(
        *sorted(
            queries.readmission_study_roc_curve(spark, given)
            .select("fpr", "tpr")
            .collect()
        )
    )
    assert (
        math.isclose(np.trapezoid(tpr, fpr), metrics.roc_auc) and metrics.roc_auc > 0.5
    )


def test_empty_input_produces_no_estimates(spark, empty):
    terms = ["intercept", *ENCOUNTER_COUNT_COLUMNS]
    assert_rows(
        queries.readmission_logit_summary(spark, empty),
        [(term, *[None] * 6, 0, None) for term in terms],
    )
    assert_rows(
        queries.readmission_backward_elimination(spark, empty),
        [(name, 0, None) for name in ENCOUNTER_COUNT_COLUMNS],
    )
    assert_rows(
        queries.readmission_variance_inflation(spark, empty),
        [(name, None) for name in ENCOUNTER_COUNT_COLUMNS],
    )
    assert_rows(
        queries.hba1c_adjusted_effect(spark, empty),
        [(name, 0, 0, None, None, None) for name in ("crude", "adjusted")],
    )
    assert_rows(
        queries.readmission_study_coefficients(spark, empty).select(
            "term", "coefficient"
        ),
        [("intercept", None)],
    )
    assert_rows(queries.readmission_study_metrics(spark, empty), [])
