"""Queries over the hospital encounters table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrel.frames import create_literal_df
from quadrel.functions.keys import is_held_out
from quadrel.operators import cleaning, distributions, profiling
from quadrel.operators.collinearity import variance_inflation
from quadrel.operators.correlation import correlation_matrix
from quadrel.operators.encoding import (
    Scaling,
    assemble_features,
    fit_features,
    plain_features,
)
from quadrel.operators.logit import (
    LogitDesign,
    backward_eliminate,
    build_coefficient_table,
)
from quadrel.plans.readmission import hba1c
from quadrel.plans.readmission.cohort import (
    HAS_ALL_COUNTS,
    RULE_COLUMNS,
    Cohort,
    build_cohort,
)
from quadrel.plans.readmission.features import (
    CATEGORIES,
    DIAGNOSIS_CATEGORIES,
    encode_cohort,
    feature_table,
)
from quadrel.plans.readmission.stays import (
    HAS_KNOWN_DIAGNOSES,
    OUTCOME,
    TEST_FRACTION,
    UNKNOWN_DIAGNOSIS,
    deduplicate_stays,
    with_diagnosis_categories,
)
from quadrel.plans.readmission.study import fit_study
from quadrel.sources.tables import (
    DIAGNOSIS_COLUMNS,
    ENCOUNTER_COUNT_COLUMNS,
    read_table,
)
from quadrel.workspace import materialize

TALLIED_COLUMNS = (
    "readmitted",
    "weight",
    "max_glu_serum",
    "a1cresult",
    "diag_2",
    "diag_3",
    "number_emergency",
    "number_outpatient",
    "number_inpatient",
)
MAIN_ATTRIBUTES = (
    "race",
    "gender",
    "age",
    "weight",
    "discharge_disposition_id",
    "admission_source_id",
    "medical_specialty",
    "max_glu_serum",
    "a1cresult",
    "insulin",
)


def encounter_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and exact distinct counts for every column, including duplicate rows."""
    return profiling.profile_columns(_read_encounters(spark, data_dir))


def approx_encounter_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column in a single scan."""
    return profiling.approx_distinct_counts(_read_encounters(spark, data_dir))


def encounter_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that contain nulls, with the names of their null columns."""
    return cleaning.find_rows_with_nulls(_read_encounters(spark, data_dir)).select(
        "encounter_id", "patient_nbr", "null_columns"
    )


def encounter_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate records, excluding the first occurrence.

    Rows that share an ``encounter_id`` are exact duplicates, so comparing the ID columns is enough.
    """
    return cleaning.find_duplicate_rows(
        _read_encounters(spark, data_dir).select("encounter_id", "patient_nbr")
    )


def encounter_value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TALLIED_COLUMNS
) -> DataFrame:
    """Return value counts, by default for the outcome, weight, lab test, diagnosis and prior-visit columns."""
    return profiling.value_counts(
        deduplicate_stays(_read_encounters(spark, data_dir), columns), columns
    )


def encounter_special_char_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns containing special characters, which may be sentinels for missing values."""
    return profiling.find_special_char_columns(_read_encounters(spark, data_dir))


def diagnosis_special_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis codes containing special characters and flag those equal to the unknown-diagnosis sentinel."""
    matches = profiling.find_special_char_values(
        _read_encounters(spark, data_dir), "encounter_id", DIAGNOSIS_COLUMNS
    ).distinct()
    return matches.withColumn(
        "is_unknown", col("value") == UNKNOWN_DIAGNOSIS
    ).withColumnRenamed("value", "diagnosis")


def encounter_class_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MAIN_ATTRIBUTES
) -> DataFrame:
    """Count stays by readmission outcome for each value of the given categorical columns."""
    return profiling.class_counts(
        deduplicate_stays(_read_encounters(spark, data_dir), [*columns, OUTCOME]),
        columns,
        OUTCOME,
    )


def encounter_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each count column by readmission outcome, before outlier removal."""
    return _compute_count_box_stats(materialize(_read_diagnosed_stays(spark, data_dir)))


def encounter_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences for each count column and the number of stays above the upper fence."""
    return distributions.iqr_outlier_report(
        materialize(_read_diagnosed_stays(spark, data_dir)), ENCOUNTER_COUNT_COLUMNS
    )


def encounter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the count columns and the readmission outcome."""
    return correlation_matrix(
        _read_diagnosed_stays(spark, data_dir), [*ENCOUNTER_COUNT_COLUMNS, OUTCOME]
    )


def diagnosis_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stay's three diagnosis codes to ICD-9 chapters."""
    return deduplicate_stays(
        with_diagnosis_categories(_read_encounters(spark, data_dir)),
        DIAGNOSIS_CATEGORIES,
    )


def encounter_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Assign each stay to the training or test set with an ``is_test`` flag."""
    stays = deduplicate_stays(_read_encounters(spark, data_dir), [])
    return stays.withColumn("is_test", is_held_out("encounter_id", test_share, seed))


def readmission_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stays dropped by each cleaning rule and the upper limit applied."""
    return _load_cohort(spark, data_dir).funnel()


def readmission_cohort_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each count column in the cohort, to check the effect of outlier removal."""
    return _compute_count_box_stats(_load_cohort(spark, data_dir).members())


def readmission_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's human-readable features: diagnosis chapters, scaled counts and active dummy names."""
    return feature_table(_read_encounters(spark, data_dir))


def readmission_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one feature vector per cohort stay for model fitting, with feature names in the column metadata."""
    cohort, features = encode_cohort(_read_study_input(spark, data_dir))
    return assemble_features(cohort.members(), features).select(
        "encounter_id", OUTCOME, "features"
    )


def readmission_logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of readmission on the eight count columns and return its coefficient table."""
    design = LogitDesign(
        _read_complete_stays(spark, data_dir),
        plain_features(ENCOUNTER_COUNT_COLUMNS),
        OUTCOME,
    )
    return build_coefficient_table(
        spark, design, design.fit(), range(len(design.features))
    )


def readmission_backward_elimination(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Run backward elimination and return each count or dummy feature's elimination step or final coefficient."""
    categories = ["race", "discharge_disposition_id", "admission_source_id", "insulin"]
    features = _fit_count_and_dummy_features(spark, data_dir, Scaling.NONE, categories)
    design = LogitDesign(
        _read_complete_stays(spark, data_dir, categories), features, OUTCOME
    )
    model, drop_steps = backward_eliminate(design, alpha)
    result_rows = [
        (
            feature.name,
            drop_steps.get(index),
            None if index in drop_steps else model.estimates[index].coefficient,
        )
        for index, feature in enumerate(features, 1)
    ]
    return create_literal_df(
        spark, result_rows, "feature string, dropped_in int, coefficient double"
    )


def readmission_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors for the scaled counts and the main dummy variables."""
    categories = ["race", "age", "admission_source_id", "insulin"]
    features = _fit_count_and_dummy_features(
        spark, data_dir, Scaling.MIN_MAX, categories
    )
    return variance_inflation(
        _read_complete_stays(spark, data_dir, categories), features
    )


def readmission_study_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's selected predictors with standard errors, significance tests, odds ratio CIs and VIFs."""
    return fit_study(_read_study_input(spark, data_dir)).coefficients()


def readmission_study_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the study model on the training and test sets."""
    return fit_study(_read_study_input(spark, data_dir)).metrics()


def readmission_study_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study model's ROC curve on the test set, for choosing a patient follow-up threshold."""
    return fit_study(_read_study_input(spark, data_dir)).test_roc_curve()


def hba1c_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by HbA1c result within each primary diagnosis chapter."""
    return hba1c.compute_readmission_rates(_read_encounters(spark, data_dir))


def hba1c_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate crude and adjusted odds ratios of readmission for stays in which HbA1c was measured."""
    return hba1c.estimate_testing_effect(_read_encounters(spark, data_dir))


def _read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters")


def _load_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    return build_cohort(_read_encounters(spark, data_dir).select(*RULE_COLUMNS))


def _read_study_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_encounters(spark, data_dir).selectExpr(
        *RULE_COLUMNS, "diag_1", *CATEGORIES
    )


def _read_diagnosed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_stays(
        _read_encounters(spark, data_dir).filter(HAS_KNOWN_DIAGNOSES),
        [*ENCOUNTER_COUNT_COLUMNS, OUTCOME],
    )


def _read_complete_stays(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ()
) -> DataFrame:
    return deduplicate_stays(
        _read_encounters(spark, data_dir).filter(HAS_ALL_COUNTS),
        [*ENCOUNTER_COUNT_COLUMNS, *categories, OUTCOME],
    )


def _fit_count_and_dummy_features(
    spark: SparkSession, data_dir: str, scaling: Scaling, categories: Sequence[str]
) -> list:
    # Duplicates do not affect category levels or min/max values, so this scan skips deduplication.
    complete_cases = _read_encounters(spark, data_dir).filter(HAS_ALL_COUNTS)
    return fit_features(
        complete_cases,
        dict.fromkeys(ENCOUNTER_COUNT_COLUMNS, scaling),
        categories,
        drop_first=True,
    )


def _compute_count_box_stats(stays: DataFrame) -> DataFrame:
    stats = distributions.box_stats(
        stays, ENCOUNTER_COUNT_COLUMNS, OUTCOME, classes=(0, 1)
    )
    return stats.withColumns(
        {name: col(name).cast("int") for name in ("whisker_low", "whisker_high")}
    )
