"""Aggregate prescriptions into one labelled feature row per doctor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from quadrel.functions.aggregates import (
    earliest_value,
    finite_mean,
    most_frequent,
    fraction_equal,
)
from quadrel.functions.codes import YES_NO, recode_values
from quadrel.functions.sql_text import literal, quoted
from quadrel.operators.quantiles import exact_quantiles
from quadrel.sources.tables import DOCTOR_PROFILE, DRUG_MEASURES
from quadrel.workspace import materialize

LABEL = "high_prescriber"

PROFILE_NUMERIC_COLUMNS = tuple(
    name for name, data_type in DOCTOR_PROFILE.items() if data_type == "int"
)
PROFILE_CATEGORICAL_COLUMNS = tuple(
    name for name, data_type in DOCTOR_PROFILE.items() if data_type == "string"
)
ENGAGEMENT_RATIOS = {
    "sample_received_ratio": "received_sample",
    "seminar_attended_ratio": "attended_drug_seminar",
}

NUMERIC_FEATURES = (*PROFILE_NUMERIC_COLUMNS, *DRUG_MEASURES, *ENGAGEMENT_RATIOS)
CATEGORICAL_FEATURES = (*PROFILE_CATEGORICAL_COLUMNS, "marketing_push")


def was_prescribed() -> Column:
    """Encode ``prescribed`` as 1 for exactly ``Yes``, 0 for exactly ``No``, and null otherwise."""
    return recode_values("prescribed", YES_NO)


def build_doctor_features(prescriptions: DataFrame) -> DataFrame:
    """Aggregate each doctor's prescription rate, profile, mean drug measures and engagement ratios.

    The label marks doctors above the median rate. Every aggregate supports partial aggregation, so a
    skewed ``doctor_id`` shuffles only one row per task.
    """
    features_df = (
        prescriptions.filter("doctor_id IS NOT NULL")
        .groupBy("doctor_id")
        .agg(
            avg(was_prescribed()).alias("prescription_rate"),
            *_earliest_profile_aggs(),
            *[finite_mean(name).alias(name) for name in DRUG_MEASURES],
            most_frequent("marketing_push").alias("marketing_push"),
            *[
                fraction_equal(flag, "Yes").alias(ratio)
                for ratio, flag in ENGAGEMENT_RATIOS.items()
            ],
        )
    )
    return label_above_median(materialize(features_df), "prescription_rate", LABEL)


def find_unregistered_doctors(
    prescriptions: DataFrame, register: DataFrame
) -> DataFrame:
    """Return profiles, as in :func:`build_doctor_features`, for doctors with prescriptions but no register entry."""
    profiles = (
        prescriptions.filter("doctor_id IS NOT NULL")
        .groupBy("doctor_id")
        .agg(*_earliest_profile_aggs())
    )
    return profiles.join(register, "doctor_id", "left_anti")


def label_above_median(df: DataFrame, column: str, label_column: str) -> DataFrame:
    """Add ``label_column``: 1 if ``column`` is strictly above its exact median, 0 if not, and null if it is null."""
    [quantiles] = exact_quantiles(df, [quoted(column)], [0.5])
    median = quantiles[0] if quantiles else None
    return df.withColumn(
        label_column, expr(f"int({quoted(column)} > {literal(median)})")
    )


def _earliest_profile_aggs() -> list[Column]:
    return [earliest_value(name, "row_id").alias(name) for name in DOCTOR_PROFILE]
