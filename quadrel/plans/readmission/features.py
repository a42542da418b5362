"""Feature engineering for the readmission model: diagnosis chapters, scaled counts and dummy variables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quadrel.operators.encoding import Feature, Scaling, active_indicators, fit_features
from quadrel.plans.readmission.cohort import RULE_COLUMNS, Cohort, build_cohort
from quadrel.plans.readmission.stays import OUTCOME, with_diagnosis_categories
from quadrel.sources.tables import DIAGNOSIS_COLUMNS, MEDICATION_COLUMNS

DIAGNOSIS_CATEGORIES = tuple(f"{name}_category" for name in DIAGNOSIS_COLUMNS)
# Count columns to min-max scale to [0, 1], and categorical columns to dummy-encode.
SCALED_COUNTS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_medications",
    "number_inpatient",
    "number_diagnoses",
)
CATEGORIES = (
    "race",
    "age",
    "discharge_disposition_id",
    "admission_source_id",
    *MEDICATION_COLUMNS,
    "med_change",
    "diabetes_med",
)


def encode_cohort(encounters: DataFrame) -> tuple[Cohort, list[Feature]]:
    """Return the cohort with all input columns, and its fitted features in order: chapters, counts, dummies."""
    cohort = build_cohort(with_diagnosis_categories(encounters))
    return cohort, _fit_cohort_features(cohort.members())


def feature_table(encounters: DataFrame) -> DataFrame:
    """Return human-readable features for each cohort stay, with the active dummy names in a single column.

    Duplicates do not affect category levels or min/max values, so deduplication runs last, once the
    categorical columns have been collapsed into one and are cheap to shuffle.
    """
    filtered = build_cohort(encounters.select(*RULE_COLUMNS)).admit(
        with_diagnosis_categories(encounters)
    )
    features = _fit_cohort_features(filtered)
    count_features = [feature for feature in features if feature.name in SCALED_COUNTS]
    scaled_columns = [
        expr(feature.term).alias(f"{feature.name}_scaled") for feature in count_features
    ]
    active_dummies = active_indicators(features).alias("active_dummies")
    encoded = filtered.select(
        "encounter_id", OUTCOME, *DIAGNOSIS_CATEGORIES, *scaled_columns, active_dummies
    )
    return encoded.distinct().withColumn("n_features", lit(len(features)))


def _fit_cohort_features(stays: DataFrame) -> list[Feature]:
    scalings = {
        **dict.fromkeys(DIAGNOSIS_CATEGORIES, Scaling.NONE),
        **dict.fromkeys(SCALED_COUNTS, Scaling.MIN_MAX),
    }
    return fit_features(stays, scalings, CATEGORIES, drop_first=True)
