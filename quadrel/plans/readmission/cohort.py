"""The study cohort: deduplicated stays with known diagnoses, non-null counts and no outliers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.sql_text import format_per_column, literals
from quadrel.operators.cleaning import (
    filter_funnel,
    sequential_upper_fences,
    within_caps,
)
from quadrel.operators.constraints import COPY_COUNT_COLUMN, count_copies
from quadrel.plans.readmission.stays import HAS_KNOWN_DIAGNOSES, OUTCOME, with_outcome
from quadrel.sources.csv_files import scan_csv_with_schema
from quadrel.sources.stored import publish
from quadrel.sources.tables import DIAGNOSIS_COLUMNS, SCHEMAS, ENCOUNTER_COUNT_COLUMNS
from quadrel.workspace import materialize_as_parquet

HAS_ALL_COUNTS = format_per_column(
    "{column} IS NOT NULL", ENCOUNTER_COUNT_COLUMNS, " AND "
)

# Count columns filtered at their upper IQR fence, in this order.
TRIMMED_COUNTS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_diagnoses",
)
# Prior visit counts are mostly 0, so an IQR fence would drop every nonzero value. Use fixed limits instead.
VISIT_LIMITS = {
    "number_emergency": 2.0,
    "number_outpatient": 4.0,
    "number_inpatient": 4.0,
}

# Columns required by the filter rules and the outcome, and columns retained in a cleaned export.
RULE_COLUMNS = (
    "encounter_id",
    *ENCOUNTER_COUNT_COLUMNS,
    "diag_2",
    "diag_3",
    "readmitted",
)
COHORT_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    *ENCOUNTER_COUNT_COLUMNS,
    *DIAGNOSIS_COLUMNS,
)


@dataclass(frozen=True)
class Cohort:
    """An export's deduplicated stays with their occurrence counts, and the upper limits used to filter outliers."""

    stays: DataFrame
    upper_limits: dict[str, float | None]

    def members(self) -> DataFrame:
        """Return the stays that pass every filter rule, with the outcome column added."""
        return self.admit(self.stays.drop(COPY_COUNT_COLUMN))

    def admit(self, encounters: DataFrame) -> DataFrame:
        """Apply the cohort's filter rules to any encounters DataFrame and add the outcome. Does not deduplicate."""
        return with_outcome(encounters.filter(" AND ".join(self._rules())))

    def funnel(self) -> DataFrame:
        """Return each rule's upper limit (if any) and its dropped and remaining row counts. Step 1 is deduplication."""
        steps = ["true", *self._rules()]
        limits = [None] * (len(steps) - len(self.upper_limits)) + list(
            self.upper_limits.values()
        )
        return filter_funnel(self.stays, steps, weight=COPY_COUNT_COLUMN).selectExpr(
            "step_no",
            f"array({literals(limits)})[step_no - 1] AS upper_limit",
            "n_dropped",
            "n_left",
        )

    def _rules(self) -> list[str]:
        limit_predicates = [
            within_caps({name: limit}) for name, limit in self.upper_limits.items()
        ]
        return [HAS_KNOWN_DIAGNOSES, HAS_ALL_COUNTS, *limit_predicates]


def build_cohort(encounters: DataFrame) -> Cohort:
    """Deduplicate and materialize the encounters, then compute their outlier fences. Preserves all input columns."""
    stays = materialize_as_parquet(count_copies(encounters))
    fences = sequential_upper_fences(
        stays.filter(f"{HAS_KNOWN_DIAGNOSES} AND {HAS_ALL_COUNTS}"), TRIMMED_COUNTS
    )
    return Cohort(stays, {**fences, **VISIT_LIMITS})


def read_export(
    spark: SparkSession, csv_dir: str, multi_line: bool = True
) -> DataFrame:
    """Read encounters from CSV files with a header row.

    Disabling ``multi_line`` makes the files splittable, but fields must not contain line breaks.
    """
    return scan_csv_with_schema(
        spark, csv_dir, SCHEMAS["encounters"], multiLine=multi_line
    )


def clean_export(
    spark: SparkSession, csv_dir: str, output_root: str, multi_line: bool = True
) -> DataFrame:
    """Return the cleaned cohort from a CSV export, and publish each rule's limit and row counts as ``funnel``."""
    cohort = build_cohort(
        read_export(spark, csv_dir, multi_line).selectExpr(
            *COHORT_COLUMNS, "readmitted"
        )
    )
    publish(cohort.funnel(), f"{output_root}/funnel")
    return cohort.members().selectExpr(*COHORT_COLUMNS, OUTCOME)
