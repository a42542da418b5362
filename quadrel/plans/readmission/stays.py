"""Shared transformations for hospital encounters: deduplication, the outcome label and diagnosis chapters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrel.functions.codes import binarize_label, categorize_code, parse_numeric_code
from quadrel.operators.cleaning import lacks_sentinel
from quadrel.sources.tables import DIAGNOSIS_COLUMNS

OUTCOME = "readmitted_flag"
TEST_FRACTION = 0.2

UNKNOWN_DIAGNOSIS = "?"
HAS_KNOWN_DIAGNOSES = lacks_sentinel(["diag_2", "diag_3"], UNKNOWN_DIAGNOSIS)

# Inclusive code ranges for ICD-9 chapters 1 to 17, and prefixes for supplementary classes 18 and 19.
ICD9_CHAPTERS = (
    (1, 139),
    (140, 239),
    (240, 279),
    (280, 289),
    (290, 319),
    (320, 389),
    (390, 459),
    (460, 519),
    (520, 579),
    (580, 629),
    (630, 679),
    (680, 709),
    (710, 739),
    (740, 759),
    (760, 779),
    (780, 799),
    (800, 999),
)
ICD9_SUPPLEMENTS = ("V", "E")


def with_outcome(encounters: DataFrame) -> DataFrame:
    """Add the binary outcome column. Any label other than exactly ``No`` counts as a readmission."""
    return encounters.withColumn(OUTCOME, binarize_label("readmitted"))


def deduplicate_stays(encounters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per stay with ``columns``, which may include the outcome.

    Rows that share an ``encounter_id`` are exact duplicates, so only the selected columns need to be shuffled.
    """
    return with_outcome(encounters).selectExpr("encounter_id", *columns).distinct()


def with_diagnosis_categories(
    stays: DataFrame, diagnosis_columns: Sequence[str] = DIAGNOSIS_COLUMNS
) -> DataFrame:
    """Add ``<diagnosis>_category`` columns with each code's ICD-9 chapter, or 0 if no chapter matches."""
    numeric_codes = {
        f"_{name}_number": parse_numeric_code(name) for name in diagnosis_columns
    }
    categories = {
        f"{name}_category": categorize_code(
            name, numeric_column, ICD9_CHAPTERS, ICD9_SUPPLEMENTS
        )
        for name, numeric_column in zip(diagnosis_columns, numeric_codes)
    }
    return stays.withColumns(numeric_codes).withColumns(categories).drop(*numeric_codes)
