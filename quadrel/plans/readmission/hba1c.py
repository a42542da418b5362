"""Association between HbA1c testing and readmission."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from quadrel.frames import create_literal_df
from quadrel.functions.codes import binarize_label
from quadrel.operators.collinearity import independent_columns
from quadrel.operators.constraints import COPY_COUNT_COLUMN, count_copies
from quadrel.operators.encoding import Scaling, fit_features, plain_features
from quadrel.operators.logit import LogitDesign
from quadrel.plans.readmission.stays import (
    OUTCOME,
    deduplicate_stays,
    with_diagnosis_categories,
)
from quadrel.session import run_concurrently
from quadrel.workspace import materialize

NOT_TESTED = "None"
SEVERITY_COVARIATES = ("time_in_hospital", "number_diagnoses")
BACKGROUND_COVARIATES = ("race", "age", "diag_1_category")


def compute_readmission_rates(encounters: DataFrame) -> DataFrame:
    """Compute stay counts, patient counts and readmission rates by primary diagnosis chapter and HbA1c result."""
    categorized = with_diagnosis_categories(
        encounters.filter("a1cresult IS NOT NULL"), ["diag_1"]
    )
    return (
        deduplicate_stays(
            categorized, ["patient_nbr", "diag_1_category", "a1cresult", OUTCOME]
        )
        .groupBy("diag_1_category", "a1cresult")
        .agg(
            expr("count(*) AS n_encounters"),
            count_distinct("patient_nbr").alias("n_patients"),
            F.sum(OUTCOME).alias("n_readmitted"),
        )
        .selectExpr(
            "*",
            "n_readmitted / n_encounters AS readmission_rate",
            "n_encounters / sum(n_encounters) OVER (PARTITION BY diag_1_category) AS category_share",
        )
    )


def estimate_testing_effect(encounters: DataFrame) -> DataFrame:
    """Estimate the readmission odds ratio for tested stays, crude and adjusted for severity and background covariates.

    Stays with identical covariates and outcome are pre-aggregated into frequency weights, so the models
    are fitted on far fewer rows.
    """
    complete_cases = encounters.dropna(
        subset=["a1cresult", "race", "age", *SEVERITY_COVARIATES]
    )
    flagged = complete_cases.withColumn(
        "tested", binarize_label("a1cresult", NOT_TESTED)
    )
    stays = deduplicate_stays(
        with_diagnosis_categories(flagged, ["diag_1"]),
        [*SEVERITY_COVARIATES, *BACKGROUND_COVARIATES, "tested", OUTCOME],
    )
    weighted = materialize(count_copies(stays.drop("encounter_id")))
    controls = fit_features(
        weighted,
        dict.fromkeys(SEVERITY_COVARIATES, Scaling.NONE),
        BACKGROUND_COVARIATES,
        drop_first=True,
    )
    # Put the test indicator last so that it is the column dropped if it is perfectly collinear with the controls.
    design = LogitDesign(
        weighted,
        [*controls, *plain_features(["tested"])],
        OUTCOME,
        weight=COPY_COUNT_COLUMN,
    )
    tested_index = len(design.features) - 1

    def estimate_odds_ratio(candidate_indices: list[int]) -> tuple:
        indices = independent_columns(design.gram, candidate_indices)
        estimate = (
            design.fit(indices).estimates[tested_index]
            if tested_index in indices
            else None
        )
        return estimate.odds if estimate and estimate.is_finite else (None, None, None)

    models = {"crude": [0, tested_index], "adjusted": list(range(tested_index + 1))}
    results = run_concurrently(
        encounters.sparkSession,
        [partial(estimate_odds_ratio, indices) for indices in models.values()],
    )
    return create_literal_df(
        encounters.sparkSession,
        [
            (name, design.n_rows, int(design.gram[0, tested_index]), *result)
            for name, result in zip(models, results)
        ],
        "model_name string, n_rows bigint, n_tested bigint, odds_ratio double, odds_low double, odds_high double",
    )
