"""End-to-end readmission study: cleaning, encoding, splitting, fitting, feature selection, scoring and evaluation."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.keys import is_held_out
from quadrel.functions.numbers import predicted_class
from quadrel.operators import evaluation
from quadrel.operators.collinearity import inflation_table
from quadrel.operators.constraints import COPY_COUNT_COLUMN
from quadrel.operators.logit import (
    LogitDesign,
    LogitModel,
    backward_eliminate,
    build_coefficient_table,
)
from quadrel.operators.profiling import null_counts
from quadrel.plans.readmission.cohort import Cohort, read_export
from quadrel.plans.readmission.features import DIAGNOSIS_CATEGORIES, encode_cohort
from quadrel.plans.readmission.stays import OUTCOME, TEST_FRACTION
from quadrel.sources.stored import publish_all
from quadrel.workspace import materialize


@dataclass(frozen=True)
class Study:
    """A fitted readmission study, with methods that return its result tables."""

    cohort: Cohort
    members: DataFrame
    design: LogitDesign
    model: LogitModel

    @cached_property
    def predictions(self) -> DataFrame:
        """The train/test flag, outcome, readmission probability and predicted class for each cohort stay."""
        scored = self.members.select(
            "encounter_id",
            "is_test",
            OUTCOME,
            self.model.probability().alias("probability"),
        )
        return materialize(scored).withColumn(
            "predicted", predicted_class("probability")
        )

    def coefficients(self) -> DataFrame:
        """Return the final coefficients with standard errors, significance tests and variance inflation factors."""
        spark = self.members.sparkSession
        selected_indices = list(self.model.estimates)
        features = [self.design.features[index] for index in selected_indices[1:]]
        vifs = inflation_table(
            spark,
            features,
            self.design.gram[np.ix_(selected_indices[1:], selected_indices[1:])],
        )
        estimates = build_coefficient_table(
            spark, self.design, self.model, selected_indices
        )
        return estimates.join(vifs.withColumnRenamed("feature", "term"), "term", "left")

    def metrics(self) -> DataFrame:
        """Return confusion counts, accuracy, precision, recall, F1 and two AUCs for the training and test sets.

        ``roc_auc`` is computed from the probabilities and ``label_auc`` from the binary predictions.
        """
        counts = evaluation.confusion_and_auc(self._thresholds, ["is_test"])
        label_auc = """(try_divide(true_positives, true_positives + false_negatives)
            + try_divide(true_negatives, true_negatives + false_positives)) / 2 AS label_auc"""
        return evaluation.binary_metrics(
            counts, ["is_test"], keep=[*counts.columns[1:], label_auc]
        )

    def test_roc_curve(self) -> DataFrame:
        """Return the test set's true and false positive rates at every distinct probability threshold."""
        return evaluation.roc_curve(self._thresholds.filter("is_test"), [])

    def test_precision_recall_curve(self) -> DataFrame:
        """Return the test set's precision and recall at every distinct probability threshold."""
        return evaluation.pr_curve(self._thresholds.filter("is_test"), [])

    def reports(self) -> dict[str, DataFrame]:
        """Return all result tables except the predictions, keyed by name."""
        return {
            "nulls": null_counts(
                self.cohort.stays.drop(*DIAGNOSIS_CATEGORIES), weight=COPY_COUNT_COLUMN
            ),
            "funnel": self.cohort.funnel(),
            "coefficients": self.coefficients(),
            "metrics": self.metrics(),
            "test_roc_curve": self.test_roc_curve(),
            "test_precision_recall_curve": self.test_precision_recall_curve(),
        }

    @cached_property
    def _thresholds(self) -> DataFrame:
        return evaluation.threshold_counts(
            self.predictions, ["is_test"], OUTCOME, "probability"
        )


def fit_study(encounters: DataFrame, alpha: float = 0.05) -> Study:
    """Fit on the training set, using backward elimination until all remaining features are significant at ``alpha``."""
    cohort, features = encode_cohort(encounters)
    members = cohort.members().withColumn(
        "is_test", is_held_out("encounter_id", TEST_FRACTION)
    )
    design = LogitDesign(members.filter("NOT is_test"), features, OUTCOME)
    model, _ = backward_eliminate(design, alpha)
    return Study(cohort, members, design, model)


def run_study_on_export(
    spark: SparkSession, csv_dir: str, output_root: str, multi_line: bool = True
) -> DataFrame:
    """Run the study on a CSV export, publish its reports under ``output_root``, and return its predictions."""
    study = fit_study(read_export(spark, csv_dir, multi_line))
    publish_all(study.reports(), output_root)
    return study.predictions
