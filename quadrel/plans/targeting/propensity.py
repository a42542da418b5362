"""High-prescriber propensity models that share one train/test split and feature encoding."""

from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from quadrel.frames import create_literal_df
from quadrel.functions.keys import is_held_out
from quadrel.functions.numbers import predicted_class
from quadrel.operators import evaluation
from quadrel.operators.classifiers import (
    BoostedTrees,
    TreeTrainingSet,
    balanced_weight,
    fit_balanced_logistic,
)
from quadrel.operators.encoding import Feature, Scaling, assemble_sparse, fit_features
from quadrel.operators.selection import anova_f_scores, select_k_best
from quadrel.plans.targeting.doctor_features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from quadrel.session import run_concurrently
from quadrel.sources.stored import publish
from quadrel.workspace import materialize

TEST_SHARE = 0.3
N_SELECTED_FEATURES = 15
TUNED_TREE_PARAMS = {"n_trees": 20, "depth": 2}
DEFAULT_TREE_PARAMS = {"n_trees": 100, "depth": 3}

METADATA_COLUMNS = ("doctor_id", "is_test", LABEL)
_METADATA_SCHEMA = f"doctor_id bigint, is_test boolean, {LABEL} int"


class Propensity:
    """Train and evaluate propensity models on the rows of a doctor feature table that have no nulls.

    The encoding is fitted on the training set only. If that set lacks a class, no model can be fitted and
    model results are empty. Trees are trained using ``n_partitions`` partitions, by default one per core.
    """

    def __init__(self, feature_table: DataFrame, n_partitions: int | None = None):
        self._partitions = n_partitions
        self.spark = feature_table.sparkSession
        self.doctors = feature_table.dropna().withColumn(
            "is_test", is_held_out("doctor_id", TEST_SHARE)
        )
        self._train = self.doctors.filter("NOT is_test")
        scaling_by_column = dict.fromkeys(NUMERIC_FEATURES, Scaling.STANDARD)
        fit_encoding = partial(
            fit_features, self._train, scaling_by_column, CATEGORICAL_FEATURES
        )
        count_classes = self.doctors.groupBy("is_test", LABEL).count().collect
        self.features, class_counts = run_concurrently(
            self.spark, [fit_encoding, count_classes]
        )
        self.train_sizes = {
            label: count for is_test, label, count in class_counts if not is_test
        }
        self.test_sizes = {
            label: count for is_test, label, count in class_counts if is_test
        }
        self.can_fit = len(self.train_sizes) == 2

    def vectors(self) -> DataFrame:
        """Encode each doctor as a sparse ``features`` vector, with the ordered feature names in its metadata."""
        encoded_df = assemble_sparse(self.doctors, self.features).select(
            *METADATA_COLUMNS, "features"
        )
        return encoded_df if self.train_sizes else encoded_df.limit(0)

    def selection(self) -> DataFrame:
        """Return each feature's ANOVA F-score on the training set and whether it was selected."""
        feature_scores = zip(self.features, self._f_scores) if self.train_sizes else []
        rows = [
            (feature.name, score, feature in self._selected)
            for feature, score in feature_scores
        ]
        return create_literal_df(
            self.spark, rows, "feature string, f_score double, is_selected boolean"
        )

    def logistic_scores(self) -> DataFrame:
        """Score every doctor with a class-balanced, regularised logistic regression on the selected features."""
        if not self.can_fit:
            return self._no_rows(
                f"{_METADATA_SCHEMA}, class_weight double, probability double, predicted int"
            )
        probability = fit_balanced_logistic(
            self._train, self._selected, LABEL, self.train_sizes
        ).probability()
        weight = when(~col("is_test"), balanced_weight(LABEL, self.train_sizes))
        scored_df = self.doctors.select(
            *METADATA_COLUMNS,
            weight.alias("class_weight"),
            probability.alias("probability"),
        )
        return scored_df.withColumn("predicted", predicted_class("probability"))

    def boosted_scores(self, **settings: int) -> DataFrame:
        """Score every doctor with boosted trees on all features. ``settings`` override the tuned hyperparameters."""
        if not self.can_fit:
            return self._no_rows(
                f"{_METADATA_SCHEMA}, probability double, predicted int"
            )
        scored_df = self._boost(**settings).score(self.doctors, "probability")
        return scored_df.select(
            *METADATA_COLUMNS,
            "probability",
            predicted_class("probability").alias("predicted"),
        )

    def importances(self, count: int) -> DataFrame:
        """Return the tuned boosted model's top ``count`` features, ranked by gain importance."""
        top_features = self._boost().importances()[:count] if self.can_fit else []
        rows = [
            (rank, *feature_importance)
            for rank, feature_importance in enumerate(top_features, 1)
        ]
        return create_literal_df(
            self.spark, rows, "importance_rank int, feature string, importance double"
        )

    def tree_sweep(self, tree_counts: Sequence[int]) -> DataFrame:
        """Compute test accuracy for each tree count from a single fit and a single scoring pass."""
        schema = "n_trees int, n_train bigint, n_test bigint, n_correct bigint, accuracy double"
        if not self.can_fit:
            return self._no_rows(schema)
        probability_columns = {count: f"chance_{count}" for count in tree_counts}
        scored_df = self._boost(n_trees=max(tree_counts)).score_prefixes(
            self.doctors.filter("is_test"), probability_columns
        )
        correct_counts = scored_df.agg(
            *[
                count_if(predicted_class(name) == col(LABEL))
                for name in probability_columns.values()
            ]
        ).first()
        n_train = sum(self.train_sizes.values())
        n_test = sum(self.test_sizes.values())
        rows = [
            (
                n_trees,
                n_train,
                n_test,
                n_correct,
                n_correct / n_test if n_test else None,
            )
            for n_trees, n_correct in zip(probability_columns, correct_counts)
        ]
        return create_literal_df(self.spark, rows, schema)

    def compare_models(self, output_root: str) -> DataFrame:
        """Rank the candidate models by test AUC and publish their per-class metrics as ``class_reports``."""
        test_scores = materialize(self._held_out_scores())
        counts = evaluation.confusion_counts(
            test_scores, ["model_name"], LABEL, "probability"
        )
        publish(
            evaluation.classification_report(counts, ["model_name"]),
            f"{output_root}/class_reports",
        )
        ranking = evaluation.compare_models(
            test_scores, "model_name", LABEL, "probability"
        )
        return ranking.withColumnRenamed("n_rows", "n_test")

    def _held_out_scores(self) -> DataFrame:
        """Fit the three candidate models concurrently and return their test set probabilities."""
        if not self.can_fit or len(self.test_sizes) < 2:
            return self._no_rows(f"model_name string, {LABEL} int, probability double")
        candidates = {
            "logistic": self.logistic_scores,
            "boosted": self.boosted_scores,
            "boosted_untuned": partial(self.boosted_scores, **DEFAULT_TREE_PARAMS),
        }
        test_score_dfs = [
            scores.filter("is_test").select(
                lit(name).alias("model_name"), LABEL, "probability"
            )
            for name, scores in zip(
                candidates, run_concurrently(self.spark, candidates.values())
            )
        ]
        return reduce(DataFrame.union, test_score_dfs)

    def _boost(self, **settings: int) -> BoostedTrees:
        return self._tree_examples.boost(**{**TUNED_TREE_PARAMS, **settings})

    @cached_property
    def _tree_examples(self) -> TreeTrainingSet:
        return TreeTrainingSet(
            self._train, self.features, LABEL, "doctor_id", self._partitions
        )

    @cached_property
    def _f_scores(self) -> list[float | None]:
        return anova_f_scores(self._train, self.features, LABEL)

    @cached_property
    def _selected(self) -> list[Feature]:
        return select_k_best(self.features, self._f_scores, N_SELECTED_FEATURES)

    def _no_rows(self, schema: str) -> DataFrame:
        return create_literal_df(self.spark, [], schema)
