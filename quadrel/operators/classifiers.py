"""Binary classifiers: class-balanced logistic regression and MLlib gradient-boosted trees."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from quadrel.functions.codes import recode_values
from quadrel.functions.numbers import linear_score, logistic
from quadrel.operators.encoding import Feature, assemble_sparse
from quadrel.operators.logit import LogitDesign, LogitModel
from quadrel.operators.training import repartition_deterministically

_VECTOR_COLUMN = "_vector"


def balanced_weight(label: str, class_sizes: Mapping[int, int]) -> Column:
    """Return a sample weight that gives every class the same total weight: n_rows / (n_classes * class_size)."""
    n_rows = sum(class_sizes.values())
    return recode_values(
        label,
        {
            value: n_rows / (len(class_sizes) * size)
            for value, size in class_sizes.items()
        },
    )


def fit_balanced_logistic(
    train_df: DataFrame,
    features: Sequence[Feature],
    label: str,
    class_sizes: Mapping[int, int],
    penalty: float = 1.0,
) -> LogitModel:
    """Fit a class-balanced logistic regression. The ridge penalty allows collinear features."""
    weighted_df = train_df.withColumn("_weight", balanced_weight(label, class_sizes))
    return LogitDesign(weighted_df, features, label, "_weight", penalty).fit(
        range(len(features) + 1)
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted tree model with logistic loss, and its input features."""

    model: GBTClassificationModel
    features: Sequence[Feature]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of class 1 as column ``output_col``."""
        output_params = {
            self.model.probabilityCol: output_col,
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        scored_df = self.model.transform(
            _assemble_tree_features(df, self.features), output_params
        )
        return scored_df.withColumn(
            output_col, vector_to_array(scored_df[output_col])[1]
        ).drop(_VECTOR_COLUMN)

    def score_prefixes(
        self, df: DataFrame, output_cols: Mapping[int, str]
    ) -> DataFrame:
        """Add staged predictions: the probability of class 1 from the first n trees, as column ``output_cols[n]``.

        Boosting never updates earlier trees, so this is equivalent to stopping training after n iterations.
        """
        tree_cols = [f"_tree_{i}" for i in range(max(output_cols))]
        scored_df = _assemble_tree_features(df, self.features)
        for tree_col, tree in zip(tree_cols, self.model.trees):
            scored_df = (
                tree.setFeaturesCol(_VECTOR_COLUMN)
                .setPredictionCol(tree_col)
                .transform(scored_df)
            )
        # MLlib's margin is half the log odds.
        terms = [
            (tree_col, 2 * weight)
            for tree_col, weight in zip(tree_cols, self.model.treeWeights)
        ]
        probabilities = {
            name: logistic(linear_score(0.0, terms[:n_trees]))
            for n_trees, name in output_cols.items()
        }
        return scored_df.withColumns(probabilities).drop(_VECTOR_COLUMN, *tree_cols)

    def importances(self) -> list[tuple[str, float]]:
        """Return normalised impurity-based feature importances in descending order, with ties sorted by name."""
        named_importances = zip(
            (feature.name for feature in self.features),
            self.model.featureImportances.toArray().tolist(),
        )
        return sorted(named_importances, key=lambda pair: (-pair[1], pair[0]))


class TreeTrainingSet:
    """Training data prepared once and reused across boosted tree fits. ``key`` uniquely identifies each row."""

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[Feature],
        label: str,
        key: str,
        partitions: int | None = None,
    ):
        self._features = features
        self._label = label
        self._examples = repartition_deterministically(
            _assemble_tree_features(train_df, features).select(
                key, label, _VECTOR_COLUMN
            ),
            key,
            partitions,
        )

    def boost(
        self, n_trees: int, depth: int, learning_rate: float = 0.1, seed: int = 42
    ) -> BoostedTrees:
        """Fit gradient-boosted trees. MLlib truncates the growing lineage by checkpointing to the shared folder."""
        classifier = GBTClassifier(
            featuresCol=_VECTOR_COLUMN,
            labelCol=self._label,
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=learning_rate,
            seed=seed,
        )
        return BoostedTrees(classifier.fit(self._examples), self._features)


def _assemble_tree_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    # Single precision masks rounding noise from distributed sums, which could otherwise change a tree split.
    return assemble_sparse(df, features, _VECTOR_COLUMN, precision="float")
