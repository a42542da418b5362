"""Doctor segmentation: k-means marketing tiers, tier profiles, silhouette scores and a 2D PCA projection."""

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, lit

from quadrel.frames import create_literal_df
from quadrel.functions.aggregates import most_frequent, fraction_equal
from quadrel.functions.sql_text import literal
from quadrel.operators import clustering
from quadrel.operators.encoding import (
    MAX_MATRIX_FEATURES,
    Scaling,
    assemble_sparse,
    fit_features,
    validate_feature_count,
)
from quadrel.operators.silhouette import with_cells, with_silhouettes
from quadrel.operators.training import repartition_deterministically
from quadrel.plans.targeting.doctor_features import (
    PROFILE_CATEGORICAL_COLUMNS,
    PROFILE_NUMERIC_COLUMNS,
)
from quadrel.plans.targeting.tier_model import TierModel
from quadrel.session import run_concurrently

# Ordered by ascending mean prescription volume.
TIER_DESCRIPTIONS = {0: "conservative", 1: "balanced", 2: "potential", 3: "high volume"}

_POINT_COLUMN = "point"
_TIER_SELECTION_SCHEMA = (
    "n_tiers int, doctor_id bigint, tier int, silhouette double, is_best boolean"
)


class Segmentation:
    """Cluster registered doctors on standardised and one-hot encoded features, dropping rows with nulls.

    Training uses ``n_partitions`` partitions, by default one per core. The ``max_features`` limit applies only to PCA.
    """

    def __init__(
        self,
        register: DataFrame,
        n_partitions: int | None = None,
        max_features: int = MAX_MATRIX_FEATURES,
    ):
        self._partitions = n_partitions
        self._max_features = max_features
        self.spark = register.sparkSession
        self._doctors = register.dropna()
        scaling_by_column = dict.fromkeys(PROFILE_NUMERIC_COLUMNS, Scaling.STANDARD)
        fit_encoding = partial(
            fit_features, self._doctors, scaling_by_column, PROFILE_CATEGORICAL_COLUMNS
        )
        self.features, self.n_doctors = run_concurrently(
            self.spark, [fit_encoding, self._doctors.count]
        )

    def tiers(self, n_tiers: int = len(TIER_DESCRIPTIONS), seed: int = 42) -> DataFrame:
        """Add each doctor's k-means ``tier`` (numbered by ascending mean volume) and ``centre_distance``."""
        return self.fit_tiers(n_tiers, seed)[0]

    def fit_tiers(
        self, n_tiers: int = len(TIER_DESCRIPTIONS), seed: int = 42
    ) -> tuple[DataFrame, TierModel]:
        """Return the :meth:`tiers` assignments and the fitted model for assigning new doctors."""
        if not self.n_doctors:
            model = TierModel(self.features, np.empty((0, len(self.features))))
            return model.assign(self._doctors), model
        vectors_df = self._points
        n_features = len(self.features)
        segments = clustering.kmeans_segments(
            vectors_df,
            _POINT_COLUMN,
            n_features,
            "doctor_id",
            "prescription_volume",
            n_tiers,
            seed,
        )
        return segments.rows.drop(_POINT_COLUMN), TierModel(
            self.features, segments.centres
        )

    def compare_tier_counts(self, tier_counts: Sequence[int]) -> DataFrame:
        """Return cluster assignments and the mean silhouette score for each tier count, flagging the best count."""
        vectors_df = self._points
        if clustering.count_distinct_points(vectors_df, _POINT_COLUMN) <= max(
            tier_counts
        ):
            return create_literal_df(self.spark, [], _TIER_SELECTION_SCHEMA)
        fit_tasks = [
            partial(clustering.fit_kmeans, vectors_df, _POINT_COLUMN, k)
            for k in tier_counts
        ]
        vectors_with_cells, *models = run_concurrently(
            self.spark, [partial(with_cells, vectors_df, _POINT_COLUMN), *fit_tasks]
        )

        def compute_mean_silhouette(model: KMeansModel) -> float:
            clustered_df = clustering.assign_clusters(
                vectors_with_cells, _POINT_COLUMN, model, "tier"
            )
            return (
                with_silhouettes(clustered_df, _POINT_COLUMN, "tier", "silhouette")
                .agg(avg("silhouette"))
                .first()[0]
            )

        scores = dict(
            zip(
                tier_counts,
                run_concurrently(
                    self.spark,
                    [partial(compute_mean_silhouette, model) for model in models],
                ),
            )
        )
        for k, model in zip(tier_counts, models):
            vectors_df = clustering.assign_clusters(
                vectors_df, _POINT_COLUMN, model, f"tier_of_{k}"
            )
        best_k = min(scores, key=lambda k: (-scores[k], k))
        stack_args = ", ".join(
            f"{k}, doctor_id, tier_of_{k}, {literal(scores[k])}, {k == best_k}"
            for k in scores
        )
        return vectors_df.selectExpr(
            f"stack({len(scores)}, {stack_args}) AS (n_tiers, doctor_id, tier, silhouette, is_best)"
        )

    def silhouette_by(self, group_column: str) -> DataFrame:
        """Group doctors by a string column and return each group's size and mean silhouette score."""
        if not self.n_doctors:
            return create_literal_df(
                self.spark,
                [],
                f"{group_column} string, n_doctors bigint, silhouette double",
            )
        scored_df = with_silhouettes(
            with_cells(self._points, _POINT_COLUMN),
            _POINT_COLUMN,
            group_column,
            "silhouette",
        )
        return scored_df.groupBy(group_column).agg(
            expr("count(*) AS n_doctors"), avg("silhouette").alias("silhouette")
        )

    def projection(self) -> DataFrame:
        """Project each doctor onto the first two principal components."""
        return self._points.select("doctor_id", *self._components(self._points))

    def tier_map(self) -> DataFrame:
        """Return :meth:`projection` with each doctor's tier, for a scatter plot of tier separation."""
        tiered_df, components = run_concurrently(
            self.spark, [self.tiers, partial(self._components, self._points)]
        )
        return assemble_sparse(tiered_df, self.features, _POINT_COLUMN).select(
            "doctor_id", "tier", *components
        )

    def _components(self, vectors_df: DataFrame) -> list[Column]:
        validate_feature_count(self.features, self._max_features)
        pc1 = pc2 = lit(0.0)
        if self.n_doctors > 1:
            means = [feature.mean for feature in self.features]
            pc1, pc2 = clustering.principal_components(
                vectors_df, _POINT_COLUMN, means, k=2
            )
        return [pc1.alias("pc1"), pc2.alias("pc2")]

    @cached_property
    def _points(self) -> DataFrame:
        return repartition_deterministically(
            assemble_sparse(self._doctors, self.features, _POINT_COLUMN),
            "doctor_id",
            self._partitions,
        )


def tier_profiles(tiered_df: DataFrame) -> DataFrame:
    """Summarise each tier's size, attribute means, engagement rates and most common specialty."""
    return tiered_df.groupBy("tier").agg(
        expr("count(*) AS n_doctors"),
        avg("years_experience").alias("avg_experience"),
        avg("prescription_volume").alias("avg_volume"),
        avg("drug_price_sensitivity").alias("avg_price_sensitivity"),
        avg("trust_in_pharma").alias("avg_trust"),
        fraction_equal("practice_location", "Urban").alias("urban_ratio"),
        fraction_equal("hospital_affiliation", "Yes").alias("hospital_ratio"),
        fraction_equal("received_sample", "Yes").alias("sample_ratio"),
        fraction_equal("attended_drug_seminar", "Yes").alias("seminar_ratio"),
        most_frequent("specialty").alias("top_specialty"),
    )
