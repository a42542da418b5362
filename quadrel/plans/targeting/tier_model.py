"""Persist the marketing tier model so that new doctors can be assigned a tier without changing existing assignments."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quadrel.frames import create_literal_df
from quadrel.operators.clustering import nearest_segments
from quadrel.operators.encoding import (
    Feature,
    assemble_sparse,
    indicator_feature,
    scaled_feature,
)
from quadrel.sources.stored import publish, read_published
from quadrel.sources.tables import DOCTOR_PROFILE

_POINT_COLUMN = "_point"
_MODEL_SCHEMA = "axis int, column_name string, level string, mean double, deviation double, tier_means array<double>"


@dataclass(frozen=True)
class TierModel:
    """A fitted tier model: ``features`` encode a profile as a vector, and each row of ``centres`` is a tier centroid."""

    features: Sequence[Feature]
    centres: np.ndarray

    def assign(self, doctors: DataFrame) -> DataFrame:
        """Add the nearest ``tier`` and its ``centre_distance``, dropping doctors with null profile fields.

        Unseen categories are encoded as all zeros. Rows are assigned independently, without a
        shuffle. A model fitted on empty input has no tiers and returns an empty DataFrame.
        """
        if not len(self.centres):
            return doctors.filter("false").selectExpr(
                "*", "int(NULL) AS tier", "double(NULL) AS centre_distance"
            )
        vectors_df = assemble_sparse(
            doctors.dropna(subset=list(DOCTOR_PROFILE)), self.features, _POINT_COLUMN
        )
        return nearest_segments(vectors_df, _POINT_COLUMN, self.centres).drop(
            _POINT_COLUMN
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Publish the model to ``root`` as a table with one row per feature, replacing any existing model."""
        feature_rows = [
            (
                index,
                feature.category or feature.name,
                feature.level,
                feature.offset,
                feature.spread,
                tier_means,
            )
            for index, (feature, tier_means) in enumerate(
                zip(self.features, self.centres.T.tolist(), strict=True)
            )
        ]
        publish(create_literal_df(spark, feature_rows, _MODEL_SCHEMA).coalesce(1), root)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Load the most recently saved model from ``root``."""
        feature_rows = sorted(read_published(spark, root).collect())
        features = [
            (
                scaled_feature(column, mean, stddev)
                if level is None
                else indicator_feature(column, level)
            )
            for _, column, level, mean, stddev, _ in feature_rows
        ]
        return cls(features, np.array([row.tier_means for row in feature_rows]).T)
