"""Analyse prescribing outcomes at the level of individual drug offers."""

import numpy as np
from pyspark.sql import DataFrame

from quadrel.frames import create_literal_df
from quadrel.operators.constraints import COPY_COUNT_COLUMN, count_copies
from quadrel.operators.encoding import plain_features
from quadrel.operators.logit import LogitDesign
from quadrel.plans.targeting.doctor_features import was_prescribed
from quadrel.workspace import materialize


def get_labelled_offers(prescriptions: DataFrame) -> DataFrame:
    """Keep offers where ``prescribed`` is exactly ``Yes`` or ``No`` and encode it as a 0/1 ``outcome`` column."""
    return prescriptions.filter("prescribed IN ('Yes', 'No')").withColumn(
        "outcome", was_prescribed()
    )


def fit_prescribing_curve(
    prescriptions: DataFrame, column: str, n_points: int = 100
) -> DataFrame:
    """Predict prescription probability on a uniform grid over the column's range; empty if there is no finite fit."""
    spark = prescriptions.sparkSession
    counts = materialize(
        count_copies(
            get_labelled_offers(prescriptions).select(column, "outcome").dropna()
        )
    )
    model = LogitDesign(
        counts, plain_features([column]), "outcome", weight=COPY_COUNT_COLUMN
    ).fit()
    grid = []
    if model.is_finite and len(model.estimates) == 2:
        grid = np.linspace(
            *counts.selectExpr(f"min({column})", f"max({column})").first(), n_points
        ).tolist()
    grid_df = create_literal_df(spark, enumerate(grid), f"grid_no int, {column} double")
    return grid_df.withColumn("probability", model.probability()).withColumnRenamed(
        column, f"grid_{column}"
    )
