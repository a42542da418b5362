"""K-means segments and principal components of a column of sparse or dense vectors, fitted with MLlib."""

import operator
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    rint,
    sqrt,
    struct,
    transform,
    when,
)

from quadrel.functions.codes import recode_values
from quadrel.functions.sketches import distinct_sketch, estimate_distinct_count
from quadrel.functions.sql_text import literals
from quadrel.functions.vectors import vector_entries

# Points have unit scale, so centres that move less than this reassign well under 1% of them.
CENTRE_TOLERANCE = 0.005
MAX_ITERATIONS = 300
MAX_ATTEMPTS = 5
# Distances are quantised to this step before comparison, so floating-point error does not break ties.
_DISTANCE_STEP = 1e-10


class Segments(NamedTuple):
    """The clustered ``rows`` and their ``centres``, one centroid per tier in tier order."""

    rows: DataFrame
    centres: np.ndarray


def count_distinct_points(points: DataFrame, point: str) -> int:
    """Estimate the distinct point count with a sketch. Exact at cardinalities low enough to limit the cluster count."""
    entries_df = points.select(vector_entries(point).alias("entries"))
    return entries_df.agg(estimate_distinct_count(distinct_sketch("entries"))).first()[
        0
    ]


def fit_kmeans(points: DataFrame, point: str, k: int, seed: int = 42) -> KMeansModel:
    """Fit ``k`` clusters, or one per distinct point if there are fewer. Retry if too few clusters are non-empty."""
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            featuresCol=point,
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt * k,
            tol=CENTRE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            solver="row",
        ).fit(points)
        n_non_empty = np.count_nonzero(model.summary.clusterSizes)
        if n_non_empty == k or n_non_empty == count_distinct_points(points, point):
            return model
    raise ArithmeticError(f"k-means left a cluster empty in {MAX_ATTEMPTS} attempts")


def assign_clusters(
    points: DataFrame, point: str, model: KMeansModel, output_col: str
) -> DataFrame:
    """Add the index of each point's nearest centroid as ``output_col``."""
    return model.transform(points, {model.predictionCol: output_col})


def kmeans_segments(
    points: DataFrame,
    point: str,
    n_features: int,
    key_col: str,
    order_by: str,
    k: int,
    seed: int = 42,
) -> Segments:
    """Cluster the points, adding each row's ``tier`` and its ``centre_distance`` from the tier's centroid.

    Cluster IDs are arbitrary, so tiers are numbered by the ascending mean of ``order_by``, then by
    their smallest key. This keeps tier numbers stable across runs.
    """
    clustered_df = assign_clusters(
        points, point, fit_kmeans(points, point, k, seed), "_cluster"
    )
    # Add a sentinel entry at axis -1 to every row to get cluster-level statistics from the same aggregation.
    entries = concat(
        vector_entries(point), expr("array(struct(-1 AS axis, 1D AS value))")
    )
    long_df = clustered_df.select(
        "_cluster",
        col(order_by).alias("level"),
        col(key_col).alias("key"),
        inline(entries),
    )
    stats = (
        long_df.groupBy("_cluster", "axis")
        .agg(F.sum("value"), avg("level"), F.min("key"))
        .collect()
    )
    ranking = sorted(
        (mean, min_key, cluster)
        for cluster, axis, _, mean, min_key in stats
        if axis == -1
    )
    tier_by_cluster = {cluster: tier for tier, (*_, cluster) in enumerate(ranking)}
    totals = np.zeros((len(tier_by_cluster), n_features + 1))
    for cluster, axis, total, *_ in stats:
        totals[tier_by_cluster[cluster], axis] = total

    distance = lit(None)
    centres = totals[:, :-1] / totals[:, -1:]
    for tier, centre in enumerate(centres):
        distance = when(col("tier") == tier, _distance(point, centre)).otherwise(
            distance
        )
    tiered_df = clustered_df.withColumn(
        "tier", recode_values("_cluster", tier_by_cluster)
    )
    return Segments(
        tiered_df.withColumn("centre_distance", distance).drop("_cluster"), centres
    )


def nearest_segments(points: DataFrame, point: str, centres: np.ndarray) -> DataFrame:
    """Add the ``tier`` and ``centre_distance`` of each point's nearest centroid. Ties go to the lower tier."""

    def build_candidate(distance: Column, tier: Column) -> Column:
        quantised = rint(distance / _DISTANCE_STEP)
        return struct(
            quantised.alias("_steps"),
            tier.alias("tier"),
            distance.alias("centre_distance"),
        )

    distances = array(*(_distance(point, centre) for centre in centres))
    return points.select(
        "*", inline(array(array_min(transform(distances, build_candidate))))
    ).drop("_steps")


def principal_components(
    points: DataFrame, point: str, means: list[float], k: int
) -> list[Column]:
    """Fit PCA and return expressions for a point's centred projections onto the top ``k`` components.

    Requires at least two points. A component's sign is arbitrary, so its largest loading is made positive.
    """
    projections = []
    for component in PCA(k=k, inputCol=point).fit(points).pc.toArray().T:
        loadings = component * np.sign(component[np.abs(component).argmax()])
        projections.append(
            _sum_over_entries(point, loadings, operator.mul) - float(loadings @ means)
        )
    return projections


def _distance(point: str, centre: np.ndarray) -> Column:
    stored_sq_dist = _sum_over_entries(
        point, centre, lambda value, mean: (value - mean) * (value - mean)
    )
    # Both sums run in axis order, so they cancel exactly if the centroid is zero outside the stored axes.
    implicit_sq_dist = float(np.cumsum(centre**2)[-1]) - _sum_over_entries(
        point, centre, lambda _, mean: mean * mean
    )
    return sqrt(stored_sq_dist + greatest(implicit_sq_dist, lit(0.0)))


def _sum_over_entries(
    point: str, dense: np.ndarray, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term_fn(value, dense[axis])`` over the stored entries of a vector."""
    dense_array = expr(f"array({literals(dense.tolist())})")
    return aggregate(
        vector_entries(point),
        lit(0.0),
        lambda acc, entry: acc + term_fn(entry["value"], dense_array[entry["axis"]]),
    )
