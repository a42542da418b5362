"""Approximate nearest neighbour search over a whole table, using an inverted file (IVF) index.

The n items are partitioned into about sqrt(n) k-means cells, so a query is compared with about as many
centroids as there are items in a cell. Each query first probes its nearest cell. The best distance found
there is an upper bound for any better item, and so determines which other cells to probe.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, sqrt, struct

from quadrel.operators.matrix import arrow_to_matrix, iter_row_slices, squared_distances
from quadrel.operators.neighbours import knn_search
from quadrel.operators.training import repartition_deterministically
from quadrel.workspace import materialize


def approx_nearest(
    queries: DataFrame,
    items: DataFrame,
    query_id: str,
    item_id: str,
    vector: str = "embedding",
    approx_factor: float = 1.1,
    reach: float = 0.3,
) -> DataFrame:
    """Return each query's approximate nearest item and its exact ``squared_distance``.

    Vectors must be finite and have the same dimension. An item counts as better if its squared distance is
    smaller by a factor of more than ``approx_factor``. A cell is probed if its boundary is closer than ``reach``
    times the distance of such an item. With ``reach=1`` no better item is missed. In high dimensions a neighbour
    rarely lies directly across a boundary, so a much smaller ``reach`` still gives near-perfect recall.
    """
    distinct_items = repartition_deterministically(
        items.groupBy(vector).agg(F.min(item_id).alias(item_id)), item_id
    )
    centroids = queries.sparkSession.sparkContext.broadcast(
        _fit_centres(distinct_items, vector)
    )
    indexed_items = materialize(
        distinct_items.withColumn("cell", explode(_assign_cells(vector, centroids)))
    )
    non_empty_cells = np.array(
        sorted(row.cell for row in indexed_items.select("cell").distinct().collect()),
        np.int32,
    )

    def search_cells(query_df: DataFrame, radius: Column | None) -> DataFrame:
        probes = query_df.select(
            query_id,
            vector,
            explode(_assign_cells(vector, centroids, non_empty_cells, radius)).alias(
                "cell"
            ),
        )
        matches = knn_search(
            materialize(probes), indexed_items, "cell", query_id, item_id, vector
        )
        return matches.select(query_id, item_id, "squared_distance")

    query_df = materialize(queries.select(query_id, vector))
    nearest_cell_matches = materialize(search_cells(query_df, radius=None))
    other_cell_matches = search_cells(
        query_df.join(nearest_cell_matches, query_id),
        reach * sqrt(col("squared_distance") / approx_factor),
    )
    best_matches = (
        nearest_cell_matches.union(other_cell_matches)
        .groupBy(query_id)
        .agg(F.min(struct("squared_distance", item_id)).alias("best"))
    )
    return best_matches.select(
        query_id, col("best")[item_id].alias(item_id), "best.squared_distance"
    )


def _fit_centres(items: DataFrame, vector: str) -> np.ndarray:
    n_items = items.count()
    if n_items < 2:
        # MLlib's KMeans requires k >= 2.
        return np.array([row[0] for row in items.select(vector).collect()])
    kmeans = KMeans(
        k=math.isqrt(n_items) + 1, initMode="random", maxIter=5, seed=0, solver="block"
    )
    return np.array(
        kmeans.fit(
            items.select(array_to_vector(col(vector)).alias("features"))
        ).clusterCenters()
    )


def _assign_cells(
    vector: str,
    centroids: Broadcast,
    candidate_cells: np.ndarray | None = None,
    radius: Column | None = None,
) -> Column:
    """Return each vector's nearest cell id or, given a ``radius``, the ids of other cells with a boundary within it."""
    cell_ids = (
        np.arange(len(centroids.value), dtype=np.int32)
        if candidate_cells is None
        else candidate_cells
    )
    nearest_only = radius is None

    def select_cells(
        points: np.ndarray, radii: np.ndarray, candidates: np.ndarray
    ) -> list[np.ndarray]:
        distances = squared_distances(points, candidates)
        nearest = distances.argmin(axis=1)
        if nearest_only:
            return list(cell_ids[nearest, None])
        # The boundary between two cells is the hyperplane halfway between their centroids.
        boundary_scales = 2 * np.sqrt(
            squared_distances(candidates[nearest], candidates)
        )
        within_radius = (
            distances - distances.min(axis=1, keepdims=True)
            < boundary_scales * radii[:, None]
        )
        within_radius[np.arange(len(nearest)), nearest] = False
        return [cell_ids[mask] for mask in within_radius]

    @arrow_udf("array<int>")
    def select_cells_udf(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        if not len(cell_ids):
            return pa.array([[]] * len(vectors), pa.list_(pa.int32()))
        points = arrow_to_matrix(vectors)
        candidates = centroids.value[cell_ids]
        assignments = []
        for row_slice in iter_row_slices(len(points), len(cell_ids)):
            assignments += select_cells(
                points[row_slice], radii[row_slice].to_numpy(), candidates
            )
        return pa.array(assignments, pa.list_(pa.int32()))

    return select_cells_udf(vector, lit(0.0) if nearest_only else radius)
