"""Approximate per-point silhouette scores using Euclidean distance, in time linear in the row count.

MLlib's evaluator uses squared Euclidean distance, which gives a different metric, and the exact score
requires all pairwise distances. This module partitions the space into k-means cells and summarises each
group's points in a cell by their count and per-dimension mean and variance. These moments give a point's
exact mean squared distance to those points, and a second-order approximation of its mean distance.
The result is exact for groups whose points all lie in different cells.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, least, lit, pmod, xxhash64

from quadrel.functions.sql_text import quoted
from quadrel.functions.vectors import vector_entries
from quadrel.operators.matrix import iter_row_slices
from quadrel.workspace import materialize

CELL = "_cell"


def with_cells(points: DataFrame, point: str, n_cells: int = 64) -> DataFrame:
    """Fit k-means on all vectors in ``point`` and add each row's cell. More cells give more accurate silhouettes."""
    kmeans = KMeans(
        featuresCol=point,
        predictionCol=CELL,
        k=n_cells,
        maxIter=3,
        seed=0,
        solver="row",
    )
    return kmeans.fit(points).transform(points)


def with_silhouettes(
    points: DataFrame,
    point: str,
    group_col: str,
    output_col: str,
    max_moments: int = 1 << 20,
) -> DataFrame:
    """Add each point's silhouette score for the grouping in ``group_col`` as ``output_col``.

    ``points`` must come from :func:`with_cells`. The score is 0 for a singleton group, and null if there
    is only one group. At most ``max_moments`` (mean, variance) pairs are broadcast at once; beyond that,
    the groups are processed in multiple passes.
    """
    group_hash = xxhash64(quoted(group_col))
    entries = points.select(
        group_hash.alias("group_no"), CELL, vector_entries(point).alias("entries")
    )
    # Add a sentinel entry at axis -1 to every point to count the points.
    exploded = entries.selectExpr(
        "group_no", CELL, "inline(entries || array(struct(-1 AS axis, 1D AS value)))"
    )
    sums = F.sum("value").alias("total"), F.sum(col("value") * col("value")).alias(
        "squares"
    )
    moments = materialize(exploded.groupBy("group_no", CELL, "axis").agg(*sums))

    n_passes = max(1, math.ceil(moments.count() / max_moments))
    scored = points.withColumns(
        dict.fromkeys(["_inside", "_outside"], lit(None).cast("double"))
    )
    for pass_idx in range(n_passes):
        moments_batch = moments.filter(
            pmod("group_no", lit(n_passes)) == pass_idx
        ).toArrow()
        if len(moments_batch):
            distances = _mean_distances(
                points, moments_batch, vector_entries(point), group_hash
            )
            scored = (materialize(scored) if pass_idx else scored).withColumn(
                "_found", distances
            )
            min_distances = {
                f"_{field}": least(f"_{field}", f"_found.{field}")
                for field in ("inside", "outside")
            }
            scored = scored.withColumns(min_distances).drop("_found")
    silhouette = "if(_outside IS NULL, NULL, coalesce(try_divide(_outside - _inside, greatest(_outside, _inside)), 0))"
    return scored.withColumn(output_col, expr(silhouette)).drop("_inside", "_outside")


class _GroupMoments:
    """Moments for a batch of groups. A *part* is the set of points in one (group, cell) pair."""

    def __init__(
        self,
        groups: np.ndarray,
        cells: np.ndarray,
        axes: np.ndarray,
        sums: np.ndarray,
        sum_squares: np.ndarray,
    ):
        parts, part_indices = np.unique(
            np.column_stack([groups, cells]), axis=0, return_inverse=True
        )
        self._part_groups, self._part_cells = parts.T
        self._groups, self._first_parts = np.unique(
            self._part_groups, return_index=True
        )
        self._sizes = np.bincount(part_indices, sums * (axes < 0))
        means = sums / self._sizes[part_indices] * (axes >= 0)
        variances = np.maximum(
            sum_squares / self._sizes[part_indices] - means**2, 0
        ) * (axes >= 0)
        self._square_norms = np.bincount(part_indices, means**2 + variances)
        self._spread_at_origin = np.bincount(
            part_indices, 4 * means**2 * variances + 2 * variances**2
        )
        self._moments = axes, part_indices, means, variances

    def mean_distances(
        self, entries: pa.Array, groups: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return each point's mean distance to the rest of its group and to the nearest other group (inf if none)."""
        blocks = iter_row_slices(len(entries), max(len(self._sizes), 1_024))
        return np.hstack(
            [
                self._of_block(entries[block], groups[block, None], cells[block, None])
                for block in blocks
            ]
        )

    def _of_block(
        self, entries: pa.Array, groups: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        points, means, variances = self._on_used_axes(entries)
        sq_dist_mean = (
            (points**2).sum(axis=1, keepdims=True)
            - 2 * points @ means
            + self._square_norms
        )
        sq_dist_var = (
            4 * (points**2 @ variances - 2 * points @ (means * variances))
            + self._spread_at_origin
        )
        n_others = self._sizes - (
            (groups == self._part_groups) & (cells == self._part_cells)
        )
        sq_dist_mean = np.maximum(
            sq_dist_mean * self._sizes / np.maximum(n_others, 1), 0
        )
        # Model the squared distance X as log-normal with this mean and variance, and take E[sqrt(X)].
        relative_var = (
            np.maximum(sq_dist_var, 0)
            * (n_others > 1)
            / np.maximum(sq_dist_mean**2, 1e-300)
        )
        totals = np.add.reduceat(
            n_others * np.sqrt(sq_dist_mean) / (1 + relative_var) ** 0.125,
            self._first_parts,
            axis=1,
        )
        counts = np.add.reduceat(n_others, self._first_parts, axis=1)
        distances = np.where(counts > 0, totals / np.maximum(counts, 1), np.inf)
        is_own_group = groups == self._groups
        return np.stack(
            [
                distances.min(axis=1, where=mask, initial=np.inf)
                for mask in (is_own_group, ~is_own_group)
            ]
        )

    def _on_used_axes(
        self, entries: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Densify the points (as rows) and part means and variances (as columns) over only the axes the points use."""
        point_axes, values = (field.to_numpy() for field in entries.flatten().flatten())
        used_axes, col_indices = np.unique(point_axes, return_inverse=True)
        points = np.zeros((len(entries), len(used_axes)))
        points[
            np.repeat(np.arange(len(entries)), np.diff(entries.offsets)), col_indices
        ] = values
        axes, part_indices, *moments = (
            column[np.isin(self._moments[0], used_axes)] for column in self._moments
        )
        dense = np.zeros((2, len(used_axes), len(self._sizes)))
        dense[:, np.searchsorted(used_axes, axes), part_indices] = moments
        return points, *dense


def _mean_distances(
    points: DataFrame, moments: pa.Table, entries: Column, group_hash: Column
) -> Column:
    broadcast_moments = points.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in moments.columns]
    )

    @arrow_udf("inside double, outside double")
    def compute_distances(
        vectors: pa.Array, groups: pa.Array, cells: pa.Array
    ) -> pa.Array:
        distances = _GroupMoments(*broadcast_moments.value).mean_distances(
            vectors, groups.to_numpy(), cells.to_numpy()
        )
        columns = [pa.array(values, mask=np.isinf(values)) for values in distances]
        return pa.StructArray.from_arrays(columns, ["inside", "outside"])

    return compute_distances.asNondeterministic()(entries, group_hash, CELL)
