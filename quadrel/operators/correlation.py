"""Pairwise Pearson correlations, computed in one scan."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from quadrel.frames import create_literal_df
from quadrel.functions.sql_text import quoted

_MOMENTS_SCHEMA = "pair bigint, n bigint, mean_x double, mean_y double, xx double, yy double, xy double"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are finite.

    The result is null if either column is constant on those rows, a case in which Spark's ``corr`` fails.
    Each partition emits only one row of moments per column pair.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    doubles_df = df.selectExpr(
        *[f"double({quoted(name)}) AS x{index}" for index, name in enumerate(columns)]
    )
    corr_df = _pooled_correlations(
        doubles_df.mapInArrow(
            partial(_compute_partition_moments, pairs=pairs), _MOMENTS_SCHEMA
        )
    )

    ordered_pairs = {
        (pair_id, columns[a], columns[b])
        for pair_id, pair in enumerate(pairs)
        for a, b in (pair, pair[::-1])
    }
    pairs_df = create_literal_df(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair bigint, column_a string, column_b string",
    )
    return pairs_df.join(broadcast(corr_df), "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "if(column_a = column_b, signum(correlation), correlation) AS correlation",
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], pairs: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's count, means and centred sums of products for each column pair.

    Values are shifted by the pair's first point before summing. This keeps the sums numerically stable
    for values far from zero, and exactly zero for a constant column.
    """
    origins, sums = {}, np.zeros((len(pairs), 3, 3))
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        for pair_id, (a, b) in enumerate(pairs):
            points = values[[a, b]].compress(is_finite[a] & is_finite[b], axis=1)
            if points.size:
                origin = origins.setdefault(pair_id, points[:, 0].copy())
                terms = np.vstack([np.ones(points.shape[1]), points - origin[:, None]])
                sums[pair_id] += terms @ terms.T

    moments = []
    for pair_id, origin in origins.items():
        n = sums[pair_id, 0, 0]
        totals = sums[pair_id, 0, 1:]
        mean_x, mean_y = origin + totals / n
        (xx, xy), (_, yy) = sums[pair_id, 1:, 1:] - np.outer(totals, totals / n)
        moments.append(
            {
                "pair": pair_id,
                "n": int(n),
                "mean_x": mean_x,
                "mean_y": mean_y,
                "xx": xx,
                "yy": yy,
                "xy": xy,
            }
        )
    if moments:
        yield pa.RecordBatch.from_pylist(moments)


def _pooled_correlations(moments_df: DataFrame) -> DataFrame:
    """Compute each pair's ``n_pairs`` and ``correlation`` by pooling within- and between-partition covariance."""
    pair_window = Window.partitionBy("pair")
    mean_offsets = {
        f"d{axis}": col(mean)
        - F.sum(col("n") * col(mean)).over(pair_window) / F.sum("n").over(pair_window)
        for axis, mean in (("x", "mean_x"), ("y", "mean_y"))
    }
    has_variance = "(max(xx) > 0 OR min(mean_x) < max(mean_x)) AND (max(yy) > 0 OR min(mean_y) < max(mean_y))"
    coefficient = "sum(xy + n * dx * dy) / sqrt(sum(xx + n * dx * dx)) / sqrt(sum(yy + n * dy * dy))"
    return (
        moments_df.withColumns(mean_offsets)
        .groupBy("pair")
        .agg(
            F.sum("n").alias("n_pairs"),
            expr(
                f"CASE WHEN {has_variance} THEN greatest(-1, least(1, {coefficient})) END AS correlation"
            ),
        )
    )
