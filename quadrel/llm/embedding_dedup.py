"""Near-duplicate detection for embeddings using exact cosine similarity with early pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates most
of it in the leading dimensions. Each tile accumulates those dimensions first. The remaining dimensions
contribute at most the product of the two vectors' suffix norms, so rows whose upper bound falls below the
threshold are pruned. Blocks are range-partitioned along the first axis, and block pairs too far apart on it
are skipped. Only pairs that cannot match are pruned, so the result equals an all-pairs comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from quadrel.functions.sql_text import quoted
from quadrel.llm import links
from quadrel.llm.batches import cast_id, map_batches, with_computed_columns
from quadrel.operators.ordering import with_row_number
from quadrel.workspace import materialize

# Well above the rounding error of the rotation, so pruning never drops a true match.
_TOLERANCE = 1e-9
_SUBTILE_ROWS = 512
_DIMENSION_STEPS = 4


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    within: str | None = None,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept`` flag.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, their vectors have
    the same dimension, and they match on the ``within`` column, if given. A row has no links if that column
    is null or its vector is null, empty, all zeros, or contains a null or non-finite element. Each row counts
    as a separate vector, so duplicate rows link to each other. Rows with a null id are never kept.
    ``block_rows`` does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    group = col(quoted(within)) if within else lit(0)
    vector = col(quoted(embedding)).cast("array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = group.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    content_hash = struct(
        xxhash64(group, vector).alias("high"),
        xxhash64(lit(1), vector, group).alias("low"),
    )
    rows = vectors.select(
        links.make_vertex(cast_id(vec_id), xxhash64(group, vector)).alias("row"),
        when(is_valid, content_hash).alias("content"),
        struct(group.alias("value"), size(vector).alias("width")).alias("group"),
        col(quoted(embedding)).alias("vector"),
    )
    valid = rows.filter("content IS NOT NULL")
    axes = compute_principal_axes(valid.select("vector"))
    projected = with_computed_columns(
        valid, partial(_project_on_first_axis, axes), [col("vector")], "leading double"
    )
    vertices = materialize(
        links.collapse_exact_duplicates(projected, ["group", "leading", "vector"]).drop(
            "content"
        )
    )
    blocks = _into_blocks(
        vertices, math.sqrt(2 - 2 * threshold + _TOLERANCE), block_rows
    )
    components = links.assign_components(
        rows, links.compare_tiles(blocks, partial(_compare_tile, axes, threshold))
    )
    return components.select(
        links.get_row_id("row").alias(vec_id),
        "n_links",
        links.get_row_id("class").alias("component_id"),
        coalesce(
            links.get_row_id("row") == links.get_row_id("class"), lit(False)
        ).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the L2-normalised ``vector`` values that have the most common dimension.

    Axes are returned as columns in descending eigenvalue order. The moments are uncentred because only a
    pure rotation preserves cosine similarity.
    """
    most_common = (
        vectors.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common is None:
        return np.eye(1)
    dim = most_common.width

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros((dim, dim))
        for batch in filter(len, batches):
            unit_vectors = _l2_normalise(_matrix(batch["vector"]))
            sums += unit_vectors.T @ unit_vectors
        yield *np.tril_indices(dim), sums[np.tril_indices(dim)]

    partials = map_batches(
        vectors.filter(size("vector") == dim),
        sum_moments,
        "row long, column long, moment double",
    )
    totals = partials.groupBy("row", "column").sum("moment").toArrow()
    rows, columns, sums = (column.to_numpy() for column in totals.columns)
    lower_triangle = np.zeros((dim, dim))
    lower_triangle[rows, columns] = sums
    return np.ascontiguousarray(np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1])


def _into_blocks(vertices: DataFrame, max_gap: float, block_rows: int) -> DataFrame:
    """Partition each group into blocks along the first axis, and pair blocks at most ``max_gap`` apart on it."""
    ranked = with_row_number(vertices, ["group", "leading", "vertex"], "rank")
    ranked = ranked.withColumn("part", expr(f"(rank - 1) DIV {block_rows:d}"))
    block_stats = (
        F.min("rank").alias("block"),
        F.min("leading").alias("least"),
        F.max("leading").alias("most"),
    )
    blocks = ranked.groupBy("group", "part").agg(*block_stats)
    # This window processes only one row per block.
    group_window = Window.partitionBy("group")
    parts = blocks.withColumn(
        "parts",
        sequence(F.min("part").over(group_window), F.max("part").over(group_window)),
    )
    candidates = parts.selectExpr(
        "group", "struct(part, block, least, most) AS own", "explode(parts) AS part"
    )
    block_pairs = candidates.join(blocks, ["group", "part"]).filter(
        expr("greatest(least - own.most, own.least - most)") <= max_gap
    )
    partners = block_pairs.groupBy("group", "own.part", "own.block").agg(
        collect_list("block").alias("partners")
    )
    return ranked.join(partners, ["group", "part"]).select(
        "vertex", "copies", "vector", "block", "partners"
    )


def _compare_tile(
    axes: np.ndarray, threshold: float, tile: pa.RecordBatch, left: slice, right: slice
) -> Iterator[links.Pairs]:
    vectors = _matrix(tile["vector"])
    dim = vectors.shape[1]
    rotated = (
        _l2_normalise(vectors) @ axes if dim == len(axes) else _l2_normalise(vectors)
    )
    dim_chunks = np.array_split(rotated, min(dim, _DIMENSION_STEPS), axis=1)
    squared_norms = np.stack(
        [np.einsum("ij,ij->i", chunk, chunk) for chunk in dim_chunks]
    )
    suffix_norms = [
        np.sqrt(squared_norms[step + 1 :].sum(axis=0))
        for step in range(len(dim_chunks))
    ]
    for row_start in range(left.start, left.stop, _SUBTILE_ROWS):
        for column_start in range(
            max(row_start, right.start), right.stop, _SUBTILE_ROWS
        ):
            rows = np.arange(row_start, min(row_start + _SUBTILE_ROWS, left.stop))
            columns = np.arange(
                column_start, min(column_start + _SUBTILE_ROWS, right.stop)
            )
            src, dst, cosines = _find_pairs_above_threshold(
                dim_chunks, suffix_norms, rows, columns, threshold - _TOLERANCE
            )
            # Recompute borderline similarities from the unrotated vectors.
            borderline = np.flatnonzero(cosines < threshold + _TOLERANCE)
            for indices in np.array_split(
                borderline, 1 + len(borderline) // _SUBTILE_ROWS
            ):
                cosines[indices] = _cosine_similarities(
                    vectors[src[indices]], vectors[dst[indices]]
                )
            yield src[cosines >= threshold], dst[cosines >= threshold]


def _find_pairs_above_threshold(
    dim_chunks: list[np.ndarray],
    suffix_norms: list[np.ndarray],
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and dot products of pairs with row < column and a dot product of at least ``threshold``."""
    scores = np.where(rows[:, None] < columns, 0.0, -np.inf)
    for chunk, norms in zip(dim_chunks, suffix_norms):
        scores += chunk[rows] @ chunk[columns].T
        is_candidate = scores + np.outer(norms[rows], norms[columns]) >= threshold
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        scores = scores[row_mask][:, column_mask]
        if not len(rows):
            break
    row_indices, column_indices = np.nonzero(scores >= threshold)
    return (
        rows[row_indices],
        columns[column_indices],
        scores[row_indices, column_indices],
    )


def _project_on_first_axis(axes: np.ndarray, vectors: pa.Array) -> tuple:
    """Project normalised vectors onto the first axis. Dimension mismatches get 0, so their tiles are never pruned."""
    has_same_dim = pc.list_value_length(vectors).to_numpy() == len(axes)
    coordinates = np.zeros(len(vectors))
    if has_same_dim.any():
        coordinates[has_same_dim] = (
            _l2_normalise(_matrix(vectors.filter(has_same_dim))) @ axes[:, 0]
        )
    return (coordinates,)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as rows, each scaled by a power of two to avoid overflow or underflow on squaring."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
