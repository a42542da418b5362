"""Exact k-nearest neighbour search within groups.

To avoid a cross join, a group's queries and items are co-located in a tile and compared with one matrix
product, and only each query's nearest items are emitted. For a large group, both sides are split into
blocks, producing many tiles of bounded size that are distributed across the cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import DoubleType, StructField, StructType

from quadrel.frames import spread
from quadrel.functions.sql_text import quoted, struct_sql
from quadrel.operators.joins import SizedJoinSide
from quadrel.operators.matrix import arrow_to_matrix, iter_row_slices
from quadrel.operators.ordering import top_n_per_group

BLOCK_ROWS = 4_096

# Far above the relative error of a dot product, so candidate selection cannot miss a true neighbour.
_CANDIDATE_TOLERANCE = 1e-11
_SMALL_TILE_ITEMS = 64

_TILE_KEYS = ("owner", "query_block", "item_block")


def knn_search(
    queries: DataFrame,
    items: DataFrame,
    group: str,
    query_id: str,
    item_id: str,
    vector: str = "embedding",
    k: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's ``k`` nearest items in its group by squared Euclidean distance, in double precision.

    Vectors must be finite and of equal dimension. ``item_id`` must be an integer column; ties go to the
    smaller ID. A query that appears in several groups is ranked across all of them. The result has the
    non-vector columns of both inputs, plus ``squared_distance`` and ``neighbour_rank``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_struct = struct_sql(name for name in queries.columns if name != vector)
    item_struct = struct_sql(
        name for name in items.columns if name not in (group, vector)
    )
    query_df = queries.selectExpr(
        f"{quoted(group)} AS owner",
        f"{quoted(vector)} AS vector",
        f"{query_struct} AS fields",
    )
    item_df = items.selectExpr(
        f"{quoted(group)} AS owner",
        f"{quoted(vector)} AS vector",
        f"{item_struct} AS fields",
    )
    schema = StructType(
        [
            StructField("query", query_df.schema["fields"].dataType),
            StructField("item", item_df.schema["fields"].dataType),
            StructField("squared_distance", DoubleType()),
        ]
    ).toNullable()
    tiled_df = _partition_into_tiles(query_df, item_df, query_id, item_id, block_rows)
    tile_top_k_df = tiled_df.mapInArrow(
        partial(_search_tiles, item_id=item_id, k=k), schema
    )
    candidates_df = tile_top_k_df.selectExpr("query.*", "item.*", "squared_distance")
    return top_n_per_group(
        candidates_df, [query_id], ["squared_distance", item_id], k, "neighbour_rank"
    )


def _partition_into_tiles(
    query_df: DataFrame,
    item_df: DataFrame,
    query_id: str,
    item_id: str,
    block_rows: int,
) -> DataFrame:
    """Partition queries and items by tile, with each tile's queries sorted directly before its items.

    Each row has a ``vector`` and either a ``query`` or an ``item``. A tile pairs one query block with one
    item block from the same group (``owner``). Most groups have one block of each.
    """
    membership_df = query_df.selectExpr("owner", "true AS is_query").union(
        item_df.selectExpr("owner", "false")
    )
    block_counts_df = membership_df.groupBy("owner").agg(
        expr(f"ceil(count_if(is_query) / {block_rows:d}) AS query_blocks"),
        expr(f"ceil(count_if(NOT is_query) / {block_rows:d}) AS item_blocks"),
    )
    large_groups = SizedJoinSide(
        block_counts_df.filter("query_blocks > 1 OR item_blocks > 1")
    )

    def assign_tiles(
        df: DataFrame, row_id: str, side: str, other_side: str
    ) -> DataFrame:
        keyed_df = df.withColumn("row_id", col("fields")[row_id])
        return large_groups.attach_to(keyed_df, ["owner"], "row_id").selectExpr(
            "owner",
            f"pmod(xxhash64(row_id), greatest({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block",
            "vector",
            f"fields AS {side}",
        )

    queries = assign_tiles(query_df, query_id, "query", "item")
    items = assign_tiles(item_df, item_id, "item", "query")
    combined_df = queries.unionByName(items, allowMissingColumns=True).filter(
        "owner IS NOT NULL"
    )
    return spread(combined_df, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, isnull("query")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], item_id: str, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest items for each query in each tile."""
    for batch in _align_batches_to_tiles(batches):
        vectors, ids = (
            arrow_to_matrix(batch["vector"]),
            batch["item"].field(item_id).fill_null(0).to_numpy(),
        )
        candidates = [
            _find_candidate_pairs(vectors, ids, queries, items, k)
            for queries, items in _get_tile_slices(batch)
        ]
        if candidates:
            query_idx, item_idx, distances = _select_top_k_pairs(
                vectors, ids, *map(np.concatenate, zip(*candidates)), k
            )
            top_k = {
                "query": batch["query"].take(query_idx),
                "item": batch["item"].take(item_idx),
                "squared_distance": distances,
            }
            yield pa.record_batch(top_k)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(combined)[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in _TILE_KEYS
    ]
    return np.flatnonzero(np.append(True, np.any(changes, axis=0)))


def _get_tile_slices(batch: pa.RecordBatch) -> list[tuple[slice, slice]]:
    """Return the query slice and item slice of each tile that has both queries and items."""
    starts = _find_tile_starts(batch)
    splits = starts + np.add.reduceat(
        batch["query"].is_valid().to_numpy(zero_copy_only=False), starts
    )
    bounds = zip(
        starts.tolist(), splits.tolist(), [*starts[1:].tolist(), batch.num_rows]
    )
    return [
        (slice(start, split), slice(split, end))
        for start, split, end in bounds
        if start < split < end
    ]


def _find_candidate_pairs(
    vectors: np.ndarray, ids: np.ndarray, query_slice: slice, item_slice: slice, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query and item row indices of the pairs in a tile that may be among a query's ``k`` nearest."""
    items = vectors[item_slice]
    eligible_idx = (
        _limit_duplicate_vectors(items, ids[item_slice], k)
        if len(items) > _SMALL_TILE_ITEMS
        else np.arange(len(items))
    )
    query_idx, item_idx = _prefilter_pairs(vectors[query_slice], items[eligible_idx], k)
    return query_slice.start + query_idx, item_slice.start + eligible_idx[item_idx]


def _select_top_k_pairs(
    vectors: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    item_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return each query's ``k`` nearest candidates and their exact distances, computed from vector differences."""
    diffs = (
        vectors[query_idx[chunk]] - vectors[item_idx[chunk]]
        for chunk in iter_row_slices(len(query_idx), vectors.shape[1])
    )
    distances = np.concatenate([np.square(diff).sum(axis=1) for diff in diffs])
    order = np.lexsort((ids[item_idx], distances, query_idx))
    top_k_idx = order[_index_within_group(query_idx[order]) < k]
    return query_idx[top_k_idx], item_idx[top_k_idx], distances[top_k_idx]


def _prefilter_pairs(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score pairs with a matrix product and return the indices of each query's top ``k``, allowing for rounding."""
    if len(queries) * len(items) <= _SMALL_TILE_ITEMS or len(items) <= k:
        return np.divmod(np.arange(len(queries) * len(items)), len(items))
    half_sq_norms = np.square(items).sum(axis=1) / 2
    tolerance = _CANDIDATE_TOLERANCE * (
        half_sq_norms.max() + np.square(queries).sum(axis=1)
    )
    flat_idx = []
    for chunk in iter_row_slices(len(queries), len(items)):
        scores = queries[chunk] @ items.T
        scores -= half_sq_norms
        kth_best = (
            scores.max(axis=1) if k == 1 else np.partition(scores, -k, axis=1)[:, -k]
        )
        flat_idx.append(
            np.flatnonzero(scores >= (kth_best - tolerance[chunk])[:, None])
            + chunk.start * len(items)
        )
    return np.divmod(np.concatenate(flat_idx), len(items))


def _limit_duplicate_vectors(items: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest IDs per distinct vector; other duplicates cannot be in the top ``k``."""
    _, unique_idx = np.unique(
        items.view(f"V{items.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, unique_idx))
    return order[_index_within_group(unique_idx[order]) < k]


def _index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
