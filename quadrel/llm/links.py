"""Shared similarity join stages: exact deduplication, tiled comparison, link counts and connected components.

Rows with identical content are collapsed into one *vertex* before comparison, so a group of exact
duplicates costs the same as one row. Vertices are partitioned into *blocks* of bounded size, and each
*tile* (a pair of blocks) is compared by one task. Every pair of vertices belongs to at most one tile.
A tile emits a link count and one spanning edge per vertex rather than the matching pairs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    nullif,
    struct,
)

from quadrel.frames import spread
from quadrel.llm.batches import iter_groups, map_batches
from quadrel.operators.joins import SizedJoinSide
from quadrel.workspace import materialize

# A vertex uses the key of its first row: the id, plus a hash to distinguish rows that share an id.
VERTEX = "struct<id: long, tag: long>"
MAX_BROADCAST_BYTES = 8 << 20

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a tile's rows and the slices of its two blocks, and returns the linked pairs of row indices.
TileComparison = Callable[[pa.RecordBatch, slice, slice], Iterable[Pairs]]

_NO_ID = (1 << 63) - 1


def make_vertex(row_id: Column, tag: Column) -> Column:
    """Build a row's vertex key. Rows with a null id sort last."""
    # Match the stored key type exactly, so joins on the key need no cast and preserve partitioning.
    return struct(coalesce(row_id, lit(_NO_ID)), tag).cast(VERTEX)


def get_row_id(vertex: str) -> Column:
    """Extract the row id from a key built by :func:`make_vertex`."""
    return nullif(col(vertex)["id"], lit(_NO_ID))


def adaptive_join_side(rows: DataFrame) -> SizedJoinSide:
    """Return a join side that is broadcast if small enough, and otherwise uses a shuffle join that splits skewed keys."""
    return SizedJoinSide(rows, MAX_BROADCAST_BYTES)


def collapse_exact_duplicates(
    rows: DataFrame, payload: Sequence[str] = ()
) -> DataFrame:
    """Return one ``vertex`` (the smallest ``row``) per ``content``, with its ``copies`` count and ``payload`` columns."""
    payload_aggs = [first(name).alias(name) for name in payload]
    return rows.groupBy("content").agg(
        F.min("row").alias("vertex"), count("*").alias("copies"), *payload_aggs
    )


def compare_tiles(vertices: DataFrame, compare: TileComparison) -> DataFrame:
    """Compare ``vertices`` tile by tile, returning each linked ``vertex`` with its per-tile ``links`` count and ``root``.

    Each vertex must have ``copies``, a ``block``, a ``partners`` array of blocks to compare its block
    with, and any columns that ``compare`` needs. The partner relation must be symmetric.
    """
    exploded = vertices.withColumn("partner", explode("partners")).drop("partners")
    tiled = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        results = []
        for tile in iter_groups(batches, ["low", "high"]):
            results.append(_link_tile(tile, compare))
            if len(results) == 256:
                yield map(pa.concat_arrays, zip(*results))
                results = []
        if results:
            yield map(pa.concat_arrays, zip(*results))

    partitioned = spread(tiled.drop("partner"), "low", "high").sortWithinPartitions(
        "low", "high", "block"
    )
    return map_batches(
        partitioned, link_tiles, f"vertex {VERTEX}, links long, root {VERTEX}"
    )


def assign_components(rows: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``n_links`` and ``class``, the smallest row key in its connected component.

    Rows with identical ``content`` link to each other, and rows with null content have no links.
    """
    tile_links = materialize(tile_links)
    roots = connected_components(
        tile_links.filter("vertex != root").select("vertex", "root")
    )
    duplicate_links = collapse_exact_duplicates(
        rows.filter("content IS NOT NULL")
    ).selectExpr("vertex", "content", "copies - 1 AS links")
    vertex_records = duplicate_links.unionByName(
        tile_links.drop("root"), allowMissingColumns=True
    )
    vertex_records = vertex_records.unionByName(
        roots, allowMissingColumns=True
    ).groupBy("vertex")
    totals = vertex_records.agg(
        F.max("content").alias("content"),
        F.sum("links").alias("n_links"),
        F.min("root").alias("root"),
    )
    components = totals.filter("n_links > 0").selectExpr(
        "content", "n_links", "coalesce(root, vertex) AS class"
    )
    joined = adaptive_join_side(components).attach_to(
        rows.select("row", "content"), ["content"], "row"
    )
    return joined.selectExpr(
        "row", "coalesce(n_links, 0) AS n_links", "coalesce(class, row) AS class"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``vertex`` to a smaller ``root`` so they point to the component's smallest vertex.

    In each iteration, every vertex takes its smallest root as its parent, and edge endpoints are replaced
    by their parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components").
    The edge count never grows, and a component of size n takes O(log^2 n) iterations.
    The result may contain duplicate edges.
    """
    while True:
        endpoints = edges.selectExpr(
            "stack(2, vertex, root, root, NULL) AS (vertex, root)"
        )
        vertex_states = endpoints.groupBy("vertex").agg(
            F.min("root").alias("parent"),
            expr("min(root) != max(root) OR bool_or(root IS NULL) AS unsettled"),
        )
        parents = adaptive_join_side(
            vertex_states.filter("unsettled AND parent IS NOT NULL").select(
                "vertex", "parent"
            )
        )
        if parents.rows.isEmpty():
            return edges
        # Keep the edge from a vertex to its own parent, and reassign its other edges to that parent.
        reversed_edges = parents.attach_to(edges, ["vertex"], "root").selectExpr(
            "root AS vertex", "if(parent != root, parent, vertex) AS other"
        )
        relabelled_edges = parents.attach_to(
            reversed_edges, ["vertex"], "other"
        ).selectExpr("coalesce(parent, vertex) AS one", "other")
        oriented_edges = relabelled_edges.filter("one != other").selectExpr(
            "greatest(one, other) AS vertex", "least(one, other) AS root"
        )
        edges = materialize(oriented_edges.distinct())


def _link_tile(
    tile: pa.RecordBatch, compare: TileComparison
) -> tuple[pa.Array, pa.Array, pa.Array]:
    n_rows = len(tile)
    vertices = tile["vertex"]
    copies = tile["copies"].to_numpy()
    n_low = int(np.count_nonzero(tile["block"].to_numpy() == tile["low"][0].as_py()))
    block_slices = slice(0, n_low), slice(
        0 if tile["low"][0] == tile["high"][0] else n_low, n_rows
    )
    key_order = np.lexsort([field.to_numpy() for field in reversed(vertices.flatten())])
    rank = np.argsort(key_order)
    link_counts = np.zeros(n_rows, np.int64)
    roots = np.arange(n_rows)
    for left, right in compare(tile, *block_slices):
        left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _union_sets(roots, rank[left], rank[right])
    linked_indices = np.flatnonzero(link_counts)
    return (
        vertices.take(linked_indices),
        pa.array(link_counts[linked_indices]),
        vertices.take(key_order[roots[rank[linked_indices]]]),
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each element to the smallest member of its set."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
