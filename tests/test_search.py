"""Test chunking and nearest-neighbour search against brute-force reference implementations."""

import sys

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as some

from quadrel.frames import create_literal_df
from quadrel.operators import chunking
from quadrel.operators.cell_search import approx_nearest
from quadrel.operators.chunking import chunk_text
from quadrel.operators.neighbours import knn_search
from tests.support import slow
from tests.support.compare import assert_rows


def make_chunks(spark, texts, size, overlap):
    return chunk_text(
        create_literal_df(spark, enumerate(texts), "id int, text string"),
        "text",
        size,
        overlap,
    )


def vectors(spark, id_column, points, owners=None):
    rows = zip(range(len(points)), owners or [""] * len(points), points.tolist())
    return create_literal_df(
        spark, rows, f"{id_column} bigint, owner string, embedding array<float>"
    )


def test_chunks_overlap_by_whole_lines_and_long_lines_are_not_split(spark):
    chunks_df = make_chunks(
        spark, ["aaa\nbbb\nccc", "x" * 20, " \n\xa0", "", None], size=7, overlap=3
    )
    assert_rows(chunks_df, [(0, 0, "aaa\nbbb"), (0, 1, "bbb\nccc"), (1, 0, "x" * 20)])
    with pytest.raises(ValueError, match="overlap"):
        make_chunks(spark, [], size=5, overlap=5)


def test_multi_megabyte_text_is_chunked_without_truncation(spark):
    text = "\n".join(
        f"line {line_number} " + "x" * (line_number % 97)
        for line_number in range(200_000)
    )
    expected = [(0, *chunk) for chunk in enumerate(slow.chunks(text))]
    assert_rows(make_chunks(spark, [text], size=1000, overlap=200), expected)


def test_chunking_keeps_worker_memory_bounded(spark, monkeypatch):
    original_line_spans = chunking._line_spans

    def count_allocated_blocks_per_span(*args):
        return (str(sys.getallocatedblocks()) for _ in original_line_spans(*args))

    monkeypatch.setattr(chunking, "_line_spans", count_allocated_blocks_per_span)
    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        r"repeat(rpad(id, 99, 'x') || '\n', 100) AS text"
    )
    allocations_df = chunk_text(texts_df, "text", size=100, overlap=0).selectExpr(
        "bigint(chunk_text) AS n"
    )
    n_chunks, max_allocation_delta = allocations_df.selectExpr(
        "count(*)", "max(n) - min(n)"
    ).first()
    assert n_chunks == 200_000 and max_allocation_delta < 20_000


def test_chunks_align_with_source_rows_in_large_batch(spark):
    texts = [
        f"line of text {key}\n" * (key % 7 * 3_000) if key % 5 else None
        for key in range(60)
    ]
    expected = [
        (key, *chunk)
        for key, text in enumerate(texts)
        for chunk in enumerate(slow.chunks(text or ""))
    ]
    assert_rows(make_chunks(spark, texts, size=1000, overlap=200), expected)


def test_chunking_replaces_invalid_utf8_bytes(spark):
    # The corrupted text is synthetic test data.
    assert_rows(
        chunk_text(spark.sql("SELECT string(X'61FF62') AS text"), "text"),
        [(0, "a\ufffdb")],
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@for_all(
    some.lists(some.text("ab \n\r\xa0\U0001f3ac", min_size=20), min_size=20),
    some.integers(6, 14),
    some.integers(0, 5),
)
def test_chunking_matches_reference_for_arbitrary_text(spark, texts, size, overlap):
    expected = [
        (key, *chunk)
        for key, text in enumerate(texts)
        for chunk in enumerate(slow.chunks(text, size, overlap))
    ]
    assert_rows(make_chunks(spark, texts, size, overlap), expected)


@pytest.fixture(params=[9, 10_000], ids="{} rows a batch".format)
def arrow_batches(spark, request):
    """Set an Arrow batch size that either splits nearly every tile or fits all rows in one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("arrow_batches")
@pytest.mark.parametrize("block_rows", [7, 150, 4096])
@pytest.mark.parametrize("k", [1, 3])
def test_knn_search_is_exact_for_any_block_size(spark, k, block_rows):
    # A coarse grid far from the origin produces many duplicates and ties that dot products lack the precision to resolve.
    rng = np.random.default_rng(0)
    queries, items = (
        rng.integers(0, 4, (size, 4)) + [1e7, 0, -1e7, 0] for size in (200, 400)
    )
    query_owners = ["crowded"] * 195 + ["few", "few", "one", "no items", None]
    item_owners = ["one", "few", "few", "no queries", None] + ["crowded"] * 395
    expected = []
    for query_id, owner in enumerate(query_owners):
        candidate_ids = [
            item_id
            for item_id, item_owner in enumerate(item_owners)
            if item_owner == owner and owner
        ]
        nearest = sorted(
            (float(np.square(queries[query_id] - items[item_id]).sum()), item_id)
            for item_id in candidate_ids
        )[:k]
        expected += [
            (query_id, owner, item_id, distance, rank)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    queries_df = vectors(spark, "q", queries, query_owners)
    items_df = vectors(spark, "i", items, item_owners)
    assert_rows(
        knn_search(queries_df, items_df, "owner", "q", "i", k=k, block_rows=block_rows),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("shape", ["clustered", "noise", "mostly copies"])
@pytest.mark.parametrize(("options", "share"), [({}, 0.9), ({"reach": 1.0}, 1.0)])
def test_approximate_search_adapts_to_data_distribution(spark, shape, options, share):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 1, (5000, 16))
    if shape == "clustered":
        points += rng.normal(0, 3, (40, 16))[rng.integers(0, 40, len(points))]
    if shape == "mostly copies":
        points[::2] = points[0]
    queries, items = np.split(points.astype(np.float32).astype(float), [1000])
    neighbours_df = approx_nearest(
        vectors(spark, "q", queries), vectors(spark, "i", items), "q", "i", **options
    )
    query_ids, item_ids, distances = map(
        np.array, zip(*sorted(neighbours_df.collect()))
    )
    min_distances = np.array(
        [np.square(items - point).sum(axis=1).min() for point in queries]
    )
    assert query_ids.tolist() == list(range(len(queries)))
    np.testing.assert_allclose(
        distances, np.square(queries - items[item_ids]).sum(axis=1)
    )
    assert (distances <= 1.1 * min_distances).mean() >= share


def test_approximate_search_handles_single_distinct_vector(spark):
    neighbours_df = approx_nearest(
        vectors(spark, "q", np.eye(2)), vectors(spark, "i", np.zeros((3, 2))), "q", "i"
    )
    assert_rows(neighbours_df, [(0, 0, 1.0), (1, 0, 1.0)])
