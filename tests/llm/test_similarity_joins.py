"""Tests that the Jaccard and embedding similarity joins match a brute-force all-pairs comparison."""

import math
import random

import numpy as np
import pytest

from quadrel.frames import create_literal_df
from quadrel.llm import embedding_dedup, links
from quadrel.llm.batches import lengths_to_offsets
from quadrel.llm.embedding_dedup import find_embedding_duplicates
from quadrel.llm.jaccard_join import JaccardJoin
from quadrel.llm.lsh_forest import LshForest
from tests.llm.support import (
    documents,
    brute_force_jaccard_components,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of borderline near-duplicates, exact duplicates, sliding windows and texts sharing one passage."""
    long_words = generate_text(12, 400).split()
    texts = [
        apply_random_edits(generate_text(10, 120), seed, seed % 4) for seed in range(70)
    ]
    texts += [generate_text(11, 30)] * 60 + [
        generate_text(11, 30).upper().replace(" ", ", ")
    ]
    texts += [" ".join(long_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(13, 60)} {generate_text(100 + seed, 12)}" for seed in range(30)
    ]
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g", "a b", "a b c"]
    return [
        (1_000 + i, text)
        for i, text in enumerate(random.Random(0).sample(texts, len(texts)))
    ]


def brute_force_cosine_components(rows: list[tuple], threshold: float) -> list[tuple]:
    def is_valid(vector, label) -> bool:
        return (
            label is not None
            and any(vector or [])
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    def are_linked(i: int, j: int) -> bool:
        (_, a, label_a), (_, b, label_b) = rows[i], rows[j]
        if not (
            label_a == label_b
            and is_valid(a, label_a)
            and is_valid(b, label_a)
            and len(a) == len(b)
        ):
            return False
        return np.divide(a, math.hypot(*a)) @ np.divide(b, math.hypot(*b)) >= threshold

    components = brute_force_components([row[0] for row in rows], are_linked)
    return [
        (vec_id, n_links, root, vec_id is not None and vec_id == root)
        for vec_id, n_links, root in components
    ]


def test_jaccard_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus() + make_edge_case_documents()
    assert_rows(
        JaccardJoin().classes(documents(spark, rows)),
        brute_force_jaccard_components(rows),
    )


def test_skewed_nodes_are_split_across_tiles_without_missing_or_duplicate_links(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "MAX_BROADCAST_BYTES", -1)
    join = JaccardJoin(threshold=0.7, width=3, block_docs=8)
    rows = make_near_duplicate_corpus()
    assert_rows(
        join.classes(documents(spark, rows)),
        brute_force_jaccard_components(rows, 0.7, 3),
    )


def test_large_near_duplicate_cluster_has_bounded_tile_replication(spark, monkeypatch):
    rows = [
        (seed, apply_random_edits(generate_text(10, 150), seed, 1 + seed % 3))
        for seed in range(900)
    ]
    replica_counts = []
    compare_tiles = links.compare_tiles

    def compare_tiles_spy(vertices, compare):
        replica_counts.append(vertices.selectExpr("sum(size(partners))").first()[0])
        return compare_tiles(vertices, compare)

    monkeypatch.setattr(links, "compare_tiles", compare_tiles_spy)
    assert_rows(
        JaccardJoin().classes(documents(spark, rows)),
        brute_force_jaccard_components(rows),
    )
    assert replica_counts[0] <= 2 * len(rows)


def test_deduplicate_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 100)
    rows = [(5, text), (3, apply_random_edits(text, 1, 1)), (None, text)]
    rows += [(8, "same"), (8, "same"), (8, "other"), (9, None), (10, "")]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*rows[i], "row") for i in (1, 3, 5, 6)],
    )


def test_prefixes_are_shortened_only_enough_to_reach_target_recall():
    forest = LshForest()
    baseline = forest.shorten({0: 1_000}, 0.8, 0.99)
    high_recall = forest.shorten({0: 1_000}, 0.8, 0.9999)
    with_outliers = forest.shorten({0: 900, 100: 100}, 0.8, 0.99)
    assert baseline.tolist() == [forest.depth] * forest.trees
    assert (
        baseline.sum() > high_recall.sum() > with_outliers.sum() == baseline.sum() - 100
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2).shorten({}, 0.5, 0.99)


def test_probe_recall_matches_theoretical_collision_probability():
    forest, n_sets = LshForest(trees=4), 4_000
    sets = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (n_sets, 100), np.uint64)
    )
    labels, steps = forest.signatures(
        sets.ravel(), lengths_to_offsets([100] * n_sets), 0.8
    )
    probe_labels, _ = forest.signatures(
        sets[:, :80].ravel(), lengths_to_offsets([80] * n_sets), 0.8
    )
    for length in (8, 6, 3):
        has_collision = (
            (labels == probe_labels)
            .reshape(n_sets, 4, -1)[:, :, :length]
            .all(axis=2)
            .any(axis=1)
        )
        assert (has_collision == (steps <= 4 * (forest.depth - length))).mean() > 0.999
        assert has_collision.mean() == pytest.approx(
            1 - (1 - 0.8**length) ** 4, abs=0.025
        )


def test_connected_components_of_long_shuffled_path(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (501, 500),
        (501, 500),
    ]
    roots_df = links.connected_components(
        create_literal_df(spark, edges, "vertex long, root long")
    )
    assert_rows(
        roots_df.distinct(), [*((vertex, 0) for vertex in range(1, 200)), (501, 500)]
    )


@pytest.mark.parametrize("block_rows", [4_096, 16])
def test_embedding_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 10)) * np.geomspace(4, 0.5, 10)
    points = centroids[rng.integers(0, 12, 640)] + rng.normal(scale=0.5, size=(640, 10))
    rows = [(i, point.tolist(), int(i % 9 == 0)) for i, point in enumerate(points)]
    rows += [(700 + i, rows[1][1], 0) for i in range(40)]
    rows += [rows[2], (None, rows[3][1], 0), (4, rows[5][1], 0)]
    edge_cases = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    edge_cases += [[1.0, 2.0], [1e300, 2e300], [1e-300], [5.0]]
    rows += [(800 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (900, rows[1][1], None),
        (901, rows[1][1], None),
        (None, [3.0, 1.0, 2.0], 7),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, VECTOR_SCHEMA).repartition(3)
    )
    result_df = find_embedding_duplicates(
        vectors_df, 0.93, within="label", block_rows=block_rows
    )
    assert_rows(result_df, brute_force_cosine_components(rows, 0.93))


def test_cosine_threshold_is_exact_and_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 1), (3, [4.0, -3.000000000001], 2)]
    result_df = find_embedding_duplicates(
        create_literal_df(spark, rows, VECTOR_SCHEMA), 0.8
    )
    assert_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_remaining_dimensions_are_skipped_once_all_pairs_are_pruned():
    leading_dims = np.array([[0.9], [-0.9]])
    suffix_norms = np.full(2, math.sqrt(1 - 0.81))
    result = embedding_dedup._find_pairs_above_threshold(
        [leading_dims, None], [suffix_norms, None], np.arange(2), np.arange(2), 0.93
    )
    assert list(map(len, result)) == [0, 0, 0]
