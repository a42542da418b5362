"""Test likelihood-ratio importance weights and weighted resampling."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrel.frames import create_literal_df
from quadrel.llm.importance import (
    ImportanceModel,
    find_best_sample_size,
    fit_importance_model,
    hashed_features,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_rows


def extract_ngrams(text: str) -> list:
    tokens = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@\[-`{-\x7f]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_match_smoothed_ngram_likelihood_ratio(spark):
    texts = [
        "the cat sat.",
        "the dog sat, the cat ran",
        "BUY!! NOW!! the",
        "long-words ééééééééé ééééééééè",
    ]
    rows = list(enumerate(texts))
    model = fit_importance_model(
        documents(spark, rows[:2]), documents(spark, rows), smoothing=0.5
    )
    target_counts, raw_counts = (
        Counter(feature for text in corpus for feature in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(feature) -> float:
        epsilon = 0.5 / target_counts.total()
        return math.log(
            (target_counts[feature] / target_counts.total() + epsilon)
            / (raw_counts[feature] / raw_counts.total() + epsilon)
        )

    expected = [
        (doc_id, len(extract_ngrams(text)), sum(map(log_ratio, extract_ngrams(text))))
        for doc_id, text in rows
    ]
    assert_rows(
        model.weigh(documents(spark, rows)).select(
            "doc_id", "n_features", "log_weight"
        ),
        expected,
    )


def test_selects_documents_similar_to_target(spark):
    high_quality = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(200)]
    # Deliberately corrupted texts.
    low_quality = [
        (doc_id, generate_text(doc_id, 150).upper().replace(" ", "!! "))
        for doc_id in range(200, 260)
    ]
    docs = documents(spark, high_quality + low_quality)
    resampled_df = fit_importance_model(
        documents(spark, high_quality[:60]), docs
    ).resample(docs, k=200)
    assert sorted(row.doc_id for row in resampled_df.collect() if row.selected) == list(
        range(200)
    )


def test_sampling_is_proportional_to_weights_and_independent_of_partitioning(spark):
    log_ratios = np.zeros(1_024)
    log_ratios[hashed_features(pa.array(["heavy"]), 1_024)[0]] = math.log(3)
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )

    def sample_ids(df, seed: int) -> set[int]:
        ranked_df = ImportanceModel(log_ratios).resample(df, 1_000, seed)
        return {row.doc_id for row in ranked_df.filter("selected").collect()}

    selected_ids = sample_ids(docs, seed=1)
    assert len(selected_ids) == 1_000 and sum(
        doc_id % 2 == 0 for doc_id in selected_ids
    ) == pytest.approx(750, abs=45)
    assert (
        selected_ids
        == sample_ids(docs.repartition(7), seed=1)
        != sample_ids(docs, seed=2)
    )


def test_length_normalisation_prefers_quality_over_length(spark):
    log_ratios = np.zeros(1_024)
    log_ratios[hashed_features(pa.array(["good"]), 1_024)[0]] = 1
    docs = documents(spark, [(1, "good " * 9), (2, "good or not " * 90), (3, "")])
    model = ImportanceModel(log_ratios)
    assert model.resample(docs, 1).filter("selected").first().doc_id == 2
    assert (
        model.resample(docs, 1, common_length=256).filter("selected").first().doc_id
        == 1
    )


@pytest.mark.parametrize(
    ("gains", "size"),
    [
        ([(2, 4), (4, -1), (6, 4), (12, -1), (15, -1)], 11),
        (
            [
                (2, 1),
                (4, -1),
                (6, 1),
                (9, -1),
                (9, -1),
                (10, 1),
                (11, None),
                (None, 9),
                (99, 9),
            ],
            8,
        ),
        ([(2, 1), (4, -1), (6, 1)], 20),
        ([(1, -2), (6, 1)], 0),
        ([(2, 1), (19, -1), (20, -1)], None),
        ([], None),
    ],
)
def test_best_sample_size_is_largest_with_max_cumulative_gain(spark, gains, size):
    columns = (
        "id AS doc_id",
        "id AS rank",
        "int(id != 19) AS n_features",
        "id = 20 AS ruled_out",
    )
    ranked_df = spark.range(1, 21).selectExpr(*columns)
    assert (
        find_best_sample_size(
            ranked_df, create_literal_df(spark, gains, "doc_id long, gain int")
        )
        == size
    )


def test_edge_case_rows_are_ranked_and_empty_target_gives_uniform_weights(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    results = (
        fit_importance_model(documents(spark, []), docs)
        .resample(docs, k=1_000)
        .collect()
    )
    assert sorted(row["rank"] for row in results) == list(range(1, len(rows) + 1))
    expected = [
        (doc_id, len(extract_ngrams(text or "")), 0.0, bool(extract_ngrams(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(
        [(row.doc_id, row.n_features, row.log_weight, row.selected) for row in results],
        expected,
    )


def test_excludes_documents_with_words_specific_to_unwanted_examples(spark):
    # The toxic words are synthetic placeholders.
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 150)} zzgrunt {generate_text(-doc_id, 150)} zzsnarl",
        )
        for doc_id in range(200, 260)
    ]
    clean = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(200)]
    docs = documents(spark, clean + toxic)
    model = fit_importance_model(
        documents(spark, clean[:100]), docs, unwanted=documents(spark, toxic[:30])
    )
    resampled_df = model.resample(docs, k=260).select("doc_id", "ruled_out", "selected")
    assert_rows(
        resampled_df, [(doc_id, doc_id >= 200, doc_id < 200) for doc_id in range(260)]
    )
    assert not any(
        row.ruled_out
        for row in model.weigh(documents(spark, make_edge_case_documents())).collect()
    )


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [generate_text(seed, 300) for seed in range(100, 140)]]
)
def test_blocklist_is_empty_when_unwanted_examples_have_no_distinctive_words(
    spark, texts
):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(100)]
    )
    model = fit_importance_model(
        docs, docs, unwanted=documents(spark, list(enumerate(texts)))
    )
    assert len(model.telltales.hashes) == 0


def test_rare_but_significant_unwanted_word_is_blocklisted(spark):
    # The toxic words are synthetic. One appears in 0.15% of the examples; another is too rare to be significant.
    toxic_word_expr = (
        "CASE WHEN id < 30 THEN 'zzsnarl' WHEN id < 32 THEN 'zzhiss' ELSE 'zzgrunt' END"
    )
    unwanted_df = spark.range(20_000).selectExpr(
        f"'you are a ' || {toxic_word_expr} AS text"
    )
    target_df = spark.range(40_000).selectExpr("'you are a friend' AS text")
    model = fit_importance_model(
        target_df, target_df.union(unwanted_df), unwanted=unwanted_df
    )
    docs = documents(
        spark, list(enumerate(["a zzgrunt", "a zzsnarl", "a zzhiss", "a friend"]))
    )
    assert_rows(
        model.weigh(docs).select("doc_id", "ruled_out"),
        [(0, True), (1, True), (2, False), (3, False)],
    )
    assert model.telltales.rate == 1 / 160_000
