"""Test the n-gram string kernel and the kernel ridge regression model used for language identification."""

import math
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import MIN_LANGUAGE_SCORE, identify_language
from quadrel.frames import create_literal_df
from quadrel.llm.language_id import SpectrumKernel, fit_language_model
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba de fi go hu ka",
    "bb": "sch ung ei ka de tz",
    "cc": "ко ли на ст ов",
}


def make_labelled_examples(
    n_per_language: int, n_words: int, first_seed: int = 0
) -> list[tuple]:
    seeds = range(first_seed, first_seed + n_per_language)
    return [
        (generate_text(seed, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


def generate_open_vocabulary_text(lang: str, seed: int, n_chars: int) -> str:
    """Generate text in a synthetic language with an unbounded vocabulary. Languages differ only in letter frequencies."""
    letters = random.Random(lang).sample(ascii_lowercase, 26)
    weights = [0.7, *(1 / rank for rank in range(1, 27))]
    return "".join(
        random.Random(f"{lang}{seed}").choices([" ", *letters], weights, k=n_chars)
    )


def compute_kernel_matrix(
    kernel: SpectrumKernel, left_texts: list[str], right_texts: list[str]
) -> np.ndarray:
    return kernel.between(
        *(
            np.packbits(kernel.presence(pa.array(texts)), axis=1)
            for texts in (left_texts, right_texts)
        )
    )


def test_kernel_equals_normalised_shared_ngram_count():
    def extract_ngrams(padded_text: str) -> set[bytes]:
        data = padded_text.encode()
        return {
            data[start : start + size]
            for size in range(1, 6)
            for start in range(len(data) - size + 1)
        }

    texts = {"Ab, ab!": " ab ab ", "": " ", "abc 42 É": " abc é ", "b": " b ", "?": " "}
    ngram_sets = list(map(extract_ngrams, texts.values()))
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    np.testing.assert_allclose(
        compute_kernel_matrix(SpectrumKernel(bits=20), list(texts), list(texts)),
        expected,
    )
    assert SpectrumKernel().presence(pa.array([""])).sum() == 1


def test_fit_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    rows = make_labelled_examples(6, 8)
    kernel = SpectrumKernel()
    model = fit_language_model(
        create_literal_df(spark, rows + rows[:4], LABELLED_SCHEMA), ridge=0.5
    )
    train_texts = [text for text, _ in rows]
    test_texts = ["deka bade", "kaung коли", "tz"]
    targets = np.array(
        [[lang == candidate for candidate in SYLLABLES] for _, lang in rows], float
    )
    coefficients = np.linalg.solve(
        compute_kernel_matrix(kernel, train_texts, train_texts)
        + 0.5 * np.eye(len(rows)),
        targets,
    )
    scores = (
        compute_kernel_matrix(kernel, test_texts, train_texts) @ coefficients
    ).clip(min=0)
    predictions = sorted(
        model.predict(documents(spark, list(enumerate(test_texts)))).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        list(SYLLABLES)[lang_index] for lang_index in scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        scores.max(axis=1) / scores.sum(axis=1), abs=1e-4
    )


def test_sampled_fit_with_few_landmarks_classifies_unseen_and_edge_case_texts(spark):
    rows = (
        make_labelled_examples(300, 20)
        + [(generate_text(0, 20), "aa")] * 500
        + [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    )
    train_df = with_conflicting_columns(create_literal_df(spark, rows, LABELLED_SCHEMA))
    model = fit_language_model(train_df, examples_per_language=80, n_landmarks=30)
    assert model.languages == tuple(SYLLABLES)
    predictions = model.predict(
        create_literal_df(
            spark, make_labelled_examples(100, 6, first_seed=1_000), LABELLED_SCHEMA
        )
    )
    assert predictions.filter("lang_pred = lang").count() >= 297

    edge_case_predictions = model.predict(
        documents(spark, make_edge_case_documents())
    ).collect()
    assert len(edge_case_predictions) == len(make_edge_case_documents())
    for row in edge_case_predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_without_labels_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    docs = create_literal_df(
        spark, [("word", None), ("42", None), (None, None)], LABELLED_SCHEMA
    )
    model = fit_language_model(docs)
    assert {(row.lang_pred, row.score) for row in model.predict(docs).collect()} == {
        ("und", 0)
    }
    assert model.recognised(docs, 0.5).collect() == [("word", None)]


def test_multi_megabyte_texts_are_classified_correctly_and_pass_language_filter(spark):
    languages = ["aa", "bb", "cc", "dd"]
    rows = [
        (generate_open_vocabulary_text(lang, seed, 1_500), lang)
        for lang in languages
        for seed in range(40)
    ]
    long_examples = [
        (generate_open_vocabulary_text(lang, -1, 2_500_000), lang) for lang in languages
    ]
    docs = create_literal_df(
        spark, rows + [(text, None) for text, _ in long_examples], LABELLED_SCHEMA
    )
    assert identify_language(spark, docs, "").filter("lang IS NULL").count() == len(
        long_examples
    )

    model = fit_language_model(docs)

    def predict_scores(examples: list[tuple]) -> dict:
        predictions = model.predict(create_literal_df(spark, examples, LABELLED_SCHEMA))
        return dict(
            predictions.filter("lang_pred = lang").select("lang", "score").collect()
        )

    prefix_scores = predict_scores(
        [(text[:4_000], lang) for text, lang in long_examples]
    )
    assert sorted(prefix_scores) == languages and predict_scores(
        long_examples
    ) == pytest.approx(prefix_scores, abs=0.1)


def test_learns_languages_from_long_texts_only(spark):
    languages = ["aa", "bb", "cc", "dd"]
    long_examples = [
        (generate_open_vocabulary_text(lang, -1, 1_500_000), lang) for lang in languages
    ]
    test_df = create_literal_df(
        spark,
        [(generate_open_vocabulary_text(lang, 0, 1_500), lang) for lang in languages],
        LABELLED_SCHEMA,
    )
    predictions = fit_language_model(
        create_literal_df(spark, long_examples, LABELLED_SCHEMA)
    ).predict(test_df)
    assert predictions.filter(
        f"lang_pred = lang AND score >= {MIN_LANGUAGE_SCORE}"
    ).count() == len(languages)


def test_union_of_window_features_equals_full_text_features():
    kernel = SpectrumKernel()
    texts = pa.array(
        [
            "",
            generate_open_vocabulary_text("aa", 0, 30_000),
            "é",
            generate_text(0, 20_000, SYLLABLES["cc"]),
            "ab" * 2_048,
        ]
    )
    text_indices, _, window_weights, window_features = map(
        np.concatenate, zip(*kernel.windows(texts))
    )
    np.testing.assert_allclose(
        np.bincount(text_indices, window_weights), np.ones(len(texts))
    )
    for text_index, text_features in enumerate(kernel.presence(texts)):
        np.testing.assert_array_equal(
            window_features[text_indices == text_index].any(axis=0), text_features
        )
