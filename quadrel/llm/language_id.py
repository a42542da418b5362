"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the distinct n-grams, up to a maximum length, that two texts
share, normalised so that self-similarity is 1. The Nystroem method restricts each language's
one-versus-rest regression to a weighted sum of kernels with a few *landmark* texts. The normal equations
are sums over the examples and are aggregated in Spark; only they and the landmarks are collected to the driver.

A long text would set nearly every hashed feature and look equally similar to all languages. Texts are
therefore split into consecutive *windows* for both fitting and prediction, and prediction sums their responses.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quadrel.frames import collect_at_most
from quadrel.functions.sql_text import quoted
from quadrel.llm.batches import (
    aggregate_array,
    lengths_to_offsets,
    flatten_bytes,
    map_batches,
    parent_indices,
    local_indices,
    slice_batches,
    text_of,
    with_computed_columns,
)
from quadrel.workspace import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Non-letter ASCII characters are treated as word separators.
_NORMALISATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# At five n-grams per byte, even a window with no repeated n-grams leaves two thirds of the features unset.
_FEATURES_PER_WINDOW_BYTE = 16
_WINDOWS_PER_PRODUCT = 32
_COLUMNS_PER_PRODUCT = 4_096
_EXAMPLES_PER_TASK = 512


@dataclass(frozen=True)
class SpectrumKernel:
    """A kernel over byte n-grams (lengths 1 to ``longest``) of lower-cased words, hashed to ``2**bits`` features."""

    longest: int = 5
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean feature vector for each text, treating the text as a single window."""
        return self._presence(*_normalise_texts(texts))

    def windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of windows as (text index, window index within the text, fraction of the text, feature vector).

        A text's windows are roughly equal in length, and overlap just enough that every n-gram is fully contained in one.
        """
        text_bytes, offsets = _normalise_texts(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths * _FEATURES_PER_WINDOW_BYTE // (1 << self.bits))
        text_indices = parent_indices(lengths_to_offsets(window_counts))
        window_indices = local_indices(lengths_to_offsets(window_counts))
        starts = (
            offsets[text_indices]
            + lengths[text_indices] * window_indices // window_counts[text_indices]
        )
        ends = np.minimum(
            np.append(starts[1:], offsets[-1]) + self.longest - 1,
            offsets[text_indices + 1],
        )
        for chunk_start in range(0, len(text_indices), _WINDOWS_PER_PRODUCT):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_PRODUCT)
            window_bytes = np.concatenate(
                [
                    text_bytes[start:end]
                    for start, end in zip(starts[chunk], ends[chunk])
                ]
            )
            features = self._presence(
                window_bytes, lengths_to_offsets(ends[chunk] - starts[chunk])
            )
            yield text_indices[chunk], window_indices[chunk], 1 / window_counts[
                text_indices[chunk]
            ], features

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between two sets of texts, given as bit-packed feature vectors."""
        shared_counts = np.zeros((len(left), len(right)))
        for start in range(0, left.shape[1], _COLUMNS_PER_PRODUCT // 8):
            chunk = slice(start, start + _COLUMNS_PER_PRODUCT // 8)
            shared_counts += (
                _unpack_bits(left[:, chunk]) @ _unpack_bits(right[:, chunk]).T
            )
        return shared_counts / np.outer(_norms(left), _norms(right))

    def _presence(self, text_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_bytes = text_bytes.astype(np.uint32)
        n_rows = len(offsets) - 1
        # N-grams that cross a window boundary are written to an extra row, which is discarded.
        features = np.zeros((n_rows + 1) << self.bits, bool)
        row_starts = parent_indices(offsets) << self.bits
        hashes = np.zeros(len(text_bytes) + 1, np.uint32)
        for shift in range(self.longest):
            hashes = (hashes[:-1] + text_bytes[shift:]) * _HASH_MULTIPLIER
            features[row_starts[: len(hashes)] + (hashes >> (32 - self.bits))] = True
            row_starts[np.maximum(offsets[1:] - shift - 1, 0)] = n_rows << self.bits
        return features.reshape(-1, 1 << self.bits)[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted per-language regressions. Each column of ``weights`` is a coefficient-weighted sum of landmark features.

    Precomputing this product gives the same responses as evaluating a text's kernel against every
    landmark, at a small fraction of the cost.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score``: that language's share of all positive responses, from 0 to 1.

        Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties resolve to the first language in sorted order. Only the text column is used.
        """
        return with_computed_columns(
            docs, self._predict, [text_of(text)], "lang_pred string, score double"
        )

    def recognised(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that contain a letter and, if the model has any languages, score at least ``min_score``."""
        docs_with_letters = docs.filter(text_of(text).rlike(_LETTER_PATTERN))
        if not self.languages:
            return docs_with_letters
        nested_docs = docs_with_letters.select(
            struct("*").alias("document"), text_of(text).alias("text")
        )
        return (
            self.predict(nested_docs)
            .filter(col("score") >= min_score)
            .select("document.*")
        )

    def _predict(self, texts: pa.Array) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        responses = np.zeros((len(texts), len(self.languages)))
        for text_indices, _, _, features in self.kernel.windows(texts):
            np.add.at(
                responses, text_indices, features.astype(np.float32) @ self.weights
            )
        positive = responses.clip(min=0)
        scores = positive.max(axis=1) / np.maximum(
            positive.sum(axis=1), np.finfo(float).tiny
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        language_indices = np.where(
            has_letter, responses.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(language_indices),
            scores * has_letter,
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    examples_per_language: int = 2_000,
    n_landmarks: int = 512,
    ridge: float = 0.1,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Fit a language classifier on the rows that have a non-null ``lang`` and at least one letter in their text.

    The fit uses a bounded sample: about ``examples_per_language`` deduplicated full texts per language,
    selected by text hash. The ``n_landmarks`` are distributed roughly evenly across languages, so there
    must be at least as many landmarks as languages. Every window of a sampled text is a training example,
    and a text's windows together have the same weight as one short text.
    """
    labelled = docs.select(
        col(quoted(lang)).cast("string").alias("lang"), text_of(text).alias("text")
    )
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / (1 << 53)
    )
    text_counts_df = hashed.groupBy("lang").agg(approx_count_distinct("draw"))
    text_counts = dict(
        collect_at_most(
            text_counts_df,
            n_landmarks,
            "languages, which is more than there are landmarks",
        )
    )
    languages = tuple(sorted(text_counts))
    if not languages:
        return LanguageModel(kernel, (), np.zeros((1 << kernel.bits, 0), np.float32))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            for (
                text_indices,
                window_indices,
                sample_weights,
                features,
            ) in kernel.windows(batch["text"]):
                packed_features = [
                    row.tobytes() for row in np.packbits(features, axis=1)
                ]
                yield batch["language"].take(text_indices), batch["rank"].take(
                    text_indices
                ), window_indices, sample_weights, packed_features

    indexed = hashed.withColumn(
        "language", array_position(lit(list(languages)), col("lang")).cast("int") - 1
    )
    # The uniform hash value times the language's text count approximates the text's rank within that language.
    rank = col("draw") * get(
        lit([float(text_counts[name]) for name in languages]), "language"
    )
    sample = indexed.withColumn("rank", rank).filter(
        col("rank") < examples_per_language
    )
    n_examples = sum(
        min(count, examples_per_language) for count in text_counts.values()
    )
    sample = sample.dropDuplicates(["language", "rank"]).repartition(
        1 + n_examples // _EXAMPLES_PER_TASK
    )
    example_schema = (
        "language int, rank double, place long, share double, features binary"
    )
    examples = materialize(
        map_batches(
            sample.select("language", "rank", "text"), extract_features, example_schema
        )
    )

    landmark_candidates = examples.filter(
        col("rank") < 2 * n_landmarks / len(languages) + 16
    )
    landmark_rows = (
        landmark_candidates.orderBy("place", "rank", "language")
        .limit(n_landmarks)
        .collect()
    )
    landmarks = np.stack(
        [np.frombuffer(row.features, np.uint8) for row in sorted(landmark_rows)]
    )
    coefficients = (
        _solve_kernel_ridge(examples, kernel, landmarks, len(languages), ridge)
        / _norms(landmarks)[:, None]
    )
    column_chunks = np.array_split(
        landmarks, max(1, (1 << kernel.bits) // _COLUMNS_PER_PRODUCT), axis=1
    )
    weights = np.concatenate(
        [_unpack_bits(chunk).T @ coefficients for chunk in column_chunks]
    )
    return LanguageModel(kernel, languages, weights.astype(np.float32))


def _solve_kernel_ridge(
    examples: DataFrame,
    kernel: SpectrumKernel,
    landmarks: np.ndarray,
    n_languages: int,
    ridge: float,
) -> np.ndarray:
    """Solve (K'SK + ridge L) a = K'Sy for each language's landmark coefficients a.

    K is the example-landmark kernel matrix, L is the landmark-landmark kernel matrix, and y is 1 for a
    language's examples. The diagonal matrix S holds the sample weights: each example's fraction of its text.
    """

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for chunk in slice_batches([batch], "features", max_bytes=4 << 20):
            similarities = kernel.between(
                flatten_bytes(chunk["features"])[0].reshape(len(chunk), -1), landmarks
            )
            weighted = similarities.T * chunk["share"].to_numpy()
            sums += weighted @ np.hstack(
                [similarities, np.eye(n_languages)[chunk["language"].to_numpy()]]
            )

    gram, targets = np.hsplit(
        aggregate_array(
            examples, accumulate, (len(landmarks), len(landmarks) + n_languages)
        ),
        [len(landmarks)],
    )
    return np.linalg.lstsq(
        gram + ridge * kernel.between(landmarks, landmarks), targets, rcond=1e-12
    )[0]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts and surround words with single spaces. Return the flattened bytes and per-text offsets."""
    raw_bytes, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    text_bytes = _NORMALISATION_TABLE.take(raw_bytes)
    keep_mask = np.concatenate(
        [[True], (text_bytes[1:] != 0x20) | (text_bytes[:-1] != 0x20)]
    )
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return text_bytes[keep_indices], np.searchsorted(keep_indices, offsets)


def _unpack_bits(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def _norms(bits: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(bits).sum(axis=1, dtype=np.float64))
