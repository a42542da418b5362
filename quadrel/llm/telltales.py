"""Learn marker tokens that identify unwanted texts by comparing examples of them with a target corpus.

A few slurs barely change the likelihood of a long text, yet that text would never appear in the target corpus.
A token is a *marker* if its document frequency is far higher in the unwanted corpus and the difference is
statistically significant. A text is rejected if a target text of the same length would rarely have as many markers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when

from quadrel.llm.batches import map_batches, parent_indices, slice_batches, text_of
from quadrel.llm.hashing import WORD_AND_PUNCTUATION_CLASSES, hash_tokens
from quadrel.workspace import materialize

# Minimum ratio of a marker's relative document frequency in the unwanted corpus to that in the target corpus.
MIN_CONTRAST = 20
# Allowed false positive rate, both for selecting markers (family-wise) and for rejecting a target text.
ERROR_RATE = 0.01


@dataclass(frozen=True)
class MarkerTokens:
    """The sorted ``hashes`` of the marker tokens and their per-token occurrence ``rate`` in the target corpus."""

    hashes: np.ndarray
    rate: float

    def rule_out(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of texts with too many marker tokens, using the Chernoff bound for a Poisson count."""
        observed = np.bincount(
            _match_tokens(self.hashes, tokens, offsets)[1], minlength=len(offsets) - 1
        )
        expected = self.rate * np.diff(offsets)
        return (observed > expected) & (
            _log_ratio(observed, expected) - observed + expected >= -np.log(ERROR_RATE)
        )


NO_MARKER_TOKENS = MarkerTokens(np.empty(0, np.uint64), 0.0)


def find_marker_tokens(
    unwanted_df: DataFrame, target_df: DataFrame, text: str = "text"
) -> MarkerTokens:
    """Run a Bonferroni-corrected binomial test on each token in the unwanted texts against the target corpus.

    Counting and testing run in Spark. Only the markers are collected to the driver, uncapped, at eight bytes each.
    """
    unwanted_counts = _count_tokens(unwanted_df, text).selectExpr(
        "token", "n_docs AS in_unwanted"
    )
    target_counts = _count_tokens(target_df, text).selectExpr(
        "token", "n_docs AS in_target", "occurrences"
    )
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("in_unwanted", "in_target", "occurrences")
    ]
    per_token_df = (
        unwanted_counts.unionByName(target_counts, allowMissingColumns=True)
        .groupBy("token")
        .agg(*sum_exprs)
    )
    counts_df = materialize(per_token_df.filter("in_unwanted > 0"))
    # The null-token row holds the totals. No per-token count exceeds them, so max() returns them.
    totals_df = counts_df.selectExpr(
        "count(token)", "max(in_unwanted)", "max(in_target)", "max(occurrences)"
    )
    n_candidates, n_unwanted, n_target, n_tokens = totals_df.first()
    if not n_candidates or not n_tokens:
        return NO_MARKER_TOKENS

    in_unwanted = col("in_unwanted")
    in_target = col("in_target")
    pooled_rate = (in_unwanted + in_target) / (n_unwanted + n_target)
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (pooled_rate * n_docs))).otherwise(
            0
        )
        for observed, n_docs in ((in_unwanted, n_unwanted), (in_target, n_target))
    )
    is_significant = col("token").isNotNull() & (
        log_likelihood_ratio >= math.log(n_candidates / ERROR_RATE)
    )
    markers_df = counts_df.filter(
        is_significant
        & (in_unwanted / n_unwanted >= MIN_CONTRAST * in_target / n_target)
    )
    n_markers, n_occurrences = markers_df.selectExpr(
        "count(*)", "sum(occurrences)"
    ).first()
    if not n_markers:
        return NO_MARKER_TOKENS
    hashes = markers_df.select("token").toArrow()["token"].to_numpy().view(np.uint64)
    return MarkerTokens(np.sort(hashes), (n_occurrences + 1) / n_tokens)


def _count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """Return per-batch document and occurrence counts for each token. Null-token rows hold the batch totals."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            tokens, offsets = hash_tokens(batch["text"], WORD_AND_PUNCTUATION_CLASSES)
            unique_tokens, token_indices, occurrences = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            token_doc_pairs = np.unique(
                token_indices * len(offsets) + parent_indices(offsets)
            )
            yield unique_tokens.view(np.int64), np.bincount(
                token_doc_pairs // len(offsets)
            ), occurrences
            yield [None], [len(batch)], [len(tokens)]

    return map_batches(
        docs.select(text_of(text).alias("text")),
        count_per_batch,
        "token long, n_docs long, occurrences long",
    )


def _match_tokens(
    hashes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each matching token's index in the sorted ``hashes`` and the row index of its text."""
    indices = np.searchsorted(hashes, tokens)
    matches = (
        np.flatnonzero(hashes.take(indices, mode="clip") == tokens)
        if len(hashes)
        else indices[:0]
    )
    return indices[matches], np.searchsorted(offsets, matches, "right") - 1


def _log_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio term ``observed * log(observed / expected)``, or 0 for a zero count."""
    return observed * np.log(
        np.divide(observed, expected, out=np.ones(len(observed)), where=observed > 0)
    )
