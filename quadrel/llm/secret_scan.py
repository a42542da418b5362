"""Detect keys, tokens and passwords in text using regexes and randomness tests.

Three regexes match well-known secret formats. In addition, every long run of key characters is a *candidate*
scored by the tests in :mod:`quadrel.llm.randomness`. Short words can pass by chance, so the p-value thresholds
are calibrated on the corpus. Non-candidate text is concatenated and split into *decoys* of comparable
lengths to estimate the false positive rate. For each length class and encoding, the threshold is then
lowered as far as the Benjamini-Hochberg estimate of the false discovery rate (FDR) allows.

A key may be embedded in a path or identifier, so long separator-delimited segments of a run are also candidates.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrel.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_list,
    flatten_bytes,
    map_batches,
    local_indices,
    slice_batches,
    text_of,
    with_computed_columns,
)
from quadrel.llm.randomness import (
    CHARACTER_CLASSES,
    ENCODINGS,
    NO_ENCODING,
    RandomnessTests,
    combine_p_values,
)

# Known secret formats as (regex, minimum length). The minimum applies to the last group, or the whole match if none.
PATTERNS = {
    "assign": (
        re.compile(
            rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I,
        ),
        12,
    ),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(rb"[0-9a-f]{16,}"), 16),
}
KINDS = (*PATTERNS, "random")

# Lower bounds of the length classes, and the available thresholds for the combined p-value.
LENGTH_CLASSES = np.array([16, 20, 24, 32, 40, 64, 128])
P_VALUE_THRESHOLDS = np.array([0.0001, 0.001, 0.01, 0.05, 0.1, 0.25, 0.5])

_IS_KEY_CHARACTER = np.isin(np.arange(256), list("".join(CHARACTER_CLASSES).encode()))
# Runs are tested whole, split on each base64 variant's symbols (keeping the other's keys intact), and split on both.
_SEPARATOR_MASKS = [
    np.isin(np.arange(256), list(separators)) for separators in (b"+/", b"-_", b"+/-_")
]
# Strings are binned by length class, encoding and number of thresholds passed.
_HISTOGRAM_SHAPE = (len(LENGTH_CLASSES), len(ENCODINGS), len(P_VALUE_THRESHOLDS) + 1)


@dataclass(frozen=True)
class SecretScanner:
    """Calibrated scanner. ``accepted`` flags secrets by length class, encoding and number of thresholds passed."""

    accepted: np.ndarray

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, sorted by start and then kind.

        Offsets are in code points and ``end`` is exclusive. Each pattern yields its leftmost, non-overlapping full
        matches, though spans from different patterns may overlap. Accepted candidates are added as ``random`` unless
        a pattern match covers them. Overlapping candidates are merged into one span, which may include a few
        characters around the key. Null or empty text has no spans.
        """
        schema = "secrets array<struct<kind: string, start: long, end: long>>"
        return with_computed_columns(
            docs, partial(self._scan, RandomnessTests()), [text_of(text_col)], schema
        )

    def _scan(self, tests: RandomnessTests, texts: pa.Array) -> tuple:
        codes, offsets = _code_points(texts)
        spans_by_row = [
            _find_pattern_spans(text)
            for text in to_bytes_list(to_binary_array(codes, offsets))
        ]
        starts, ends, is_segment = _find_candidates(codes, offsets)
        is_secret = self.accepted.take(
            _histogram_indices(tests, *_gather_spans(codes, starts, ends))
        )
        # Decoys rarely contain symbols, so symbol-joined words pass too easily. Real keys still pass without symbols.
        segment_indices = np.flatnonzero(is_secret & is_segment)
        stripped_segments = _strip_symbols(
            *_gather_spans(codes, starts[segment_indices], ends[segment_indices])
        )
        is_secret[segment_indices] = self.accepted.take(
            _histogram_indices(tests, *stripped_segments)
        )
        starts, ends = starts[is_secret], ends[is_secret]
        if len(starts):
            covered_until = np.zeros(len(codes), np.int64)
            for offset, spans in zip(offsets.tolist(), spans_by_row):
                for start, _, end in spans:
                    covered_until[offset + start] = max(
                        covered_until[offset + start], offset + end
                    )
            is_uncovered = np.maximum.accumulate(covered_until)[starts] < ends
            for start, end in zip(
                *_merge_overlapping_spans(starts[is_uncovered], ends[is_uncovered])
            ):
                row = np.searchsorted(offsets, start, "right") - 1
                spans_by_row[row].append(
                    (
                        int(start - offsets[row]),
                        KINDS.index("random"),
                        int(end - offsets[row]),
                    )
                )
        return (
            [
                [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]
                for spans in spans_by_row
            ],
        )


def calibrate_scanner(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.05
) -> SecretScanner:
    """Build a scanner with thresholds calibrated on the candidates and decoys of the whole corpus.

    If there is too little text to establish a low false positive rate, only regex matches are reported.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tests = RandomnessTests()
        counts = np.zeros((2, np.prod(_HISTOGRAM_SHAPE)), np.int64)
        for batch in slice_batches(batches, "text", max_bytes=1 << 17):
            codes, offsets = _code_points(batch["text"])
            starts, ends, _ = _find_candidates(codes, offsets)
            np.add.at(
                counts[0],
                _histogram_indices(tests, *_gather_spans(codes, starts, ends)),
                1,
            )
            np.add.at(
                counts[1],
                _histogram_indices(tests, *_build_decoys(codes, offsets, starts, ends)),
                1,
            )
        yield np.arange(counts.shape[1]), *counts

    partial_counts = map_batches(
        docs.select(text_of(text_col).alias("text")),
        build_histograms,
        "cell long, candidates long, decoys long",
    )
    candidate_counts = np.zeros(_HISTOGRAM_SHAPE)
    decoy_counts = np.zeros(_HISTOGRAM_SHAPE)
    for bin_index, n_candidates, n_decoys in (
        partial_counts.groupBy("cell").sum("candidates", "decoys").collect()
    ):
        candidate_counts.flat[bin_index], decoy_counts.flat[bin_index] = (
            n_candidates,
            n_decoys,
        )
    return SecretScanner(
        accept_within_fdr(candidate_counts, decoy_counts, false_discovery_rate)
    )


def accept_within_fdr(
    candidate_counts: np.ndarray, decoy_counts: np.ndarray, max_fdr: float
) -> np.ndarray:
    """Apply the step-up procedure: accept all bins from the lowest threshold whose FDR is within ``max_fdr``."""

    def count_passing(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[..., ::-1], axis=2)[..., ::-1]

    def sum_by_length(counts: np.ndarray) -> np.ndarray:
        return counts.sum(axis=(1, 2), keepdims=True)

    false_positive_rate = (count_passing(decoy_counts) + 1) / (
        sum_by_length(decoy_counts) + 1
    )
    is_within_fdr = sum_by_length(
        candidate_counts
    ) * false_positive_rate <= max_fdr * np.maximum(count_passing(candidate_counts), 1)
    is_within_fdr &= (false_positive_rate <= max_fdr) & (
        np.arange(candidate_counts.shape[2]) > 0
    )
    return np.logical_or.accumulate(is_within_fdr, axis=2)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's UTF-8 lead byte and the text offsets, so that indices count code points."""
    content, offsets = flatten_bytes(texts)
    is_continuation = content & 0xC0 == 0x80
    return content[~is_continuation], offsets - np.searchsorted(
        np.flatnonzero(is_continuation), offsets
    )


def _find_pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    return [
        (match.start(), kind, match.end())
        for kind, (pattern, min_length) in enumerate(PATTERNS.values())
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def _find_candidates(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find long runs of key characters and their long segments. Return (starts, ends, is_segment), sorted by start."""
    starts, ends = _find_long_runs(_IS_KEY_CHARACTER.take(codes), offsets)
    positions = _span_indices(starts, ends)
    run_offsets = lengths_to_offsets(ends - starts)
    spans = [np.column_stack([starts, ends])]
    for is_separator in _SEPARATOR_MASKS:
        segment_starts, segment_ends = _find_long_runs(
            ~is_separator.take(codes[positions]), run_offsets
        )
        spans.append(
            np.column_stack(
                [positions[segment_starts], positions[segment_ends - 1] + 1]
            )
        )
    unique_spans, first_indices = np.unique(
        np.concatenate(spans), axis=0, return_index=True
    )
    return *unique_spans.T, first_indices >= len(starts)


def _strip_symbols(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    alnum_indices = np.flatnonzero(~_SEPARATOR_MASKS[-1].take(codes))
    return codes[alnum_indices], np.searchsorted(alnum_indices, offsets)


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def _find_long_runs(
    is_key_char: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.diff(is_key_char, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(
        (np.diff(boundaries) >= LENGTH_CLASSES[0]) & is_key_char[boundaries[:-1]]
    )
    return boundaries[run_indices], boundaries[run_indices + 1]


def _build_decoys(
    codes: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's non-candidate key characters into decoy strings, cycling through the length classes."""
    is_background = _IS_KEY_CHARACTER.take(codes)
    is_background[_span_indices(starts, ends)] = False
    background_indices = np.flatnonzero(is_background)
    offsets = np.searchsorted(background_indices, offsets)
    decoy_offsets = lengths_to_offsets(LENGTH_CLASSES)
    n_cycles = np.diff(offsets) // decoy_offsets[-1] + 1
    cycle_starts = np.repeat(offsets[:-1], n_cycles) + decoy_offsets[
        -1
    ] * local_indices(lengths_to_offsets(n_cycles))
    in_bounds = (
        cycle_starts[:, None] + decoy_offsets[1:]
        <= np.repeat(offsets[1:], n_cycles)[:, None]
    )
    return _gather_spans(
        codes[background_indices],
        (cycle_starts[:, None] + decoy_offsets[:-1])[in_bounds],
        (cycle_starts[:, None] + decoy_offsets[1:])[in_bounds],
    )


def _histogram_indices(
    tests: RandomnessTests, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each string's flat histogram bin index. Strings that match no encoding pass no thresholds."""
    encodings = tests.encodings(codes, offsets)
    has_encoding = encodings != NO_ENCODING
    encodings = np.minimum(encodings, NO_ENCODING - 1)
    n_passed = np.searchsorted(
        P_VALUE_THRESHOLDS,
        combine_p_values(tests.log_p_values(codes, offsets, encodings)),
        "right",
    )
    length_classes = np.searchsorted(LENGTH_CLASSES[1:], np.diff(offsets), "right")
    return np.ravel_multi_index(
        (length_classes, encodings, n_passed * has_encoding), _HISTOGRAM_SHAPE
    )


def _span_indices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.repeat(starts, ends - starts) + local_indices(
        lengths_to_offsets(ends - starts)
    )


def _gather_spans(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[_span_indices(starts, ends)], lengths_to_offsets(ends - starts)
