"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

import numpy as np
import pyarrow as pa

from quadrel.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    local_indices,
)

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# Byte classes for tokenization: a token is a run of bytes of the same class, and class 0 marks delimiters.
WORD_CLASSES = WORD_BYTES.astype(np.uint8)
WORD_AND_PUNCTUATION_CLASSES = np.where(
    WORD_BYTES, 1, 2 * (np.arange(256) > 0x20)
).astype(np.uint8)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _STEP
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def extend(prefix_hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each prefix's polynomial hash by one token, without applying the final mix."""
    return prefix_hashes * _STEP + tokens


def hash_tokens(
    texts: pa.Array, class_table: np.ndarray = WORD_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in order, and the offsets delimiting each text's tokens."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = class_table.take(data)
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    return _hash_spans(data, starts, boundaries[token_indices + 1]), np.searchsorted(
        starts, text_offsets
    )


def build_shingle_sets(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-token shingles, and the offsets of each set.

    A non-empty text with fewer than ``width`` tokens forms a single shingle.
    """
    padded = np.concatenate([tokens, np.zeros(width, np.uint64)])
    n_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(tokens))
    hashes = tokens
    for step in range(1, width):
        hashes = extend(
            hashes, padded[step : step + len(tokens)] * (n_remaining > step)
        )
    hashes = mix64(hashes)
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    sets = [
        _deduplicate_sorted(hashes[start : max(stop - width + 1, min(start + 1, stop))])
        for start, stop in spans
    ]
    return np.concatenate([hashes[:0], *sets]), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans in 8-byte chunks, so one long span takes no more steps than many short ones."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    span_indices = parent_indices(chunk_offsets)
    chunk_indices = local_indices(chunk_offsets)
    byte_offsets = starts[span_indices] + 8 * chunk_indices
    excess_bits = 8 * np.maximum(byte_offsets + 8 - ends[span_indices], 0)
    chunks = mix64(
        uint64_view[byte_offsets] << excess_bits.view(np.uint64)
    ) + chunk_indices.view(np.uint64)
    return np.add.reduceat(mix64(chunks), chunk_offsets[:-1])
