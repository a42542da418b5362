"""Tokenizer loading and cached encoding of text pieces.

Words repeat heavily in a corpus, so texts are split at boundaries the tokenizer would split on
anyway, and the token ids of each distinct piece are cached.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from quadrel.llm.batches import to_binary_array, to_bytes_list, flatten_bytes

# The dtype of token ids packed into binary columns.
PACKED_ID_DTYPE = np.dtype("<u4")
# Large slices allow most pieces to be deduplicated within the slice.
ENCODING_SLICE_BYTES = 2 << 20

# Normalizer and pre-tokenizer configs, in tokenizer file format, that never operate across word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer(filename: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer file from ``tokenizer_dir`` (default: ``TOKENIZER_DIR``). Executors do not need the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: binary (little-endian uint32) if ``packed``, otherwise an int array."""
    return "binary" if packed else "array<int>"


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build an Arrow array of token ids matching :func:`ids_type`."""
    if packed:
        return to_binary_array(ids.astype(PACKED_ID_DTYPE, copy=False), offsets)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


class PieceEncoder:
    """Encodes texts with ``encode_pieces``, which maps UTF-8 to packed ids, using a cache of ``capacity`` pieces.

    If the tokenizer is not known to split on word boundaries, each text is encoded whole and caching is disabled.
    """

    def __init__(
        self,
        spec: dict,
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        capacity: int = 600_000,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._opens_word = word_start_mask(spec)
        self._closes_word = _word_end_mask(spec)
        self._longest_kept = 48 if _splits_on_words(spec) else 0
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        content, text_offsets = flatten_bytes(texts)
        space_indices = np.flatnonzero(content[:-1] == 0x20)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[space_indices] = self._opens_word.take(content[space_indices + 1])
        pre_delimiter_indices = np.flatnonzero(self._closes_word.take(content[1:]))
        is_boundary[pre_delimiter_indices + 1] = _ASCII_LETTERS.take(
            content[pre_delimiter_indices]
        )
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(content, split_offsets).dictionary_encode()
        encoded = pa.array(
            self._look_up(to_bytes_list(pieces.dictionary)), pa.large_binary()
        )
        packed_ids, piece_offsets = flatten_bytes(encoded.take(pieces.indices))
        return (
            packed_ids.view(PACKED_ID_DTYPE),
            piece_offsets[np.searchsorted(split_offsets, text_offsets)]
            // PACKED_ID_DTYPE.itemsize,
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        piece_ids = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(piece_ids) if ids is None]
        if len(self._known) + len(miss_indices) > self._capacity:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        for i, ids in zip(
            miss_indices,
            self._encode_pieces([pieces[i] for i in miss_indices]),
            strict=True,
        ):
            piece_ids[i] = ids
            if len(pieces[i]) <= self._longest_kept:
                self._known[pieces[i]] = ids
        return piece_ids


def word_start_mask(spec: dict) -> np.ndarray:
    """Return a mask of the byte values for which the tokenizer always splits before a preceding space."""
    mask = (np.arange(256) > 0x20) & _splits_on_words(spec)
    mask[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in spec["added_tokens"]),
        ]
    ] = False
    return mask


def _word_end_mask(spec: dict) -> np.ndarray:
    """Return a mask of the non-space byte values that the tokenizer always splits from a preceding ASCII letter."""
    mask = (np.arange(256) < 0x80) & ~_ASCII_LETTERS & _splits_on_words(spec)
    mask[
        [
            0x20,
            *(
                byte
                for token in spec["added_tokens"]
                for byte in token["content"].encode()
            ),
        ]
    ] = False
    return mask


def _splits_on_words(spec: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            spec[component].get(sequence_key, [spec[component]])
            if spec[component]
            else []
        )

    def matches_any(step: dict, supported_configs: tuple[dict, ...]) -> bool:
        return any(config.items() <= step.items() for config in supported_configs)

    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            matches_any(step, _WORD_PRE_TOKENIZERS)
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    )
