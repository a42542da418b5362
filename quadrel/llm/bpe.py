"""Byte-pair encoding by longest-match backtracking, and decoding through an offset table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding
the pair's text on its own yields the same two tokens. The encoder therefore takes the longest token
that an Aho-Corasick automaton matches at each position, falls back to shorter tokens while the pair
is incompatible, and backtracks from dead ends. Because every prefix has a unique encoding, no position
is entered twice, and the running time is linear in the word length.

Works with byte-level BPE files from the ``tokenizers`` library. The library's own normaliser and
pre-tokenizer are reused so that word splitting matches it for every Unicode character.
"""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from quadrel.functions.sql_text import quoted
from quadrel.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_list,
    flatten_bytes,
    text_of,
    with_computed_columns,
)
from quadrel.llm.pieces import (
    ENCODING_SLICE_BYTES,
    PACKED_ID_DTYPE,
    PieceEncoder,
    ids_column,
    ids_type,
)

# Added to the code point of a word's last character when the vocabulary has an end-of-word suffix.
_WORD_END = 0x200
_NONE, _NEVER = -1, 1 << 40
_MAX_PAIR_TABLE_SIZE = 170_000
_MAX_CACHED_PIECES = 340_000


def encode_texts(
    docs: DataFrame, tokenizer_json: str, text: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns. Null or empty text yields no tokens, and no special tokens are added.

    The ids are stored as an array or, if ``packed``, as a binary of little-endian unsigned 32-bit integers.
    """
    encoder = _create_worker_encoder(docs, tokenizer_json)

    def encode(texts: pa.Array) -> tuple:
        ids, offsets = encoder.get().encode(texts)
        return ids_column(ids, offsets, packed), np.diff(offsets)

    output_schema = f"ids {ids_type(packed)}, n_tokens long"
    return with_computed_columns(
        docs, encode, [text_of(text)], output_schema, max_bytes=ENCODING_SLICE_BYTES
    )


def decode_ids(df: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """Decode array or packed ids into ``decoded``. Null and unknown ids are skipped, and null input yields ''."""
    decoder = WorkerSingleton(df.sparkSession, lambda: OffsetDecoder(tokenizer_json))

    def decode(values: pa.Array) -> tuple:
        if pa.types.is_list(values.type):
            offsets = lengths_to_offsets(
                pc.list_value_length(values).fill_null(0).to_numpy()
            )
            return (
                decoder.get().decode(
                    values.flatten().fill_null(_NONE).to_numpy(), offsets
                ),
            )
        data, offsets = flatten_bytes(values)
        return (
            decoder.get().decode(
                data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
            ),
        )

    return with_computed_columns(df, decode, [col(quoted(ids))], "decoded string")


def round_trip(
    docs: DataFrame, tokenizer_json: str, text: str = "text", packed: bool = False
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python pass to show the text a model will see."""
    encoder = _create_worker_encoder(docs, tokenizer_json)
    decoder = WorkerSingleton(docs.sparkSession, lambda: OffsetDecoder(tokenizer_json))

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids, offsets = encoder.get().encode(texts)
        return (
            ids_column(ids, offsets, packed),
            np.diff(offsets),
            decoder.get().decode(ids, offsets),
        )

    output_schema = f"ids {ids_type(packed)}, n_tokens long, decoded string"
    return with_computed_columns(
        docs, encode_and_decode, [text_of(text)], output_schema
    )


class BacktrackingEncoder:
    """Encodes single words in the byte-level alphabet, matching the output of a tokenizer file's ``model``."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        self._word_end = _WORD_END if suffix else 0
        self._size = max(vocab.values()) + 1
        self._made_at = [_NONE] * self._size
        self._parts = [(_NONE, _NONE)] * self._size
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        alphabet = [token for token in vocab if len(token) == 1]
        id_to_token = {vocab[char]: char for char in alphabet}
        if suffix:
            id_to_token |= {
                vocab[char + suffix]: self._marked(char) for char in alphabet
            }
        for rank, (left, right) in enumerate(_parse_merges(model)):
            merged = vocab[left + right]
            left = vocab[left]
            right = vocab[right]
            # Skip unreachable merges, which are always pre-empted by earlier ones.
            if (
                left in id_to_token
                and right in id_to_token
                and self._stay_apart(left, right)
            ):
                id_to_token[merged] = id_to_token[left] + id_to_token[right]
                self._made_at[merged], self._parts[merged] = rank, (left, right)
                self._merge_ranks[left * self._size + right] = rank
        self._index(id_to_token)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._compatible
        vocab_size = self._size
        # Matches are ordered by end position, so the longest match at each start overwrites the shorter ones.
        longest_match = {
            last - offset: token
            for last, (offset, token) in self._automaton.iter(self._marked(word))
        }
        tokens, dead_ends, pos, token = [], set(), 0, longest_match[0]
        while True:
            end = pos + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                is_valid = pair_cache.get(tokens[-1] * vocab_size + token)
                if is_valid is None:
                    is_valid = self._table_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                if end == len(word):
                    return tokens
                pos, token = end, longest_match[end]
                continue
            while prefix_ids[token] == _NONE:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= lengths[token]
            token = prefix_ids[token]

    def _marked(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._word_end)

    def _index(self, id_to_token: dict[int, str]) -> None:
        token_to_id = {token: token_id for token_id, token in id_to_token.items()}
        self._automaton = Automaton()
        self._lengths, self._shorter = [0] * self._size, [_NONE] * self._size
        for token_id, token in id_to_token.items():
            self._automaton.add_word(token, (len(token) - 1, token_id))
            self._lengths[token_id] = len(token)
            prefix = token[:-1]
            while prefix and prefix not in token_to_id:
                prefix = prefix[:-1]
            self._shorter[token_id] = token_to_id.get(prefix, _NONE)
        self._automaton.make_automaton()

    def _table_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. The cache is filled lazily because few pairs ever occur."""
        if len(self._compatible) >= _MAX_PAIR_TABLE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._size + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing boundary merges in reverse order."""
        token_ranks, rank_limit = self._made_at, _NEVER
        while self._merge_ranks.get(left * self._size + right, _NEVER) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = self._parts[left][1]
            elif token_ranks[right] != _NONE:
                # Merges of equal rank are applied left to right.
                rank_limit = token_ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class OffsetDecoder:
    """Decodes token ids by copying each token's bytes from a single buffer using an offset table."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        # Without a configured decoder, tokens are emitted verbatim and separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = _unicode_to_bytes() if spec["decoder"] else {}
        self._unknown = max(id_to_token) + 1
        entries = [b""] * (self._unknown + 1)
        for token_id, token in id_to_token.items():
            byte_values = [char_to_byte.get(char) for char in token]
            entries[token_id] = (
                token.encode() if None in byte_values else bytes(byte_values)
            ) + self._separator
        offsets = lengths_to_offsets([len(entry) for entry in entries])
        self._table = to_binary_array(
            np.frombuffer(b"".join(entries), np.uint8), offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence delimited by ``offsets``. Invalid UTF-8 is replaced with U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = flatten_bytes(self._table.take(lookup_ids))
        texts = to_bytes_list(to_binary_array(data, token_offsets[offsets]))
        return [
            text.removesuffix(self._separator).decode(errors="replace")
            for text in texts
        ]


def text_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build the full encoding pipeline: special tokens, normalisation, pre-tokenization and backtracking BPE."""
    spec = json.loads(tokenizer_json)
    encode_word = BacktrackingEncoder(spec["model"]).encode
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    special_pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special_tokens = re.compile(f"({special_pattern})").split
    preprocessor = Tokenizer.from_str(
        json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
    )
    normalise = (
        preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
    )
    pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str

    def encode_piece(piece: bytes) -> bytes:
        ids = array("I")
        for segment in split_on_special_tokens(piece.decode()):
            if segment in special_tokens:
                ids.append(special_tokens[segment])
            elif segment:
                for word, _ in pre_tokenize(normalise(segment)):
                    ids.extend(encode_word(word))
        return ids.tobytes()

    return PieceEncoder(
        spec, lambda pieces: list(map(encode_piece, pieces)), _MAX_CACHED_PIECES
    )


def _create_worker_encoder(docs: DataFrame, tokenizer_json: str) -> WorkerSingleton:
    _validate_tokenizer_spec(json.loads(tokenizer_json))
    return WorkerSingleton(docs.sparkSession, lambda: text_encoder(tokenizer_json))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if (
        model["type"] != "BPE"
        or not set(pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
    ):
        raise ValueError("the tokenizer is no byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    unsupported += [
        name for name in flags if any(token[name] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    last_ranks = {
        left + right: rank for rank, (left, right) in enumerate(_parse_merges(model))
    }
    if any(
        last_ranks.get(part, _NONE) > rank
        for rank, merge in enumerate(_parse_merges(model))
        for part in merge
    ):
        unsupported.append("merges listed before those of their parts")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _unicode_to_bytes() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible bytes keep their code point; the rest count up from U+0100."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    visible = [ord(char) for char in alphabet if ord(char) < 256]
    return dict(
        zip(alphabet, [*visible, *sorted(set(range(256)) - set(visible))], strict=True)
    )
