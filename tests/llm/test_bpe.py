"""Test the backtracking BPE encoder and the offset decoder against the tokenizers library."""

import json
import random
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from quadrel.frames import create_literal_df
from quadrel.llm import bpe
from quadrel.llm.pieces import PieceEncoder, read_tokenizer
from quadrel.llm.token_records import library_encoder
from tests.llm.support import documents, make_edge_case_documents

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = st.sampled_from(
    [*" \n\x1f\xa0 'dA7.!<|>=Σ̸́", "  ", "'s", "<|endoftext|>", "the"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=6), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


@cache
def built(name: str, build):
    return build(read_tokenizer(name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return (
        built(name, Tokenizer.from_str).encode(text or "", add_special_tokens=False).ids
    )


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize(
    ("name", "build"),
    list(product(TOKENIZER_FILES, [bpe.text_encoder, library_encoder])),
)
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(name, build, texts):
    assert split(*built(name, build).encode(pa.array(texts))) == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_000, 50_300), max_size=8))
def test_decode_matches_reference_tokenizer(name, ids):
    decoded = built(name, bpe.OffsetDecoder).decode(
        np.array(ids, np.int64), np.array([0, len(ids)])
    )
    assert decoded == [
        built(name, Tokenizer.from_str).decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_is_exact_for_arbitrary_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    encoder = bpe.BacktrackingEncoder({"vocab": vocabulary, "merges": merges})
    reference = models.BPE(vocabulary, merges)
    for word in map("".join, product("ab", repeat=9)):
        assert encoder.encode(word) == [token.id for token in reference.tokenize(word)]


def test_piece_cache_eviction_does_not_change_ids():
    name = TOKENIZER_FILES[1]

    def encode_pieces(pieces):
        return [
            np.array(
                encode_with_reference_tokenizer(name, piece.decode()), "<u4"
            ).tobytes()
            for piece in pieces
        ]

    encoder = PieceEncoder(json.loads(read_tokenizer(name)), encode_pieces, capacity=8)
    for iteration in range(20):
        text = " ".join(f"w{iteration * i % 17}" for i in range(9))
        assert split(*encoder.encode(pa.array([text]))) == [
            encode_with_reference_tokenizer(name, text)
        ]


def test_encodes_whole_text_when_tokenizer_does_not_split_on_spaces():
    spec = json.loads(read_tokenizer(TOKENIZER_FILES[1]))
    spec["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    text = "one . . . two ==== ===="
    spec_json = json.dumps(spec)
    assert split(*library_encoder(spec_json).encode(pa.array([text]))) == [
        Tokenizer.from_str(spec_json).encode(text).ids
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip(spark, packed):
    tokenizer = read_tokenizer(TOKENIZER_FILES[1])
    encoded_df = bpe.encode_texts(
        documents(spark, make_edge_case_documents()), tokenizer, packed=packed
    )
    rows = bpe.decode_ids(encoded_df, tokenizer).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert (ids, row.n_tokens, row.decoded) == (
            encode_with_reference_tokenizer(TOKENIZER_FILES[1], row.text),
            len(ids),
            row.text or "",
        )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([64, None, -5, 10**9, 65],)], "ids array<int>"
    )
    assert [
        row.decoded
        for row in bpe.decode_ids(ids_df, read_tokenizer(TOKENIZER_FILES[1])).collect()
    ] == ["", "", "ab"]


def test_unsupported_tokenizer_fails_fast(spark):
    spec = json.loads(read_tokenizer(TOKENIZER_FILES[1]))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(documents(spark, []), json.dumps(spec))
