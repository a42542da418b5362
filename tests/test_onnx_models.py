"""Tests for the ONNX adapters, using a tone-to-letter model and a bag-of-words model. All input is synthetic."""

import io
import json
import wave

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace
from tokenizers.processors import TemplateProcessing

from quadrel.frames import create_literal_df
from quadrel.plans.consultation.answering import answer_questions
from quadrel.plans.consultation.models import Models
from quadrel.plans.consultation.onnx_models import (
    SAMPLE_RATE,
    CtcRecogniser,
    SentenceEncoder,
)
from tests.support.compare import assert_rows
from tests.support.data import write_file
from tests.support.onnx_graphs import write_model

# Frequencies in Hz for the CTC blank token, the word separator and two letters.
TONE_FREQUENCIES = {"-": 400, "|": 800, "A": 1200, "B": 1600}
VOCABULARY = ["[UNK]", "[CLS]", "AB", "BA", "cough"]


def synthesize_wav(
    symbols: str,
    sample_rate: int = SAMPLE_RATE,
    n_channels: int = 1,
    sample_width: int = 2,
) -> bytes:
    """Return WAV bytes containing a 0.1-second tone for each symbol."""
    waveform = np.concatenate(
        [
            np.sin(
                2
                * np.pi
                * TONE_FREQUENCIES[symbol]
                * np.arange(sample_rate // 10)
                / sample_rate
            )
            for symbol in symbols
        ]
    )
    samples = (
        (waveform * 100 * 256 ** (sample_width - 1) + (128 if sample_width == 1 else 0))
        .astype("<i8")
        .repeat(n_channels)
    )
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as file:
        file.setparams((n_channels, sample_width, sample_rate, 0, "NONE", ""))
        file.writeframes(
            samples.view(np.uint8).reshape(-1, 8)[:, :sample_width].tobytes()
        )
    return buffer.getvalue()


@pytest.fixture
def recogniser(tmp_path):
    model_dir = tmp_path / "speech"
    frame_size = SAMPLE_RATE // 50
    templates = np.sin(
        2
        * np.pi
        * np.outer(np.arange(frame_size), list(TONE_FREQUENCIES.values()))
        / SAMPLE_RATE
    )
    write_model(
        model_dir,
        inputs={"input_values": "float32"},
        constants={
            "shape": np.array([1, -1, frame_size]),
            "templates": templates.astype(np.float32),
        },
        nodes=[
            ("frames", "Reshape", "input_values", "shape"),
            ("logits", "MatMul", "frames", "templates"),
        ],
    )
    write_file(
        model_dir / "vocab.json", json.dumps({"<pad>": 0, "|": 1, "A": 2, "B": 3})
    )
    return CtcRecogniser(str(model_dir), window_seconds=1)


@pytest.fixture
def encoder(tmp_path):
    model_dir = tmp_path / "sentences"
    write_model(
        model_dir,
        inputs={"input_ids": "int64", "attention_mask": "int64"},
        constants={"vectors": np.eye(len(VOCABULARY), dtype=np.float32)},
        nodes=[("last_hidden_state", "Gather", "vectors", "input_ids")],
    )
    tokenizer = Tokenizer(
        WordLevel(
            {word: token_id for token_id, word in enumerate(VOCABULARY)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.post_processor = TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_padding(length=9)
    tokenizer.enable_truncation(2)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return SentenceEncoder(str(model_dir), window_tokens=4)


@pytest.mark.parametrize(
    "layout", [(16_000, 1, 2), (8_000, 1, 1), (44_100, 2, 3), (48_000, 2, 4)], ids=str
)
def test_transcribes_full_recording_at_any_sample_rate_and_bit_depth(
    recogniser, layout
):
    assert recogniser(synthesize_wav("|AAB-BA||-" * 3, *layout)) == "ABBA ABBA ABBA"


@pytest.mark.parametrize(
    "audio",
    [b"", b"no header at all", synthesize_wav("A")[:44]],
    ids=["empty", "raw", "header only"],
)
def test_recogniser_rejects_empty_or_invalid_audio(recogniser, audio):
    with pytest.raises((EOFError, ValueError, wave.Error)):
        recogniser(audio)


def test_encoder_pools_all_tokens_of_long_text_and_ignores_padding(encoder):
    embeddings = encoder(["AB", "AB " * 149 + "cough", ""])
    counts = np.array([[0, 1, 1, 0, 0], [0, 50, 149, 0, 1], [0, 1, 0, 0, 0]])
    np.testing.assert_allclose(
        embeddings, counts / np.linalg.norm(counts, axis=1, keepdims=True), rtol=1e-6
    )


def test_answers_questions_with_models_loaded_on_executors(
    spark, tmp_path, recogniser, encoder
):
    # Calling the models on the driver loads their ONNX sessions, which must not be serialized with them.
    assert encoder([recogniser(synthesize_wav("AB"))]).any()
    audio = {
        "heard": synthesize_wav("AB|BA"),
        "written": synthesize_wav("A"),
        "broken": b"",
    }
    questions = [(1, "heard", "AB"), (2, "written", "cough"), (3, "broken", "cough")]
    answers_df = answer_questions(
        create_literal_df(
            spark, questions, "request_id bigint, patient_id string, question string"
        ),
        create_literal_df(spark, audio.items(), "patient_id string, audio binary"),
        create_literal_df(
            spark,
            [("written", "AB " * 300 + "\n" + "cough " * 99)],
            "patient_id string, transcript string",
        ),
        f"{tmp_path}/store",
        Models(recogniser, encoder, lambda prompt: prompt.split("Context:\n")[1][:5]),
    )
    expected = [
        (1, "answered", "AB BA"),
        (2, "answered", "cough"),
        (3, "no_context", None),
    ]
    assert_rows(answers_df.select("request_id", "status", "response"), expected)
