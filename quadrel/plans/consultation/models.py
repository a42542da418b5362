"""The three models used by the consultation jobs, and stub implementations that need no weights."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from quadrel.operators.inference import Encoder

EMBEDDING_WIDTH = 64
MAX_ECHO_LENGTH = 2_000


@dataclass(frozen=True)
class Models:
    """The speech recognition, text embedding and text generation models. Each may raise on an individual input."""

    recogniser: Callable[[bytes], str]
    encoder: Encoder
    generator: Callable[[str], str]


def digest_recogniser(audio: bytes) -> str:
    """Stub recogniser: return the upper-case SHA-256 digest of a WAV file."""
    if not audio.startswith(b"RIFF"):
        raise ValueError("not a WAV file")
    return hashlib.sha256(audio).hexdigest().upper()


def character_encoder(texts: Sequence[str]) -> np.ndarray:
    """Stub encoder: embed each text as the relative frequencies of its code points modulo ``EMBEDDING_WIDTH``."""
    embeddings = np.zeros((len(texts), EMBEDDING_WIDTH))
    for row, text in enumerate(texts):
        code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        embeddings[row] = np.bincount(
            code_points % EMBEDDING_WIDTH, minlength=EMBEDDING_WIDTH
        ) / max(len(text), 1)
    return embeddings


def echo_generator(prompt: str) -> str:
    """Stub generator: return the prompt unchanged, or raise if it exceeds the context limit."""
    if len(prompt) > MAX_ECHO_LENGTH:
        raise ValueError("too long")
    return prompt


STAND_INS = Models(digest_recogniser, character_encoder, echo_generator)
