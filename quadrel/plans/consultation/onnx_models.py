"""A recogniser and an encoder for :class:`Models` that run user-supplied neural models with ONNX Runtime.

No weights are bundled. Each takes a directory containing an exported ``model.onnx``, which must be readable
on every executor, for example via ``spark.archives``. Requires the package's ``onnx`` extra.
"""

import io
import json
import math
import wave
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import batched, groupby
from pathlib import Path

import numpy as np
import onnxruntime
from tokenizers import Tokenizer

SAMPLE_RATE = 16_000
WORD_SEPARATOR = "|"
WINDOWS_PER_RUN = 32


@dataclass(frozen=True)
class _LazyOnnxModel:
    """A model that pickles only its configuration and is loaded lazily on the executors."""

    folder: str

    def __reduce__(self):
        return type(self), astuple(self)

    @cached_property
    def _session(self) -> onnxruntime.InferenceSession:
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(Path(self.folder, "model.onnx"), options)

    def _run(self, **inputs: np.ndarray) -> np.ndarray:
        """Run inference with only the ``inputs`` that the model declares, and return its first output."""
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]


@dataclass(frozen=True)
class CtcRecogniser(_LazyOnnxModel):
    """Speech recogniser using a character-level CTC model on raw 16 kHz audio.

    Requires ``vocab.json`` in the model directory. Recordings of any length are transcribed in full,
    in windows of at most ``window_seconds``.
    """

    window_seconds: int = 30

    def __call__(self, audio: bytes) -> str:
        """Transcribe a PCM WAV file. Raises if the file is invalid or empty."""
        samples, sample_rate = _decode_mono_wav(audio)
        windows = np.array_split(
            samples, math.ceil(len(samples) / (sample_rate * self.window_seconds))
        )
        logits = np.concatenate(
            [
                self._run(input_values=_preprocess_audio(window, sample_rate))[0]
                for window in windows
            ]
        )
        chars = (
            self._letters.get(token_id, "")
            for token_id, _ in groupby(logits.argmax(axis=1).tolist())
        )
        return " ".join("".join(chars).replace(WORD_SEPARATOR, " ").split())

    @cached_property
    def _letters(self) -> dict[int, str]:
        """Mapping of token ID to character, excluding the CTC blank and other special tokens such as ``<pad>``."""
        vocabulary = json.loads(
            Path(self.folder, "vocab.json").read_text(encoding="utf-8")
        )
        return {
            token_id: token for token, token_id in vocabulary.items() if len(token) == 1
        }


@dataclass(frozen=True)
class SentenceEncoder(_LazyOnnxModel):
    """Texts to unit vectors: the mean of a transformer's token vectors. Its ``tokenizer.json`` lies beside it.

    A text of any length is embedded whole, in windows of at most ``window_tokens``.
    """

    window_tokens: int = 256

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""
        windows = [
            [encoding, *encoding.overflowing]
            for encoding in map(self._tokenizer.encode, texts)
        ]
        token_ids = [window.ids for text_windows in windows for window in text_windows]
        window_sums = np.concatenate(
            [self._token_sums(batch) for batch in batched(token_ids, WINDOWS_PER_RUN)]
        )
        text_sums = np.add.reduceat(
            window_sums, np.cumsum([0, *map(len, windows[:-1])])
        )
        norms = np.linalg.norm(text_sums, axis=1, keepdims=True)
        return text_sums / np.where(norms > 0, norms, 1)

    def _token_sums(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        token_mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        ids = np.zeros(token_mask.shape, dtype=np.int64)
        ids[token_mask] = [token_id for window in windows for token_id in window]
        embeddings = self._run(
            input_ids=ids,
            attention_mask=token_mask.astype(np.int64),
            token_type_ids=np.zeros_like(ids),
        )
        return embeddings.sum(axis=1, where=token_mask[:, :, None])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(str(Path(self.folder, "tokenizer.json")))
        tokenizer.no_padding()
        # Truncated tokens are returned as additional windows in ``overflowing``.
        tokenizer.enable_truncation(self.window_tokens)
        return tokenizer


def _decode_mono_wav(audio: bytes) -> tuple[np.ndarray, int]:
    """Decode a WAV file, average its channels to mono, and return the unnormalised samples and the sample rate."""
    with wave.open(io.BytesIO(audio)) as wav_file:
        n_channels, sample_width, sample_rate, n_frames, *_ = wav_file.getparams()
        pcm_bytes = np.frombuffer(wav_file.readframes(n_frames), np.uint8).reshape(
            -1, n_channels, sample_width
        )
    if not pcm_bytes.size:
        raise ValueError("the recording is empty")
    samples = pcm_bytes @ 256.0 ** np.arange(sample_width)
    # Only 8-bit samples are unsigned.
    if sample_width > 1:
        samples[pcm_bytes[:, :, -1] >= 128] -= 256.0**sample_width
    return samples.mean(axis=1), sample_rate


def _preprocess_audio(samples: np.ndarray, sample_rate: int) -> np.ndarray:
    """Resample a window to the model's rate, normalise it to zero mean and unit variance, and add a batch dimension."""
    if sample_rate != SAMPLE_RATE:
        samples = np.fft.irfft(
            np.fft.rfft(samples), round(len(samples) * SAMPLE_RATE / sample_rate)
        )
    return ((samples - samples.mean()) / (samples.std() or 1)).astype(np.float32)[None]
