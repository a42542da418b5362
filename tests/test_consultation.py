"""Tests for transcription, indexing and question answering. All patients, transcripts and questions are synthetic."""

from dataclasses import replace
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PythonException

from quadrel.frames import create_literal_df
from quadrel.plans.consultation import queries
from quadrel.plans.consultation.answering import answer_questions
from quadrel.plans.consultation.files import (
    build_file_inventory,
    read_recordings,
    read_transcripts,
)
from quadrel.plans.consultation.models import STAND_INS, character_encoder
from quadrel.plans.consultation.stores import TranscriptStore, VectorStore
from tests.support import slow
from tests.support.compare import assert_rows
from tests.support.data import read_rows, write_file, write_tables


class CallRecorder:
    """Record model inputs on disk so that calls from any Spark worker can be inspected."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder, self.counted = folder, set()

    def recogniser(self):
        folder = self.folder

        def recognise(audio: bytes) -> str:
            (folder / uuid4().hex).write_bytes(audio)
            return audio.decode("ascii")

        return recognise

    def encoder(self):
        folder = self.folder

        def encode(texts):
            for text in texts:
                (folder / uuid4().hex).write_text(text)
            return character_encoder(texts)

        return encode

    def since_last_asked(self) -> list[bytes]:
        new_paths = set(self.folder.iterdir()) - self.counted
        self.counted |= new_paths
        return sorted(path.read_bytes() for path in new_paths)


@pytest.fixture
def calls(tmp_path):
    return CallRecorder(tmp_path / "calls")


def transcripts(spark, **texts):
    return create_literal_df(
        spark, texts.items(), "patient_id string, transcript string"
    )


def test_transcribes_only_missing_recordings_and_retries_only_failures(
    spark, tmp_path, calls
):
    store = TranscriptStore(spark, f"{tmp_path}/store")
    store.append(transcripts(spark, A="", N="no audio"))
    audio = {"A": b"known", "B": b"same", "C": b"same", "D": b"\xff"}
    recordings_df = create_literal_df(
        spark, audio.items(), "patient_id string, audio binary"
    )
    unchanged_rows = [
        ("A", "stored", ""),
        ("N", "stored", "no audio"),
        ("D", "failed", None),
    ]
    for status, expected_calls in [
        ("transcribed", [b"same", b"same", b"\xff"]),
        ("stored", [b"\xff"]),
    ]:
        result_df = store.transcribe_missing(recordings_df, calls.recogniser())
        assert_rows(
            result_df, [*unchanged_rows, ("B", status, "same"), ("C", status, "same")]
        )
        assert calls.since_last_asked() == expected_calls


def test_indexed_patients_are_not_embedded_again(spark, tmp_path, calls):
    store = VectorStore(spark, f"{tmp_path}/store")
    store.index_missing(transcripts(spark, A="first", Blank=" "), calls.encoder())
    assert calls.since_last_asked() == [b"first"]
    added_df = store.index_missing(
        transcripts(spark, A="revised", B="second", Blank=" "), calls.encoder()
    )
    assert_rows(
        added_df, [("B", 0, "second", slow.compute_character_frequencies("second"))]
    )
    assert calls.since_last_asked() == [b"second"]


def test_interrupted_indexing_leaves_no_partially_indexed_patient(spark, tmp_path):
    def fail_on_last_chunk(texts):
        if "z" * 900 in texts:
            raise InterruptedError("stopped")
        return character_encoder(texts)

    store = VectorStore(spark, str(tmp_path))
    long_transcript_df = transcripts(
        spark, A="\n".join(letter * 900 for letter in "abcdefz")
    )
    with pytest.raises(PythonException, match="stopped"):
        store.index_missing(long_transcript_df, fail_on_last_chunk)
    assert store.read().isEmpty()
    assert store.index_missing(long_transcript_df, character_encoder).count() == 7


def test_answers_questions_from_matching_patient_files(spark, tmp_path, calls):
    files = {
        "A.wav": b"unused",
        "A.txt": "a" * 600 + "\n" + "b" * 600,
        "B.wav": b"heard",
        "Broken.wav": b"\xff",
        "Blank.wav": b"",
        "Blank.txt": "",
        "Mute.txt": "zzz",
        "Unasked.wav": b"unasked",
    }
    for name, content in files.items():
        write_file(tmp_path / "files" / name, content)
    question_rows = [
        (1, "A", "bbb"),
        (1, "A", "bbb"),
        (2, "B", "bbb"),
        (3, "B", "fail"),
        (4, "Broken", ""),
        (5, "Blank", ""),
        (6, "Mute", ""),
    ]
    questions_df = create_literal_df(
        spark, question_rows, "request_id bigint, patient_id string, question string"
    )

    def echo_context(prompt: str) -> str:
        if "fail" in prompt:
            raise TimeoutError("no reply")
        return f"\xa0{prompt.split('Context:')[1][:6]}\n"

    models = replace(STAND_INS, recogniser=calls.recogniser(), generator=echo_context)
    source_dfs = read_recordings(spark, f"{tmp_path}/files"), read_transcripts(
        spark, f"{tmp_path}/files"
    )
    for expected_calls in ([b"heard", b"\xff"], [b"\xff"]):
        assert_rows(
            answer_questions(questions_df, *source_dfs, f"{tmp_path}/store", models),
            [
                (1, "A", "answered", 1, "bbbbb"),
                (2, "B", "answered", 0, "heard"),
                (
                    3,
                    "B",
                    "error",
                    0,
                    "[LLM Error] Failed to generate response: no reply",
                ),
                (4, "Broken", "no_context", None, None),
                (5, "Blank", "no_context", None, None),
                (6, "Mute", "missing_audio", None, None),
            ],
        )
        assert calls.since_last_asked() == expected_calls
    assert VectorStore(spark, f"{tmp_path}/store/vectors").read().count() == 3


def test_file_inventory_hashes_raw_bytes(spark, tmp_path):
    files = {("A", "audio", "wav"): b"", ("A", "transcript", "txt"): b"one\r\ntwo\xff"}
    for (patient, _, extension), content in files.items():
        write_file(tmp_path / f"{patient}.{extension}", content)
    expected = [
        (patient, kind, len(content), sha256(content).hexdigest())
        for (patient, kind, _), content in files.items()
    ]
    assert_rows(build_file_inventory(spark, str(tmp_path), str(tmp_path)), expected)


def test_encoder_failure_affects_only_dependent_requests(spark, tmp_path):
    def encode_with_failures(texts):
        if any("poison" in text for text in texts):
            raise ValueError("cannot encode")
        return character_encoder(texts) * [
            [float("nan") if text == "void" else 1] for text in texts
        ]

    transcript_rows = [("A", "fine"), ("B", "a" * 900 + "\n" + "poison" * 100)]
    question_rows = [
        (1, "A", "fine"),
        (2, "A", "poison"),
        (3, "A", "void"),
        (4, "B", "aaa"),
    ]
    answers_df = answer_questions(
        create_literal_df(
            spark,
            question_rows,
            "request_id bigint, patient_id string, question string",
        ),
        create_literal_df(
            spark, [("A", b""), ("B", b"")], "patient_id string, audio binary"
        ),
        create_literal_df(
            spark, transcript_rows, "patient_id string, transcript string"
        ),
        str(tmp_path),
        replace(STAND_INS, encoder=encode_with_failures),
    )
    assert_rows(
        answers_df.select("request_id", "status"),
        [(1, "answered"), (2, "error"), (3, "error"), (4, "error")],
    )
    assert_rows(
        VectorStore(spark, f"{tmp_path}/vectors").read().select("patient_id"), [("A",)]
    )


@pytest.mark.parametrize("width", [64, 384])
def test_nearest_chunks_are_limited_to_requested_patient(spark, tmp_path, width):
    def make_embedding(first_component):
        return [first_component] + [0.0] * (width - 1)

    chunks = [(1, "other", 0.0), (2, "own", 3.0), (3, "own", -2.0)]
    data_dir = write_tables(
        tmp_path,
        questions=[
            {"request_id": 1, "patient_id": "own", "embedding": make_embedding(0.0)}
        ],
        stored_chunks=[
            {
                "chunk_id": n,
                "patient_id": patient,
                "chunk_text": "",
                "embedding": make_embedding(x),
            }
            for n, patient, x in chunks
        ],
    )
    result_df = queries.consult_nearest_chunks(spark, data_dir, k=5, width=width)
    assert_rows(result_df, [(1, "own", 3, "", 4.0), (1, "own", 2, "", 9.0)])


def test_chunks_full_transcripts(spark, data_dir):
    expected = [
        (*row[:3], len(row[2]))
        for row in slow.index_transcripts(read_rows(data_dir, "transcripts"))
    ]
    assert_rows(queries.consult_chunk_transcripts(spark, data_dir), expected)


def test_index_build_adds_only_unindexed_patients(spark, data_dir):
    indexed_ids = {row["patient_id"] for row in read_rows(data_dir, "stored_chunks")}
    expected = slow.index_transcripts(
        [
            row
            for row in read_rows(data_dir, "transcripts")
            if row["patient_id"] not in indexed_ids
        ]
    )
    assert_rows(queries.consult_index_build(spark, data_dir), expected, tolerance=0)
