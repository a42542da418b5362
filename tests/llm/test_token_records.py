"""Tests that record files store the tokenizer's ids in doc_id order, with independently verified TFRecord framing."""

import random
import struct
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from quadrel.llm.checksums import Crc32c
from quadrel.llm.pieces import read_tokenizer
from quadrel.llm.token_records import TokenRecords
from tests.llm.support import documents, make_edge_case_documents, generate_text

TOKENIZER = "byte_bpe_50k.json"
ROWS = make_edge_case_documents() + [(100 + i, generate_text(i, 50)) for i in range(60)]


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def append_checksum(data: bytes) -> bytes:
    crc = bitwise_crc32c(data)
    return data + struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    token_records = TokenRecords(spark, str(tmp_path_factory.mktemp("records")))
    token_records.write(
        documents(spark, ROWS), read_tokenizer(TOKENIZER), end_id=0, file_bytes=2_000
    )
    return token_records


@pytest.fixture
def one_record(spark, tmp_path):
    token_records = TokenRecords(spark, str(tmp_path))
    token_records.write(
        documents(spark, [(7, "a b")]), read_tokenizer(TOKENIZER), end_id=70_000
    )
    return token_records, next((tmp_path / "records").iterdir())


def test_crc32c_matches_test_vectors_and_reference_implementation():
    rng = random.Random(0)
    samples = [
        b"123456789",
        bytes(32),
        *(rng.randbytes(size) for size in [*range(140), 5_000]),
    ]
    checksums = Crc32c().plain(samples).tolist()
    assert checksums[:2] == [0xE3069283, 0x8A9136AA]
    assert checksums == list(map(bitwise_crc32c, samples))


def test_all_rows_round_trip_in_doc_id_order(records):
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    rows = sorted(records.read().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]
    assert sorted(((row.doc_id, row.ids) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert records.files().count() > 4


def test_shuffled_read_is_complete_and_deterministic_per_seed(records):
    def collect_shuffled(seed: int) -> list[tuple]:
        return [
            (row.doc_id, row.ids)
            for row in records.read_shuffled(seed, packed=True).collect()
        ]

    shuffled = collect_shuffled(1)
    unshuffled = [(row.doc_id, row.ids) for row in records.read(packed=True).collect()]
    assert shuffled == collect_shuffled(1) != collect_shuffled(2)
    assert sorted(shuffled, key=repr) == sorted(unshuffled, key=repr)


def test_orphan_file_from_failed_task_attempt_is_ignored(records):
    Path(records.folder, "records", "00000000-000000-lost.tfrecord").write_bytes(
        b"cut off"
    )
    assert records.read().count() == len(ROWS)


def test_frame_matches_documented_binary_layout(one_record):
    records, file = one_record
    payload = struct.pack("<q?B3I", 7, True, 4, 64, 275, 70_000)
    assert file.read_bytes() == append_checksum(
        struct.pack("<Q", len(payload))
    ) + append_checksum(payload)
    assert records.index().collect() == [(file.name, 0, len(payload) + 16, 7, 0, 3)]


def test_corruption_is_detected(one_record):
    records, file = one_record
    original = file.read_bytes()
    # Corrupt the length field, corrupt the payload, then truncate the file.
    for corrupted in (
        original[:5] + b"\x7f" + original[6:],
        original[:24] + b"\xff" + original[25:],
        original[:-3],
        b"",
    ):
        file.write_bytes(corrupted)
        for df in (records.read(), records.read_shuffled(0)):
            with pytest.raises(PythonException, match="DamagedRecords"):
                df.collect()


def test_write_fails_if_output_already_exists(spark, records):
    with pytest.raises(AnalysisException, match="already exists"):
        records.write(documents(spark, ROWS), read_tokenizer(TOKENIZER), end_id=0)
