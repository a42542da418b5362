"""Test the minimal perfect hash, and check line deduplication against a dictionary-based reference."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from quadrel.frames import create_literal_df
from quadrel.llm.line_dedup import build_line_index, drop_repeated_lines
from quadrel.llm.perfect_hash import NO_SLOT, PerfectHash
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_rows, get_physical_plan


def make_multiline_corpus() -> list[tuple]:
    rng = random.Random(0)
    lines = [generate_text(seed, 4) for seed in range(150)] + [
        "a very common footer"
    ] * 60
    lines += [
        "",
        "123456789",
        "1234567890",
        "\xa01234567890",
        "é" * 9,
        "é" * 10,
        "É" * 10,
    ] * 3
    lines += [" \tA Very Common FOOTER\r"] * 3
    rows = [(100 + i, "\n".join(rng.choices(lines, k=5))) for i in range(120)]
    return [
        *rows,
        (99, "only here twice\nonly here twice\n"),
        rows[0],
        *make_edge_case_documents(),
    ]


def compute_expected_line_dedup(rows: list[tuple], min_docs: int = 2) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    def nulls_last_key(doc_id: int | None) -> tuple:
        return doc_id is None, doc_id or 0

    doc_keys_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for key in filter(
            lambda key: len(key) >= 10, map(normalise_line, (text or "").split("\n"))
        ):
            doc_keys_by_line[key].add(nulls_last_key(doc_id))
    for doc_id, text in rows:
        lines = [
            (line, doc_keys_by_line[normalise_line(line)])
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, doc_keys in lines
            if len(doc_keys) < min_docs or min(doc_keys) == nulls_last_key(doc_id)
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
                "dropped",
            )
        )
    return results


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_perfect_hash_assigns_unique_slot_per_key(n_keys):
    keys, unknown_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, n_keys, 2), np.uint64
    )
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert all(NO_SLOT <= slot < n_keys for slot in perfect_hash.slots(unknown_keys))
    assert 8 * perfect_hash.words.nbytes <= 4 * n_keys + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("memory_bytes", [1 << 20, 100])
def test_dedup_matches_reference_whether_or_not_index_fits_in_memory(
    spark, tmp_path, memory_bytes
):
    rows = make_multiline_corpus()
    docs = documents(spark, rows)
    index = build_line_index(docs, str(tmp_path / "index"), shard_lines=16)
    assert index.n_shards > 4
    for min_docs in (2, 4):
        deduped_df = drop_repeated_lines(
            docs, index, min_docs=min_docs, memory_bytes=memory_bytes
        )
        assert deduped_df.columns == docs.columns
        actual_df = deduped_df.select(
            "doc_id", "text", "n_lines", "n_dropped", "dropped"
        )
        assert_rows(actual_df, compute_expected_line_dedup(rows, min_docs))


def test_index_lookup_avoids_join_and_shuffle(spark):
    docs = create_literal_df(
        spark,
        [(1, "no line repeats"), (2, "in these two texts")],
        "id int, body string",
    )
    deduped_df = drop_repeated_lines(docs, doc_id="id", text="body")
    assert "Join" not in get_physical_plan(
        deduped_df
    ) and "Exchange" not in get_physical_plan(deduped_df)
    assert_rows(
        deduped_df, [(1, "no line repeats", 1, 0), (2, "in these two texts", 1, 0)]
    )


def test_missing_index_folder_raises_error(spark, tmp_path):
    docs = documents(spark, [(1, "the same long line"), (2, "the same long line")])
    index = replace(
        build_line_index(docs, str(tmp_path / "index")),
        folder=str(tmp_path / "elsewhere"),
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        drop_repeated_lines(docs, index).collect()
