"""Tests for splitting JSON array files into elements in bounded memory. All malformed files are synthetic."""

import gzip
import io
import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadrel.sources.json_arrays import MALFORMED_ELEMENT, iter_array_elements
from quadrel.sources.json_files import scan_json_typed
from quadrel.sources.schema_files import MALFORMED_COLUMN
from tests.support.compare import assert_rows

SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text()
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@given(st.lists(VALUES), st.integers(1, 40), st.sampled_from([None, 2]), st.booleans())
def test_parses_elements_across_read_boundaries(
    values, chars_per_read, indent, ensure_ascii
):
    stream = io.StringIO(json.dumps(values, indent=indent, ensure_ascii=ensure_ascii))
    assert list(map(json.loads, iter_array_elements(stream, chars_per_read))) == values


@pytest.mark.parametrize("chars_per_read", [1, 1_000])
@pytest.mark.parametrize(
    "text",
    [
        " ",
        "{}",
        "[",
        "[{}",
        "[{},]",
        "[,{}]",
        "[{} {}]",
        "[{}] x",
        "[{}][{}]",
        '[{"a": "b]',
        "[{'a': 1}]",
    ],
)
def test_invalid_array_ends_with_malformed_marker(text, chars_per_read):
    assert (
        list(iter_array_elements(io.StringIO(text), chars_per_read))[-1]
        == MALFORMED_ELEMENT
    )


def test_reads_incrementally_and_stops_at_first_syntax_error():
    stream = io.StringIO('[{"a": 1}, {"a" "b"}' + ', {"a": 2}' * 10_000 + "]")
    assert list(iter_array_elements(stream, 100)) == ['{"a": 1}', MALFORMED_ELEMENT]
    assert stream.tell() == 100


def test_preserves_partition_values_for_large_compressed_and_malformed_files(
    spark, tmp_path
):
    folder = "shop=a%2Fb [c]/at=2025-01-02 03%3A04%3A05"
    timestamp = datetime(2025, 1, 2, 3, 4, 5)
    records = [{"n": number, "note": "é" * 60} for number in range(25_000)]
    contents = {
        "large.json.gz": gzip.compress(
            json.dumps(records, indent=1, ensure_ascii=False).encode()
        ),
        "marked.json": '[{"n": -1}]'.encode("utf-8-sig"),
        "broken.json": b'[{"n": -2}] [{"n": -3}]',
        "none.json": b"[ ]",
    }
    (tmp_path / folder).mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / folder / name).write_bytes(content)
    files = [f"{folder}/{name}" for name in contents]
    partition_schema = {"shop": "string", "at": "timestamp_ntz"}
    result_df = scan_json_typed(
        spark, str(tmp_path), files, {"n": "int"}, partition_schema, multi_line=True
    )
    expected = [
        ("a/b [c]", timestamp, number, number is None)
        for number in [None, *range(-2, 25_000)]
    ]
    assert_rows(result_df.select("shop", "at", "n", MALFORMED_COLUMN), expected)


def test_single_file_elements_are_parsed_across_multiple_partitions(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps([{"n": number} for number in range(1_000)])
    )
    result_df = scan_json_typed(
        spark, str(tmp_path), ["one.json"], {"n": "int"}, {}, multi_line=True
    )
    rows = result_df.selectExpr("n", "spark_partition_id() AS task").collect()
    assert sorted(row.n for row in rows) == list(range(1_000))
    assert len({row.task for row in rows}) > 1
