"""Tests for CSV, JSON, keyed file and SQL file sources. All corrupt records are synthetic."""

import gzip
import json
import random
import tracemalloc
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from quadrel.frames import create_literal_df
from quadrel.sources import keyed_files
from quadrel.sources.csv_files import (
    describe_csv,
    scan_csv_with_schema,
    scan_csv_inferred,
    scan_csv_text,
    scan_csv_typed,
)
from quadrel.sources.formats import CSV
from quadrel.sources.json_files import (
    scan_documents,
    scan_json_inferred,
    write_documents,
    parse_documents,
)
from quadrel.sources.keyed_files import scan_keyed_files
from quadrel.sources.schema_files import read_schema_file
from quadrel.sources.sql_files import materialize_view
from tests.support.compare import assert_rows
from tests.support.data import write_file


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "é",
        "\ufeff",
        "'",
        "\u2028",
    ]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(3000)),
        "x" * 100_000,
    ]
    rows = [
        (a, datetime(2021, 3, 28, 2, 30, 0, n), n / 7, b)
        for n, (a, b) in enumerate(zip(texts, texts[::-1]))
    ]
    source_df = create_literal_df(
        spark, rows, "a string, at timestamp_ntz, amount double, b string"
    )
    CSV.write(source_df, f"{tmp_path}/csv")
    assert_rows(
        scan_csv_with_schema(spark, f"{tmp_path}/csv", dict(source_df.dtypes)),
        rows,
        tolerance=0,
    )


def test_csv_with_schema_matches_columns_by_name_and_fails_on_type_mismatch(
    spark, tmp_path
):
    write_file(
        tmp_path / "good/a.csv.gz",
        gzip.compress("\ufeffextra,n,id\r\nx,1,a\r\n".encode()),
    )
    write_file(tmp_path / "bad/a.csv", "id,n\na,94 min\n")
    schema = {"id": "string", "n": "int"}
    assert_rows(scan_csv_with_schema(spark, f"{tmp_path}/good", schema), [("a", 1)])
    with pytest.raises(SparkRuntimeException, match="MALFORMED_RECORD"):
        scan_csv_with_schema(spark, f"{tmp_path}/bad", schema).collect()
    with pytest.raises(FileNotFoundError):
        scan_csv_text(spark, f"{tmp_path}/absent")


def test_reads_single_fully_quoted_csv_file(spark, tmp_path):
    write_file(tmp_path / "a.csv", '"n","id"\r\n"","a\r\nb"\r\n"7",""\r\n"8","c\r"\r\n')
    result_df = scan_csv_with_schema(
        spark, f"{tmp_path}/a.csv", {"id": "string", "n": "int"}
    )
    assert_rows(result_df, [("a\r\nb", None), ("", 7), ("c\r", 8)])


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x,y\n1,2\n")
    write_file(tmp_path / "b.csv", "y,x\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        scan_csv_text(spark, str(tmp_path)).collect()


def test_csv_schema_inference_uses_every_value(spark, tmp_path):
    header = "whole,huge,fraction,code,padded,word,blank\n"
    write_file(tmp_path / "a.csv", header + "1,1,1,1,1,1,\n" * 50)
    write_file(
        tmp_path / "b.csv",
        header + '-5,9223372036854775808,1e-2,12D, 428,"None, é",""\n',
    )
    assert_rows(
        describe_csv(spark, str(tmp_path)),
        [
            ("whole", "integer", 51, 0, None),
            ("huge", "decimal", 51, 0, None),
            ("fraction", "decimal", 51, 0, None),
            ("code", "text", 51, 0, 53),
            ("padded", "text", 51, 0, 54),
            ("word", "text", 51, 0, 57),
            ("blank", "text", 51, 51, 0),
        ],
    )
    typed_df = scan_csv_inferred(spark, str(tmp_path))
    assert_rows(
        typed_df,
        [(1, 1.0, 1.0, "1", "1", "1", None)] * 50
        + [(-5, 2.0**63, 0.01, "12D", " 428", "None, é", None)],
    )


def test_typed_csv_casts_columns_by_name_and_flags_malformed_rows(spark, tmp_path):
    write_file(
        tmp_path / "source=a/x.csv",
        'id,n,day\n1,-07,2021-02-01\n"",94 min,soon\nNone,1234567890,\n',
    )
    write_file(tmp_path / "source=b/x.csv", "day,other,n,id\n2021-02-30,x,5,2\n")
    write_file(tmp_path / "source=c/x.csv", "id,n\n3,5\n")
    schema = {"id": "string", "n": "int", "day": "timestamp_ntz"}
    assert_rows(
        scan_csv_typed(
            spark,
            str(tmp_path),
            [f"source={source}/x.csv" for source in "abc"],
            schema,
            {"source": "string"},
        ),
        [
            ("a", "1", -7, datetime(2021, 2, 1), False),
            ("a", None, None, None, True),
            ("a", "None", None, None, True),
            ("b", "2", 5, None, False),
            ("c", "3", 5, None, True),
        ],
    )


def test_read_schema_file_maps_known_types_and_rejects_unknown_types(tmp_path):
    write_file(
        tmp_path / "good.csv",
        "column_name,data_type\nid,str\nn,int\nx,float\nday,datetime\n",
    )
    write_file(tmp_path / "bad.csv", "column_name,data_type\nid,uuid\n")
    assert read_schema_file(tmp_path / "good.csv") == {
        "id": "string",
        "n": "int",
        "x": "double",
        "day": "timestamp_ntz",
    }
    with pytest.raises(ValueError, match="uuid"):
        read_schema_file(tmp_path / "bad.csv")


def test_parse_documents_enforces_types_and_flags_malformed_json(spark):
    valid_cases = {
        '{"t": "", "n": -3, "day": "1/2/69", "_id": {"x": 1}}': (
            "",
            -3,
            datetime(1969, 2, 1),
        ),
        ' {"t": 1984, "n": null, "day": 5}\t': ("1984", None, None),
        '{"t": {"a": [1, true, "é"]}, "T": "other", "N": "x"}': (
            '{"a":[1,true,"é"]}',
            None,
            None,
        ),
        '{"t": "\\u00e9\\n"}': ("é\n", None, None),
        "{}": (None, None, None),
    }
    invalid_int_docs = [
        f'{{"n": {value}}}'
        for value in ('"3"', '""', "3.0", "1e2", "true", "[3]", "2147483648")
    ]
    malformed_docs = [
        "",
        "null",
        "[{}]",
        '{"t": "a"',
        '{"t": "a"} x',
        "{}{}",
        "{},{}",
        "{'t': 1}",
        '{"t": NaN}',
    ]
    documents_df = create_literal_df(
        spark,
        [(doc, doc) for doc in [*valid_cases, *invalid_int_docs, *malformed_docs]],
        "given string, doc string",
    )
    parsed_rows = parse_documents(
        documents_df, "doc", {"t": "string", "n": "int", "day": "timestamp_ntz"}
    ).collect()
    assert {
        row.given: row[1:4] for row in parsed_rows if not row.is_malformed
    } == valid_cases
    assert [
        row.given for row in parsed_rows if row.is_malformed
    ] == invalid_int_docs + malformed_docs


def test_documents_keep_null_fields_on_write_and_omit_ids_on_read(spark, tmp_path):
    rows = [("a", None), (None, datetime(2021, 3, 28, 2, 30, 0, 5))]
    records_df = create_literal_df(spark, rows, "name string, at timestamp_ntz")
    write_documents(records_df, f"{tmp_path}/collection", lit("id"))
    lines = [
        line
        for file in tmp_path.glob("collection/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [sorted(json.loads(line)) for line in lines] == [["_id", "at", "name"]] * 2
    assert_rows(
        scan_documents(spark, f"{tmp_path}/collection", dict(records_df.dtypes)), rows
    )


def test_json_schema_inference_uses_every_file(spark, tmp_path):
    write_file(
        tmp_path / "a.json",
        '[\n{"id": 1, "code": "007", "unset": null},\n{"id": 2, "blank": ""}\n]',
    )
    write_file(tmp_path / "b.json", '[{"rare": 5, "id": 3}]')
    write_file(tmp_path / "c.json", "[\n]")
    records_df = scan_json_inferred(
        spark, str(tmp_path), expected={"id": "string", "unset": "bigint"}
    )
    assert dict(records_df.dtypes) == {
        "id": "bigint",
        "unset": "bigint",
        "blank": "string",
        "code": "string",
        "rare": "bigint",
    }
    assert_rows(
        records_df,
        [
            (1, None, None, "007", None),
            (2, None, "", None, None),
            (3, None, None, None, 5),
        ],
    )


def test_reads_keyed_files_in_full_including_empty_files(spark, tmp_path):
    files = {
        "A1.txt": b"a\r\nb\n",
        "a1.txt": b"",
        "deep/er/B.2.txt": b"\xff\0",
        "skipped.wav": b"x",
        "deep/txt": b"x",
    }
    for name, content in files.items():
        write_file(tmp_path / name, content)
    for folder in (str(tmp_path), f"file:{tmp_path}"):
        assert dict(scan_keyed_files(spark, folder, "txt").collect()) == {
            "A1": b"a\r\nb\n",
            "a1": b"",
            "B.2": b"\xff\0",
        }


def test_lists_flat_folder_in_bounded_memory(tmp_path):
    for i in range(5_000):
        (tmp_path / f"{i}.wav").touch()
    tracemalloc.start()
    n_files = sum(
        is_file
        for _, is_file in keyed_files._list_entries(
            *keyed_files.resolve_arrow_filesystem(str(tmp_path)), False
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_files == 5_000 and peak_bytes < 100_000


def test_materialize_view_runs_sql_file_against_supplied_tables(spark, tmp_path):
    write_file(tmp_path / "total.sql", "SELECT sum(id) FROM {numbers}")
    for count, total in [(4, 6), (5, 10)]:
        view_df = materialize_view(
            spark,
            tmp_path / "total.sql",
            {"numbers": spark.range(count)},
            f"{tmp_path}/view",
        )
        assert_rows(view_df, [(total,)])


@pytest.mark.parametrize(
    "content", ['{"n": 1}\n{"n": 2}\n', '[{"n": 1},\n{"n": 2}]', '[{"n": 1}, {"n": 2}]']
)
def test_inferred_json_reads_all_records_from_json_lines_and_arrays(
    spark, tmp_path, content
):
    write_file(tmp_path / "records.json", content)
    assert_rows(scan_json_inferred(spark, str(tmp_path)), [(1,), (2,)])
