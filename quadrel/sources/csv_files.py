"""Readers for CSV files with a header row, using a declared or inferred schema.

Scans accept Spark's CSV options. Quoted line breaks are preserved by default, which limits each file to
one task; pass ``multiLine=False`` to make large files without them splittable.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quadrel.functions.dates import parse_iso_date
from quadrel.functions.sql_text import literal, quoted
from quadrel.operators.melting import reindex_by_columns, melt
from quadrel.session import run_concurrently
from quadrel.sources.folders import Folder, resolve_folder_and_pattern, literal_pattern
from quadrel.sources.formats import CSV
from quadrel.sources.schema_files import MALFORMED_COLUMN
from quadrel.sources.stored import align_to_schema

# Any integer with this many digits fits in 32 bits. Use 10 to accept the full 32-bit range.
INT_DIGITS = 9

_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_NUMBER_PATTERN = literal(r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
_NON_FINITE_PATTERN = literal(r"\A(?i:nan|[+-]?inf(inity)?)\z")

# Ordered from narrowest to widest; a column's inferred type is the widest among its values.
KIND_TO_SPARK_TYPE = {"integer": "bigint", "decimal": "double", "text": "string"}

_CORRUPT_RECORD_COLUMN = "_ragged_record"


def scan_csv_text(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Read a CSV file or folder as string columns, taking column names from the shared header."""
    header, line_sep = _read_header(*resolve_folder_and_pattern(spark, folder))
    if not header:
        raise FileNotFoundError(f"no CSV file with a header in {folder}")
    return CSV.read(
        spark,
        [folder],
        dict.fromkeys(header, "string"),
        **{"lineSep": line_sep, **options},
    )


def scan_csv_with_schema(
    spark: SparkSession, folder: str, columns: Mapping[str, str], **options
) -> DataFrame:
    """Read the declared columns of a trusted export, matched by name. A value that cannot be cast fails the job.

    Empty fields in non-string columns become null, whether or not they are quoted.
    """

    def build_cast_expr(name: str, data_type: str) -> str:
        field = quoted(name)
        error_expr = f"raise_error({literal(f'MALFORMED_RECORD: {name} is no {data_type}: ')} || {field})"
        strict_cast = f"CASE WHEN {field} != '' THEN coalesce(try_cast({field} AS {data_type}), {error_expr}) END"
        return field if data_type == "string" else f"{strict_cast} AS {field}"

    return scan_csv_text(spark, folder, mode="FAILFAST", **options).selectExpr(
        *map(build_cast_expr, columns, columns.values())
    )


def scan_csv_inferred(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Read a CSV folder with the types inferred by :func:`describe_csv`. Only empty fields become null."""
    raw_df = scan_csv_text(spark, folder, nullValue="", **options)
    inferred_kinds = dict(
        describe_csv(spark, folder, **options).select("column_name", "kind").collect()
    )
    return align_to_schema(
        raw_df,
        {name: KIND_TO_SPARK_TYPE[inferred_kinds[name]] for name in raw_df.columns},
    )


def describe_csv(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Profile each column and infer its type (integer, decimal or text) in one full scan.

    Spark's schema inference parses codes such as ``12D``, ``NaN`` or `` 428`` as numbers, losing the original values.
    """
    raw_df = scan_csv_text(spark, folder, nullValue="", **options)
    # Digits and signs sort before the colon, so most text is classified without evaluating a regex.
    type_rank_expr = f"""CASE WHEN value IS NULL THEN NULL
        WHEN value >= ':' OR value NOT RLIKE {_NUMBER_PATTERN} THEN 3
        WHEN value RLIKE {_INTEGER_PATTERN} AND try_cast(value AS bigint) IS NOT NULL THEN 1
        ELSE 2 END"""
    stats_df = (
        melt(raw_df, raw_df.columns)
        .groupBy("column_no")
        .agg(
            expr(f"max({type_rank_expr}) AS width"),
            expr("count(*) AS n_rows"),
            expr("count_if(value IS NULL) AS n_null"),
            expr("sum(length(value)) AS total_chars"),
        )
    )
    return reindex_by_columns(stats_df, raw_df.columns).selectExpr(
        "column_name",
        f"elt(coalesce(width, 3), {', '.join(map(literal, KIND_TO_SPARK_TYPE))}) AS kind",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_null, 0) AS n_null",
        "CASE WHEN coalesce(width, 3) = 3 THEN coalesce(total_chars, 0) END AS total_chars",
    )


def scan_csv_typed(
    spark: SparkSession,
    root: str,
    files: Sequence[str],
    columns: Mapping[str, str],
    partitions: Mapping[str, str],
    multi_line: bool = True,
    int_digits: int = INT_DIGITS,
) -> DataFrame:
    """Read untrusted CSV ``files`` from partition folders under ``root`` and cast them with :func:`cast_to_schema`.

    Columns are matched by name, so column order may differ between files. Empty fields become null.
    A record is flagged as malformed if its field count differs from the header's, or the header lacks a declared column.
    """
    root_folder = Folder(spark, root)
    patterns = list(map(literal_pattern, files))
    paths_by_layout = defaultdict(list)
    headers = run_concurrently(
        spark, [partial(_read_header, root_folder, pattern) for pattern in patterns]
    )
    for pattern, (header, line_sep) in zip(patterns, headers):
        paths_by_layout[header or tuple(columns), line_sep].append(f"{root}/{pattern}")

    def scan(header: tuple[str, ...], line_sep: str, paths: list[str]) -> DataFrame:
        raw_schema = {
            **dict.fromkeys([*header, _CORRUPT_RECORD_COLUMN], "string"),
            **partitions,
        }
        options = {
            "nullValue": "",
            "multiLine": multi_line,
            "lineSep": line_sep,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        raw_df = CSV.read(spark, paths, raw_schema, basePath=root, **options)
        missing_columns = {
            name: lit(None).cast("string") for name in columns if name not in header
        }
        is_malformed = (
            col(MALFORMED_COLUMN)
            | col(_CORRUPT_RECORD_COLUMN).isNotNull()
            | bool(missing_columns)
        )
        typed_df = cast_to_schema(
            raw_df.withColumns(missing_columns), columns, int_digits
        )
        return typed_df.select(
            *map(quoted, [*partitions, *columns]), is_malformed.alias(MALFORMED_COLUMN)
        )

    return reduce(
        DataFrame.union,
        (scan(*layout, paths) for layout, paths in paths_by_layout.items()),
    )


def cast_to_schema(
    raw_df: DataFrame, columns: Mapping[str, str], int_digits: int = INT_DIGITS
) -> DataFrame:
    """Cast string columns to their declared types.

    Invalid dates and numbers become null; an invalid number also flags its record as malformed.
    A 32-bit integer may have at most ``int_digits`` digits. A double may be NaN or infinite.
    """
    int_pattern = literal(rf"\A-?[0-9]{{1,{int_digits:d}}}\z")
    patterns_by_type = {
        "int": [int_pattern],
        "bigint": [_INTEGER_PATTERN],
        "double": [_NUMBER_PATTERN, _NON_FINITE_PATTERN],
    }
    typed_columns = {}
    malformed_conditions = ["false"]
    for name, data_type in columns.items():
        if data_type == "timestamp_ntz":
            typed_columns[name] = parse_iso_date(name)
        elif data_type != "string":
            field = quoted(name)
            is_number = " OR ".join(
                f"{field} RLIKE {pattern}" for pattern in patterns_by_type[data_type]
            )
            cast_expr = (
                f"CASE WHEN {is_number} THEN try_cast({field} AS {data_type}) END"
            )
            typed_columns[name] = expr(cast_expr)
            malformed_conditions.append(
                f"({field} IS NOT NULL AND {cast_expr} IS NULL)"
            )
    return raw_df.withColumns(
        {**typed_columns, MALFORMED_COLUMN: expr(" OR ".join(malformed_conditions))}
    )


def _read_header(folder: Folder, pattern: str) -> tuple[tuple[str, ...], str]:
    """Return the column names and line separator of the first non-empty matching file."""
    line = (folder.first_line(pattern) or "").removeprefix("\ufeff")
    header_text = line.rstrip("\r\n")
    return tuple(next(csv.reader([header_text]))), line[len(header_text) :] or "\n"
