"""JSON sources with declared or inferred schemas, and document collections stored as JSON Lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, lit

from quadrel.frames import spread
from quadrel.functions.dates import parse_dmy_date
from quadrel.functions.sql_text import literal, quoted
from quadrel.sources.folders import resolve_folder_and_pattern, literal_pattern
from quadrel.sources.formats import JSON_LINES, FileFormat
from quadrel.sources.json_arrays import scan_array_elements
from quadrel.sources.schema_files import MALFORMED_COLUMN
from quadrel.sources.stored import align_to_schema
from quadrel.sources.tables import to_ddl

DOCUMENT_ID = "_id"

_TEXT = FileFormat("text")
_CORRUPT_RECORD_COLUMN = "_unparsed_document"
_JSON_OBJECT_PATTERN = literal(r"(?s)\A\s*\{.*\}\s*\z")
_LAYOUT_SAMPLE_BYTES = 1 << 20
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_json_inferred(
    spark: SparkSession, folder: str, expected: Mapping[str, str] | None = None
) -> DataFrame:
    """Read JSON array or JSON Lines files, inferring the schema from all records.

    The layout is detected from the first line, because in ``multiLine`` mode Spark would silently read only
    one record of a JSON Lines file. ``expected`` columns come first; any that has no value in any file is
    returned as null with the given type.
    """
    source_folder, pattern = resolve_folder_and_pattern(spark, folder)
    first_line = (source_folder.first_line(pattern, _LAYOUT_SAMPLE_BYTES) or "").strip()
    is_json_lines = first_line.startswith("{") and first_line.endswith("}")
    records_df = spark.read.options(
        multiLine=not is_json_lines, mode="FAILFAST", **_STRICT_JSON
    ).json(folder)
    expected, inferred = expected or {}, dict(records_df.dtypes)
    # Spark infers an all-null field as string.
    ambiguous_columns = [
        name
        for name, data_type in expected.items()
        if inferred.get(name) == "string" != data_type
    ]
    all_null_columns = {
        name: expected[name]
        for name in ambiguous_columns
        if records_df.dropna(subset=[quoted(name)]).isEmpty()
    }
    missing_columns = {name: lit(None) for name in expected if name not in inferred}
    return align_to_schema(
        records_df.withColumns(missing_columns),
        {**expected, **inferred, **all_null_columns},
    )


def scan_json_typed(
    spark: SparkSession,
    root: str,
    files: Sequence[str],
    columns: Mapping[str, str],
    partitions: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Read untrusted JSON ``files`` from partition folders under ``root`` and parse them with :func:`parse_documents`.

    Each non-blank line is a document, or with ``multi_line`` each file is an array of documents.
    If a file is not a valid array, everything from its first parse error onward counts as one malformed document.
    """
    paths = [f"{root}/{literal_pattern(file)}" for file in files]
    if multi_line:
        documents_df = spread(scan_array_elements(spark, root, paths, partitions))
    else:
        lines_df = _TEXT.read(
            spark, paths, {"value": "string", **partitions}, basePath=root
        )
        documents_df = lines_df.filter(col("value").rlike(r"\S"))
    return parse_documents(documents_df, "value", columns)


def parse_documents(
    documents_df: DataFrame, json_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Replace a column of JSON objects with their declared fields, and flag malformed documents.

    Undeclared fields are dropped, missing fields are null, and dates are parsed day first. A string field
    stores any non-string value as compact JSON. A document is malformed if it is not exactly one object,
    or if a numeric field contains anything but a JSON number of its type.
    """
    date_columns = [
        name for name, data_type in columns.items() if data_type == "timestamp_ntz"
    ]
    schema = to_ddl(
        {**columns, **dict.fromkeys([*date_columns, _CORRUPT_RECORD_COLUMN], "string")}
    )
    record = from_json(
        json_column,
        schema,
        {**_STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # The parser stops after the first value; wrapping the text in brackets exposes any trailing content.
    is_single_object = f"{quoted(json_column)} RLIKE {_JSON_OBJECT_PATTERN} AND json_array_length('[' || {quoted(json_column)} || ']') = 1"
    is_malformed = expr(
        f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL OR ({is_single_object}) IS NOT TRUE"
    )
    # Flattening with a generator parses each document once, regardless of which fields are used downstream.
    flattened_df = documents_df.select("*", inline(array(record)))
    typed_df = flattened_df.withColumns(
        {
            **{name: parse_dmy_date(name) for name in date_columns},
            MALFORMED_COLUMN: is_malformed,
        }
    )
    return typed_df.drop(json_column, _CORRUPT_RECORD_COLUMN)


def write_documents(
    df: DataFrame, folder: str, document_id: Column, partition_by: Sequence[str] = ()
) -> None:
    """Write a new collection with one document per row. Null fields are kept."""
    JSON_LINES.write(df.withColumn(DOCUMENT_ID, document_id), folder, partition_by)


def scan_documents(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared fields of every document in a collection, excluding the document ID."""
    return JSON_LINES.read(spark, [folder], columns).drop(DOCUMENT_ID)
