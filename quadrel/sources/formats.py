"""File formats with read and write options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.keys import MICROSECOND_FORMAT
from quadrel.sources.tables import to_ddl


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        columns: Mapping[str, str],
        **options
    ) -> DataFrame:
        """Read files or folders with a declared schema. Return an empty DataFrame if ``paths`` is empty."""
        reader = spark.read.format(self.name).schema(to_ddl(columns))
        return reader.options(**{**self.read_options, **options}).load(list(paths))

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new folder, failing if ``path`` already exists."""
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)


# RFC 4180: a quote is escaped by doubling it, and backslashes are literal characters.
_CSV_DIALECT = {
    "header": True,
    # When auto-detecting the line separator, Spark also normalizes line breaks inside quotes.
    # Readers of external files therefore pass their own lineSep.
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": MICROSECOND_FORMAT,
}

PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    # With a null sentinel that never occurs in text, unquoted empty fields are null and quoted ones stay empty strings.
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffff\ufffe",
    },
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)
JSON_LINES = FileFormat(
    "json",
    read_options={"timestampNTZFormat": MICROSECOND_FORMAT, "mode": "FAILFAST"},
    write_options={"timestampNTZFormat": MICROSECOND_FORMAT, "ignoreNullFields": False},
)
