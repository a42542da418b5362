"""Schema files: a ``column_name,data_type`` CSV that declares the columns of a source."""

import csv
from pathlib import Path

SPARK_TYPES = {
    "str": "string",
    "int": "int",
    "long": "bigint",
    "float": "double",
    "datetime": "timestamp_ntz",
}

# Typed scans set this flag on records that violate the schema, so a load can reject the whole record.
MALFORMED_COLUMN = "is_malformed"


def read_schema_file(path: str | Path) -> dict[str, str]:
    """Return a mapping of the declared column names to Spark types, in file order."""
    with open(path, newline="", encoding="utf-8-sig") as file:
        declared_types = {
            row["column_name"]: row["data_type"] for row in csv.DictReader(file)
        }
    unknown_types = sorted(set(declared_types.values()) - set(SPARK_TYPES))
    if unknown_types:
        raise ValueError(
            f"{path} declares unknown types {unknown_types}; known types are {sorted(SPARK_TYPES)}"
        )
    return {name: SPARK_TYPES[data_type] for name, data_type in declared_types.items()}
