"""Test data directories: sample tables, dirty copies with injected edge cases, and empty tables."""

import os
import random
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quadrel.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

# Synthetic edge cases and deliberately malformed values.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    "?",
    'a"b',
    "a,b",
    "a\\",
    "a\nb",
    "a\r\nb",
    "é\U0001f3ac",
    "\xa0",
    "it's ${x}",
    "#1",
    "12D",
]
EDGE_CASE_VALUES = {
    "string": [None, *EDGE_CASE_TEXTS],
    "int": [None, None, 0, -3, 250],
    "bigint": [None],
    "double": [None, NAN, INF, -INF, -0.0, 0.5, -12.25, 1e6],
    "timestamp_ntz": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2021, 3, 28, 2, 30, 0, 1),
    ],
    "array<float>": [
        [],
        [1.0] * 63,
        [NAN] * 64,
        [0.0] * 63 + [INF],
        [-INF] + [0.0] * 63,
        [0.0] * 63 + [None],
        [0.0] * 64,
    ],
}
EDGE_CASE_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-2-3",
    "2020-02-29",
    "2020-02-29\n",
    " 2020-01-01",
    "２０２０-01-01",
]
EDGE_CASE_CODES = [
    None,
    "",
    "139.5",
    "008",
    " 428 ",
    "\t428",
    "428\n",
    "v45",
    "V",
    "E9",
    "1000",
    "250.",
    "1e2",
    "４２８",
    "-5",
]

# Columns excluded from edge-case injection: keys, non-nullable columns, and those that would get every delivery rejected.
_PRESERVED_COLUMNS = {
    "catalog_rows": {
        "platform",
        "delivered_at",
        "show_id",
        "release_year",
        "duration_min",
        "duration_season",
    },
    "stage_titles": {"platform", "show_id", "stage_sk", "load_timestamp"},
    "title_history": {
        "fact_sk",
        "stage_sk",
        "platform",
        "update_timestamp",
        "effective_from",
        "effective_to",
    },
    "encounters": {"encounter_id", "patient_nbr"},
    "risk_scores": {"encounter_id", "model_name", "scored_at"},
    "doctors": {"doctor_id"},
    "prescriptions": {"row_id"},
    "questions": {"request_id", "patient_id", "asked_at", "question"},
    "stored_chunks": {"chunk_id", "patient_id", "chunk_text"},
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_file(path: Path, content: str | bytes) -> None:
    """Write a file without newline translation, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are empty, and missing fields are null."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=1000,
        )
    return str(folder)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the named sample table's schema."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
    )


def write_dirty_tables(folder: Path, source_dir: str, fraction: float = 0.02) -> str:
    """Copy the source tables, injecting edge cases into a fraction of the fields. Duplicate rows remain identical."""
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    for name, preserved_columns in _PRESERVED_COLUMNS.items():
        for row in tables[name]:
            rng = random.Random(repr(row))
            for column in (
                column
                for column in row
                if column not in preserved_columns and rng.random() < fraction
            ):
                row[column] = rng.choice(
                    _get_edge_case_values(column, SCHEMAS[name][column])
                )
    tables["risk_scores"] += [
        {
            "encounter_id": 1,
            "model_name": model,
            "scored_at": datetime(2025, 1, 5, 23, 59),
            "score": 0.5,
            "outcome": outcome,
        }
        for model, outcome in [
            ("only positive", 1),
            ("only negative", 0),
            ("", 0),
            ("never judged", None),
        ]
    ]
    return write_tables(folder, **tables)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _get_edge_case_values(column: str, data_type: str) -> list:
    if column.startswith("diag_"):
        return EDGE_CASE_CODES
    return (
        EDGE_CASE_DATES
        if (column, data_type) == ("date_added", "string")
        else EDGE_CASE_VALUES[data_type]
    )
