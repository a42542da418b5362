"""Helpers for comparing results regardless of row order."""

import io
import uuid
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from importlib import import_module

import pytest
from pyspark.sql import DataFrame

from tests.support.data import connect_duckdb


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use the relative ``tolerance``."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _with_tolerance(value, tolerance) for value in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` over the same tables."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows(actual, expected.fetchall())


def assert_fact_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that a fact table has the expected versions. A null expected fact key matches any new, unique UUID."""
    rows = actual.collect()
    existing_keys = {row[0] for row in expected}
    assert len({row[0] for row in rows}) == len(rows)
    assert all(
        str(uuid.UUID(row[0])) == row[0] for row in rows if row[0] not in existing_keys
    )
    assert_rows(
        [(row[0] if row[0] in existing_keys else None, *row[1:]) for row in rows],
        expected,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sql_query_cases(*packages: str) -> list:
    """Return (query, SQL) pytest parameters for each query in ``packages`` with a SQL statement of the same name."""
    cases = []
    for package in packages:
        statements = vars(import_module(f"{package}.plain_sql"))
        for name, query in vars(import_module(f"{package}.queries")).items():
            if name[0].islower() and name.upper() in statements:
                cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


def _with_tolerance(value, tolerance: float):
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance / 1000)
        if isinstance(value, (float, list))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]
