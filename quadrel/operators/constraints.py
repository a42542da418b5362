"""Key and not-null constraints, checked by a job because files do not enforce them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quadrel.functions.sql_text import format_per_column, quoted

COPY_COUNT_COLUMN = "n_copies"


class ConstraintError(ValueError):
    """Rows would break a table's constraints, so none was written."""


def count_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows, each with the number of its copies. Nulls are equal."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(
        expr(f"count(*) AS {COPY_COUNT_COLUMN}")
    )


def find_key_violations(
    distinct_rows: DataFrame, scope: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Within each ``scope``, the keys that hold a null or that differing rows of :func:`count_copies` share."""
    per_key = distinct_rows.groupBy(*scope, *keys).agg(
        expr(f"sum({COPY_COUNT_COLUMN}) AS n_rows"), expr("count(*) AS n_variants")
    )
    violation = f"""CASE WHEN {format_per_column("{column} IS NULL", keys, " OR ")} THEN 'null_key'
        WHEN n_variants > 1 THEN 'duplicate_key' END AS violation"""
    return per_key.selectExpr(*scope, *keys, violation, "n_rows", "n_variants").filter(
        "violation IS NOT NULL"
    )


def validate_constraints(
    rows: DataFrame, primary_key: Sequence[str], not_null: Sequence[str] = ()
) -> None:
    """Raise :class:`ConstraintError` if the key repeats, or if it or a ``not_null`` column holds a null."""
    required = [*primary_key, *not_null]
    per_key = rows.groupBy(*primary_key).agg(
        expr("count(*) AS n_rows"),
        expr(
            f"bool_or({format_per_column('{column} IS NULL', required, ' OR ')}) AS has_null"
        ),
    )
    breach = per_key.filter("n_rows > 1 OR has_null").first()
    if breach:
        problem = (
            f"has a null in one of {required}"
            if breach.has_null
            else f"occurs {breach.n_rows} times"
        )
        raise ConstraintError(f"key {breach[: len(primary_key)]} {problem}")
