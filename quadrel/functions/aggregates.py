"""Aggregate expressions for entity-level rollups. All are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, expr, mode

from quadrel.functions.numbers import finite_or_null
from quadrel.functions.sql_text import literal, quoted


def earliest_value(column: str, order_by: str) -> Column:
    """Return the first non-null value when ordered by ``order_by``."""
    value = quoted(column)
    return expr(
        f"min_by({value}, CASE WHEN {value} IS NOT NULL THEN {quoted(order_by)} END)"
    )


def most_frequent(column: str) -> Column:
    """Return the mode of a categorical column, ignoring nulls. Ties resolve to the smallest value."""
    return mode(column, deterministic=True)


def fraction_equal(column: str, value: str) -> Column:
    """Return the fraction of rows equal to ``value``. Nulls count as non-matches."""
    return expr(f"avg(int({quoted(column)} <=> {literal(value)}))")


def finite_mean(column: str) -> Column:
    """Return the mean of the finite values."""
    return avg(finite_or_null(column))
