"""Unpivot columns into rows, so a single aggregation can cover any number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quadrel.frames import create_literal_df
from quadrel.functions.sql_text import format_per_column, literals, quoted


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value: str = "{column}",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_no`` and ``value``, retaining the ``keep`` columns on each row.

    ``value`` is a SQL template over ``{column}`` that converts the columns to a common type. Grouping by
    index is much cheaper than by name, so aggregate first and call :func:`restore_column_names` afterwards.
    """
    return df.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({format_per_column(value, columns)})) AS (column_no, value)",
    )


def restore_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index from :func:`melt` with the corresponding ``column_name`` from ``columns``."""
    named_df = df.withColumn(
        "column_no", expr(f"array({literals(columns)})[column_no]")
    )
    return named_df.withColumnRenamed("column_no", "column_name")


def reindex_by_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`restore_column_names`, but add a row of nulls for each column missing from ``stats_df``.

    ``stats_df`` must have at most one row per column.
    """
    names_df = create_literal_df(
        stats_df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return names_df.join(broadcast(stats_df), "column_no", "left").drop("column_no")
