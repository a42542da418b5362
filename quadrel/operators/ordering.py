"""Skew-tolerant ranking, running totals and lag/lead operations.

A standard window sorts each group in a single task. These operators instead range-partition the rows
into evenly sized partitions and process each independently. Any state a partition needs from the
others is passed in as an extra boundary row.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_last,
    expr,
    first,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from quadrel.functions.sql_text import literals, quoted, struct_sql
from quadrel.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the rest.
_POSITION_BITS = 33


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{quoted(rank_col)} <= {n:d}")


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Sort the rows globally and add consecutive row numbers starting at 1."""
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_place, {_POSITION_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = expr(
        f"array({literals(offsets)})[{partition_id_sql}] + _place % {1 << _POSITION_BITS}"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_place")


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum, ``running_<column>``, and a group total, ``total_<column>``, for each of ``columns``.

    ``order`` must be unique within each group.
    """
    partitioned_df = _partition_by_range(rows, keys, order)
    partition_sums_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_df = partition_sums_df.select(
        *keys,
        "_slice",
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in columns],
        *[F.sum(name).over(preceding_window).alias(name) for name in columns],
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(
        desc_nulls_last("_carried"), *order
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in columns
    }
    window_exprs |= {
        f"total_{name}": first(f"total_{name}").over(running_window) for name in columns
    }
    return _apply_with_boundary_rows(partitioned_df, boundary_df, window_exprs)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    crowded: bool,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    Set ``crowded`` if any key is skewed. Otherwise a standard window is used, which saves one shuffle.
    """
    return _with_lag_or_lead(rows, keys, order, columns, crowded, "previous", step=-1)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    crowded: bool,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's following row. See :func:`with_previous`."""
    return _with_lag_or_lead(rows, keys, order, columns, crowded, "next", step=1)


def _with_lag_or_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    crowded: bool,
    output_col: str,
    step: int,
) -> DataFrame:
    adjacent_row = lead(expr(struct_sql(columns)), step)
    if not crowded:
        return rows.withColumn(
            output_col, adjacent_row.over(Window.partitionBy(*keys).orderBy(order))
        )
    partitioned_df = _partition_by_range(rows, keys, [order])
    agg_function = "min_by" if step > 0 else "max_by"
    boundary_row = expr(
        f"{agg_function}({struct_sql(rows.columns)}, {struct_sql([*keys, order])}) AS edge"
    )
    # This global window processes only one row per range partition.
    target_partition_sql = f"lag(_slice, {step}) OVER (ORDER BY _slice) AS _slice"
    boundary_df = (
        partitioned_df.groupBy("_slice")
        .agg(boundary_row)
        .selectExpr("edge.*", target_partition_sql)
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    return _apply_with_boundary_rows(
        partitioned_df, boundary_df, {output_col: adjacent_row.over(partition_window)}
    )


def _partition_by_range(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    # Range bounds are resampled on each evaluation, so materialize to keep the partitions stable on reuse.
    return materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _apply_with_boundary_rows(
    df: DataFrame, boundary_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    combined_df = df.unionByName(
        boundary_df.withColumn("_carried", lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.withColumns(window_exprs)
        .filter("_carried IS NULL")
        .drop("_slice", "_carried")
    )
