"""Detect and filter incomplete rows, duplicates and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quadrel.frames import spread
from quadrel.functions.sql_text import format_per_column, literal, quoted
from quadrel.functions.text import matching_column_names
from quadrel.operators.quantiles import exact_quantiles, iqr_fences

COPIES_PER_TASK = 100_000


def quarantine_null_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no null key columns and rows with at least one."""
    has_null_key = format_per_column("{column} IS NULL", keys, " OR ")
    return df.filter(f"NOT ({has_null_key})"), df.filter(has_null_key)


def empty_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings in ``columns`` with null."""
    return df.withColumns(
        {name: expr(f"nullif({quoted(name)}, '')") for name in columns}
    )


def find_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return rows with a null in any column, listing those columns in ``null_columns``."""
    incomplete_df = df.filter(format_per_column("{column} IS NULL", df.columns, " OR "))
    return incomplete_df.withColumn(
        "null_columns", matching_column_names("{column} IS NULL", df.columns)
    )


def find_duplicate_rows(
    df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Return every occurrence of a row after the first, numbered from 2 in ``copy_no``.

    To avoid skew, duplicates are counted before the shuffle and expanded again in blocks, so no single
    task holds all copies of a heavily duplicated row.
    """
    duplicate_counts = (
        df.groupBy(*map(quoted, df.columns))
        .agg(expr("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    blocks_df = duplicate_counts.withColumn(
        "_first", expr(f"explode(sequence(2, _copies, {copies_per_task:d}))")
    )
    copy_no = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task - 1:d}, _copies)))"
    )
    return (
        spread(blocks_df, *map(quoted, blocks_df.columns))
        .withColumn("copy_no", copy_no)
        .drop("_copies", "_first")
    )


def lacks_sentinel(columns: Sequence[str], sentinel: str = "?") -> str:
    """Build a SQL predicate that is true when no column equals ``sentinel``. Nulls pass."""
    return " AND ".join(
        f"{quoted(name)} IS DISTINCT FROM {literal(sentinel)}" for name in columns
    )


def within_caps(caps: Mapping[str, float | None]) -> str:
    """Build a SQL predicate that is true when every column is at most its cap. ``None`` means no limit."""
    return (
        " AND ".join(
            f"{quoted(name)} <= {literal(cap)}"
            for name, cap in caps.items()
            if cap is not None
        )
        or "true"
    )


def sequential_upper_fences(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute each column's upper IQR fence over the rows within the fences of all preceding columns.

    Uses fixed-point iteration instead of one scan per column: each scan recomputes all fences from the
    previous estimates. Every scan finalises at least one more column, and unchanged estimates mean convergence.
    Trimming outliers rarely shifts a quartile, so two scans are usually enough.
    """
    fences = dict.fromkeys(columns)
    for _ in columns:
        predicates = [
            within_caps({name: fences[name] for name in columns[:i]})
            for i in range(len(columns))
        ]
        masked_exprs = [
            f"CASE WHEN {predicate} THEN {quoted(name)} END"
            for predicate, name in zip(predicates, columns)
        ]
        quartiles = exact_quantiles(df, masked_exprs, (0.25, 0.75))
        previous_fences, fences = fences, {
            name: q1_q3 and iqr_fences(*q1_q3)[1]
            for name, q1_q3 in zip(columns, quartiles)
        }
        if all(fences[name] == previous_fences[name] for name in columns[:-1]):
            break
    return fences


def filter_funnel(
    df: DataFrame, conditions: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count dropped and remaining rows per ``step_no`` as the SQL conditions are applied in order, in one scan.

    ``weight`` is a SQL expression for the number of input rows each row represented before the first step.
    """
    steps = range(1, len(conditions) + 1)
    failure_cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {step}"
        for step, condition in zip(steps, conditions)
    )
    evaluated_df = df.selectExpr(
        f"{weight} AS weight",
        f"CASE {failure_cases} ELSE {steps.stop} END AS dropped_at",
    )
    remaining_counts = ", ".join(f"count_if(dropped_at > {step})" for step in steps)
    totals_df = evaluated_df.selectExpr(
        f"array(coalesce(sum(weight), 0), {remaining_counts}) AS remaining"
    )
    return totals_df.selectExpr(
        f"explode(sequence(1, {len(conditions)})) AS step_no", "remaining"
    ).selectExpr(
        "step_no",
        "remaining[step_no - 1] - remaining[step_no] AS n_dropped",
        "remaining[step_no] AS n_left",
    )
