"""Data profiling: null counts, distinct counts and category frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    desc,
    expr,
    floor,
    hll_union_agg,
    lit,
    spark_partition_id,
    struct,
)

from quadrel.frames import get_columns_by_type
from quadrel.functions.codes import recode_values
from quadrel.functions.sketches import (
    sketch_from_hashes,
    estimate_distinct_count,
    hash_for_sketch,
)
from quadrel.functions.sql_text import format_per_column, quoted
from quadrel.functions.text import has_special_character
from quadrel.operators.melting import reindex_by_columns, melt, restore_column_names
from quadrel.operators.ordering import with_running_totals

Z_95 = 1.96
# Pre-merge sketches in groups of this many scan tasks, so that no single task receives all of them.
TASKS_PER_MERGE = 1_024

_CAST_TO_STRING = "string({column})"


def null_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's data type and its row, null and non-null counts, in one scan without shuffling rows.

    ``weight`` names a column holding the number of identical rows that each row represents.
    """
    columns = [name for name in df.columns if name != weight]
    weight_expr = quoted(weight) if weight else "1"
    null_exprs = format_per_column(
        f"struct({{name}} AS column_name, sum(if({{column}} IS NULL, {weight_expr}, 0)) AS n_null)",
        columns,
    )
    totals = df.selectExpr(
        f"sum({weight_expr}) AS n_rows", f"array({null_exprs}) AS nulls"
    )
    return _with_data_types(
        totals.selectExpr("n_rows", "inline(nulls)").fillna(0), df
    ).selectExpr(
        "column_name", "data_type", "n_rows", "n_null", "n_rows - n_null AS n_filled"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the :func:`null_counts` statistics plus the exact distinct count of each column."""
    column_stats = (
        _value_frequencies(df, df.columns)
        .groupBy("column_no")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows) FILTER (WHERE value IS NULL) AS n_null"),
            expr("count(value) AS n_distinct"),
        )
    )
    return _with_data_types(
        reindex_by_columns(column_stats, df.columns).fillna(0), df
    ).selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "n_null",
        "n_rows - n_null AS n_filled",
        "n_distinct",
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count. Only HLL sketches are shuffled."""
    hashes = [hash_for_sketch(name).alias(name) for name in df.columns]
    summaries = [
        struct(
            count(hash_col).alias("n_filled"),
            sketch_from_hashes(hash_col).alias("sketch"),
        )
        for hash_col in map(expr, map(quoted, df.columns))
    ]
    column_stats = (
        df.select(
            *hashes, floor(spark_partition_id() / TASKS_PER_MERGE).alias("_tasks")
        )
        .groupBy("_tasks")
        .agg(array(*summaries).alias("summaries"))
        .selectExpr("posexplode(summaries) AS (column_no, summary)")
        .groupBy("column_no")
        .agg(
            F.sum("summary.n_filled").alias("n_filled"),
            estimate_distinct_count(hll_union_agg("summary.sketch")).alias(
                "n_distinct"
            ),
        )
    )
    return reindex_by_columns(column_stats, df.columns).fillna(0)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, fraction and rank of each non-null value per column, ranked by descending frequency."""
    counts = (
        _value_frequencies(df, columns)
        .filter("value IS NOT NULL")
        .withColumn("n_values", lit(1))
    )
    ranked = with_running_totals(
        counts, ["column_no"], [desc("n_rows"), "value"], ["n_rows", "n_values"]
    )
    return restore_column_names(ranked, columns).selectExpr(
        "column_name",
        "value AS category",
        "n_rows",
        "n_rows / total_n_rows AS fraction",
        "int(running_n_values) AS frequency_rank",
    )


def find_special_char_columns(df: DataFrame) -> DataFrame:
    """Return the columns that contain special characters, with the number of affected rows in each."""
    # The only special character that an integer can have is its minus sign.
    integer_cols = get_columns_by_type(df, ["int", "bigint"])
    negatives = {
        name: expr(f"CASE WHEN {quoted(name)} < 0 THEN {quoted(name)} END")
        for name in integer_cols
    }
    matches = melt(df.withColumns(negatives), df.columns, value=_CAST_TO_STRING).filter(
        has_special_character("value")
    )
    return restore_column_names(
        matches.groupBy("column_no").agg(expr("count(*) AS n_rows")), df.columns
    )


def find_special_char_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key, ``column_name`` and ``value`` for each value that contains a special character."""
    return restore_column_names(
        melt(df, columns, keep=[key]).filter(has_special_character("value")), columns
    )


def class_counts(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Count rows by non-null category and class label for each column."""
    counts = _value_frequencies(df, columns, by=[label_col]).filter("value IS NOT NULL")
    return restore_column_names(counts, columns).withColumnRenamed("value", "category")


def rate_by_group(df: DataFrame, columns: Sequence[str], outcome_col: str) -> DataFrame:
    """Return the rate of a 0/1 outcome per non-null category of each column, with a normal-approximation 95% CI."""
    non_null = melt(
        df.filter(f"{quoted(outcome_col)} IS NOT NULL"),
        columns,
        [outcome_col],
        _CAST_TO_STRING,
    ).filter("value IS NOT NULL")
    counts = non_null.groupBy("column_no", expr("value AS category")).agg(
        expr("count(*) AS n_rows"), F.sum(outcome_col).alias("n_positive")
    )
    margin = f"{Z_95} * sqrt(try_divide(rate * (1 - rate), n_rows - 1))"
    rates = restore_column_names(counts, columns).selectExpr(
        "*", "n_positive / n_rows AS rate"
    )
    return rates.selectExpr(
        "*", f"rate - {margin} AS rate_low", f"rate + {margin} AS rate_high"
    )


def _value_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    # Add 0 to normalise -0.0 to 0.0; otherwise they would be distinct values once cast to string.
    normalised_floats = {
        name: expr(f"{quoted(name)} + 0")
        for name in get_columns_by_type(df, ["float", "double"])
    }
    melted = melt(df.withColumns(normalised_floats), columns, by, _CAST_TO_STRING)
    return melted.groupBy("column_no", "value", *by).agg(expr("count(*) AS n_rows"))


def _with_data_types(stats_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return stats_df.withColumn(
        "data_type", recode_values("column_name", dict(source_df.dtypes))
    )
