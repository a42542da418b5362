"""DuckDB reference SQL for the profiling operators, used by each domain to build the expected results for its tests."""

from collections.abc import Iterable, Mapping
from itertools import product


def union_all_sql(template: str, columns: Iterable[str]) -> str:
    """Render ``template`` for each column, substituted as ``{0}``, and combine the results with UNION ALL."""
    return " UNION ALL ".join(f"({template.format(column)})" for column in columns)


def held_out(key: str, fraction: float) -> str:
    """Return a predicate that selects the holdout set of the hash-based split with seed 42."""
    return f"CAST('0x' || left(md5('42_' || {key}), 8) AS BIGINT) / 4294967296 < {fraction}"


def column_profile_sql(table: str, columns: Mapping[str, str]) -> str:
    """Build SQL for the row, null and distinct counts of each column."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
            count(*) - count({name}) AS n_null, count({name}) AS n_filled, count(DISTINCT {name}) AS n_distinct
        FROM {table}"""
        for name, data_type in columns.items()
    )


def value_counts_sql(source_sql: str, columns: Iterable[str]) -> str:
    """Build SQL for the count, fraction and frequency rank of each non-null value."""
    counts_template = """SELECT '{0}' AS column_name, CAST({0} AS VARCHAR) AS category, count(*) AS n_rows
        FROM counted WHERE {0} IS NOT NULL GROUP BY {0}"""
    return f"""
    WITH counted AS ({source_sql})
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS fraction,
        CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS INT) AS frequency_rank
    FROM ({union_all_sql(counts_template, columns)})"""


def numeric_summary_sql(table: str, columns: Iterable[str]) -> str:
    """Build SQL for the count, mean, standard deviation, min, max and quartiles of each column's finite values."""
    return union_all_sql(
        f"""SELECT '{{0}}' AS column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
            min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
            quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT CAST({{0}} AS DOUBLE) AS x FROM {table}) WHERE isfinite(x)""",
        columns,
    )


def box_stats_sql(
    source_sql: str, columns: Iterable[str], label_col: str, value_type: str
) -> str:
    """Build SQL for the box plot quartiles, whiskers and outlier counts per column and class."""
    melt_template = f"SELECT '{{0}}' AS column_name, {label_col}, CAST({{0}} AS DOUBLE) AS x FROM boxed WHERE {{0}} IS NOT NULL"
    return f"""
    WITH boxed AS ({source_sql}),
    melted AS ({union_all_sql(melt_template, columns)}),
    quartiles AS (
        SELECT column_name, {label_col},
            quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
        FROM melted GROUP BY ALL
    ),
    judged AS (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM melted JOIN quartiles USING (column_name, {label_col})
    )
    SELECT column_name, {label_col}, count(*) AS n_values, q1, q2, q3,
        CAST(min(x) FILTER (inside) AS {value_type}) AS whisker_low,
        CAST(max(x) FILTER (inside) AS {value_type}) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM judged GROUP BY ALL"""


def correlations_sql(source_sql: str, columns: Iterable[str]) -> str:
    """Build SQL for the Pearson correlation of every ordered pair of columns."""
    pairs_sql = " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM paired WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in product(columns, repeat=2)
    )
    return f"WITH paired AS ({source_sql}) {pairs_sql}"
