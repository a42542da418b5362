"""Summary statistics for numeric columns. Null, NaN and infinite values are skipped throughout."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, percentile_approx

from quadrel.frames import create_literal_df
from quadrel.functions.sql_text import Scalar, literal, literals, quoted
from quadrel.operators.joins import SizedJoinSide
from quadrel.operators.melting import melt, restore_column_names
from quadrel.operators.quantiles import QUARTILES, exact_quantiles, iqr_fences

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_IS_FINITE = "abs(value) < double('inf')"


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    series = {(name,): quoted(name) for name in columns}
    agg_exprs = [
        "avg(value) AS mean_value",
        "stddev_samp(value) AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    ]
    return _aggregate_with_quartiles(
        df, series, "column_name string", agg_exprs
    ).select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )


def iqr_outlier_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's IQR fences, and the count and percentage of values above the upper fence."""
    series = {(name,): quoted(name) for name in columns}
    return _aggregate_with_quartiles(
        df, series, "column_name string", ["count_if(value > upper_fence) AS above"]
    ).selectExpr(
        "column_name",
        "n_values",
        "lower_fence",
        "upper_fence",
        "coalesce(above, 0) AS n_above",
        "100 * above / n_values AS pct_above",
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], label_col: str, classes: Sequence[Scalar]
) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts for each column and non-empty class."""
    series = {
        (
            name,
            value,
        ): f"CASE WHEN {quoted(label_col)} = {literal(value)} THEN {quoted(name)} END"
        for name, value in product(columns, classes)
    }
    within_fences = "value BETWEEN lower_fence AND upper_fence"
    agg_exprs = [
        f"min(value) FILTER (WHERE {within_fences}) AS whisker_low",
        f"max(value) FILTER (WHERE {within_fences}) AS whisker_high",
        f"count_if(NOT {within_fences}) AS n_outliers",
    ]
    stats_df = _aggregate_with_quartiles(
        df,
        series,
        f"column_name string, {quoted(label_col)} {dict(df.dtypes)[label_col]}",
        agg_exprs,
    )
    return stats_df.filter("n_values > 0").select(
        "column_name",
        label_col,
        "n_values",
        "q1",
        "q2",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def approx_quartile_fences(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return approximate quartiles, the upper fence and the exact count above it, per non-null group and column."""
    keys = [group_col, "column_no"]
    values_df = melt(
        df.dropna(subset=[group_col]), columns, [group_col], "double({column})"
    ).filter(_IS_FINITE)
    fences_df = (
        values_df.groupBy(*keys)
        .agg(percentile_approx("value", QUARTILES, SKETCH_ACCURACY).alias("q"))
        .selectExpr(
            *keys,
            "q[0] AS q1",
            "q[1] AS q2",
            "q[2] AS q3",
            "q[2] + 1.5D * (q[2] - q[0]) AS upper_fence",
        )
    )
    grouped = (
        SizedJoinSide(fences_df)
        .attach_to(values_df, keys, "value")
        .groupBy(*fences_df.columns)
    )
    counts_df = grouped.agg(
        expr("count(*) AS n_values"), expr("count_if(value > upper_fence) AS n_above")
    )
    return restore_column_names(
        counts_df.select(*keys, "n_values", "q1", "q2", "q3", "upper_fence", "n_above"),
        columns,
    )


def density_by_class(
    df: DataFrame, column: str, label_col: str, grid: Sequence[float]
) -> DataFrame:
    """Evaluate each class's Gaussian kernel density estimate on ``grid``, using Scott's rule for the bandwidth.

    Values are pre-aggregated, so a kernel is evaluated once per distinct value. A class with
    zero variance has no bandwidth and produces no rows.
    """
    values_df = df.selectExpr(
        quoted(label_col), f"double({quoted(column)}) AS value"
    ).filter(_IS_FINITE)
    class_stats_df = values_df.groupBy(label_col).agg(
        expr("count(*) AS n_values"),
        expr(
            "CASE WHEN min(value) < max(value) THEN stddev_samp(value) * pow(count(*), -0.2D) END AS bandwidth"
        ),
    )
    kernel = "exp(-pow((grid_value - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    value_counts_df = values_df.groupBy(label_col, "value").agg(
        expr("count(*) AS weight")
    )
    return (
        SizedJoinSide(class_stats_df)
        .attach_to(value_counts_df, [label_col], "value")
        .filter("bandwidth > 0")
        .selectExpr(
            "*",
            f"posexplode(array({literals(map(float, grid))})) AS (grid_no, grid_value)",
        )
        .groupBy(label_col, "grid_no", "grid_value")
        .agg(expr(f"sum(weight / n_values * {kernel}) AS density"))
    )


def _aggregate_with_quartiles(
    df: DataFrame, series: dict[tuple, str], key_schema: str, agg_exprs: list[str]
) -> DataFrame:
    """Return each series' key, quartiles, fences and ``n_values``, plus ``agg_exprs`` over ``value`` and the fences."""
    quartiles = [
        result or (None, None, None)
        for result in exact_quantiles(df, list(series.values()))
    ]
    fences = [
        (None, None) if q1 is None else iqr_fences(q1, q3) for q1, _, q3 in quartiles
    ]
    values_sql = ", ".join(f"double({expression})" for expression in series.values())
    aggregated_df = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (pos, value)")
        .filter(_IS_FINITE)
        .selectExpr(
            "*",
            f"double(array({literals(low for low, _ in fences)})[pos]) AS lower_fence",
            f"double(array({literals(high for _, high in fences)})[pos]) AS upper_fence",
        )
        .groupBy("pos")
        .agg(expr("count(*) AS n_values"), *map(expr, agg_exprs))
    )
    quartiles_df = create_literal_df(
        df.sparkSession,
        [(pos, *key, *quartiles[pos], *fences[pos]) for pos, key in enumerate(series)],
        f"pos int, {key_schema}, q1 double, q2 double, q3 double, lower_fence double, upper_fence double",
    )
    return quartiles_df.join(broadcast(aggregated_df), "pos", "left").fillna(
        {"n_values": 0}
    )
