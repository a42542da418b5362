"""Dashboard metrics computed only from the pre-aggregated KPI summary.

Metrics are sums and unweighted means of summary rows: a director in two groups is counted twice, and
groups have equal weight regardless of size. Use :mod:`quadrel.plans.warehouse.kpis` for exact values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from quadrel.operators.melting import melt, restore_column_names

TOTAL_METRICS = ("total_titles", "total_movies", "total_tv_shows")
MEAN_METRICS = ("avg_movie_duration_min", "avg_tvshow_seasons")


def filter_cells(
    summary_df: DataFrame,
    platforms: Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Optionally filter the summary by platform and inclusive year range. Null release years are always dropped."""
    filtered_df = summary_df.filter(
        col("release_year").between(*years) if years else "release_year IS NOT NULL"
    )
    return (
        filtered_df
        if platforms is None
        else filtered_df.filter(col("platform").isin(list(platforms)))
    )


def get_filter_options(summary_df: DataFrame) -> DataFrame:
    """Return each distinct platform with the minimum and maximum release year across the whole summary."""
    min_year, max_year = summary_df.agg(
        F.min("release_year"), F.max("release_year")
    ).first()
    year_columns = {
        "first_year": lit(min_year).cast("int"),
        "last_year": lit(max_year).cast("int"),
    }
    return summary_df.select("platform").distinct().withColumns(year_columns)


def compute_kpi_totals(summary_df: DataFrame) -> DataFrame:
    """Return the overall KPI totals as a single row, with zeros for empty input."""
    return summary_df.selectExpr(
        *[
            f"coalesce(sum({name}), 0) AS {name}"
            for name in (*TOTAL_METRICS, "unique_countries")
        ]
    )


def compute_platform_metrics(summary_df: DataFrame) -> DataFrame:
    """Sum title, movie, show, director and country counts and average movie duration and seasons per platform."""
    return summary_df.groupBy("platform").agg(
        *[F.sum(name).alias(name) for name in TOTAL_METRICS],
        *[avg(name).alias(name) for name in MEAN_METRICS],
        *[F.sum(name).alias(name) for name in ("unique_directors", "unique_countries")],
    )


def compute_monthly_trend(summary_df: DataFrame) -> DataFrame:
    """Sum the titles added per month, excluding null months."""
    filtered_df = summary_df.filter("content_added_month IS NOT NULL")
    return filtered_df.groupBy("content_added_month").agg(
        F.sum("total_titles").alias("total_titles")
    )


def compute_dashboard_metrics(summary_df: DataFrame) -> DataFrame:
    """Return all panel metrics in long format, with columns ``panel``, ``item``, ``metric`` and ``amount``."""
    month_expr = "date_format(content_added_month, 'yyyy-MM')"
    overall_panel = _build_panel(
        "overall",
        compute_kpi_totals(summary_df),
        "'all'",
        [*TOTAL_METRICS, "unique_countries"],
    )
    platform_panel = _build_panel(
        "platform",
        compute_platform_metrics(summary_df),
        "platform",
        [*TOTAL_METRICS, *MEAN_METRICS, "unique_directors"],
    )
    return overall_panel.union(platform_panel).union(
        _build_panel(
            "month", compute_monthly_trend(summary_df), month_expr, ["total_titles"]
        )
    )


def _build_panel(
    name: str, metrics_df: DataFrame, item_expr: str, metric_columns: Sequence[str]
) -> DataFrame:
    melted_df = melt(
        metrics_df.withColumn("item", expr(item_expr)),
        metric_columns,
        ["item"],
        "double({column})",
    )
    panel_df = restore_column_names(melted_df, metric_columns)
    return panel_df.selectExpr(
        f"'{name}' AS panel", "item", "column_name AS metric", "value AS amount"
    )
