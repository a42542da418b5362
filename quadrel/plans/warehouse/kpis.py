"""The consumption layer: catalogue KPIs per platform, month added and release year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, hll_union_agg

from quadrel.functions.dates import month_bucket
from quadrel.functions.sketches import distinct_sketch, estimate_distinct_count
from quadrel.operators.history import IS_OPEN
from quadrel.sources.stored import publish

SUMMARY_TABLE = "kpi_summary"
SKETCH_TABLE = "kpi_sketches"

KPI_DIMENSIONS = ("platform", "content_added_month", "release_year")

IS_MOVIE = "show_type = 'Movie'"
IS_SHOW = "show_type = 'TV Show'"


def get_consumption_folder(root: str, table: str) -> str:
    """Return the path of a consumption table under the warehouse root."""
    return f"{root}/consumption/{table}"


def kpi_summary(titles: DataFrame) -> DataFrame:
    """Aggregate KPIs by ``KPI_DIMENSIONS``. Closed versions are included unless the caller filters them out."""
    return with_month_added(titles).groupBy(*KPI_DIMENSIONS).agg(*_kpi_aggs())


def refresh_kpi_summary(titles: DataFrame, root: str) -> DataFrame:
    """Recompute the KPI summary, publish it atomically under ``root`` and return the stored table."""
    return publish(kpi_summary(titles), get_consumption_folder(root, SUMMARY_TABLE))


def compute_current_catalog_kpis(history_df: DataFrame) -> DataFrame:
    """Compute exact averages and distinct counts of open versions: overall, by platform, and by platform and month."""
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'platform' ELSE 'all' END AS grain"
    )
    rollup_df = (
        with_month_added(history_df.filter(IS_OPEN))
        .rollup("platform", "content_added_month")
        .agg(grain, *_kpi_aggs())
    )
    return rollup_df.selectExpr("grain", "* EXCEPT (grain)")


def refresh_kpi_sketches(titles: DataFrame, root: str) -> DataFrame:
    """Publish title counts and HLL sketches of directors and countries, grouped by ``KPI_DIMENSIONS``.

    Unlike distinct counts, sketches can be merged across groups.
    """
    sketches_df = (
        with_month_added(titles)
        .groupBy(*KPI_DIMENSIONS)
        .agg(
            expr("count(*) AS total_titles"),
            distinct_sketch("director").alias("directors"),
            distinct_sketch("country").alias("countries"),
        )
    )
    return publish(sketches_df, get_consumption_folder(root, SKETCH_TABLE))


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Sum title counts and estimate distinct directors and countries per platform and overall (null platform)."""
    return sketches_df.rollup("platform").agg(
        F.sum("total_titles").alias("total_titles"),
        estimate_distinct_count(hll_union_agg("directors")).alias("unique_directors"),
        estimate_distinct_count(hll_union_agg("countries")).alias("unique_countries"),
    )


def with_month_added(titles: DataFrame) -> DataFrame:
    """Add a ``content_added_month`` column derived from ``date_added``."""
    return titles.withColumn("content_added_month", month_bucket("date_added"))


def show_type_aggs() -> list[Column]:
    """Return aggregate expressions for movie and TV show counts, average movie duration and average season count."""
    return [
        expr(f"count_if({IS_MOVIE}) AS total_movies"),
        expr(f"count_if({IS_SHOW}) AS total_tv_shows"),
        expr(f"avg(if({IS_MOVIE}, duration_min, NULL)) AS avg_movie_duration_min"),
        expr(f"avg(if({IS_SHOW}, num_seasons, NULL)) AS avg_tvshow_seasons"),
    ]


def _kpi_aggs() -> list[Column]:
    return [
        expr("count(*) AS total_titles"),
        *show_type_aggs(),
        count_distinct("director").alias("unique_directors"),
        count_distinct("country").alias("unique_countries"),
    ]
