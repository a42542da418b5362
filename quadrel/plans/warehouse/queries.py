"""Warehouse queries over a data folder.

Queries that write a table use a new scratch path in the shared folder unless ``root`` is given. For a
warehouse that persists across runs, use :class:`quadrel.plans.warehouse.runner.Warehouse`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.operators.cleaning import empty_as_null
from quadrel.operators.history import (
    Dimension,
    as_of,
    count_attribute_changes,
    audit_history,
    detect_changes,
)
from quadrel.plans.warehouse import dashboard, kpis
from quadrel.plans.warehouse.deliveries import (
    DELIVERY_COLUMNS,
    delivery_key_violations,
    compute_delivery_quality,
    export_rejects,
)
from quadrel.plans.warehouse.facts import FactTable
from quadrel.plans.warehouse.runner import DEFAULT_FACT_JOB
from quadrel.plans.warehouse.specs import read_spec
from quadrel.sources.sql_files import scan_sql
from quadrel.sources.tables import (
    FACT_ATTRIBUTES,
    TITLE_ATTRIBUTES,
    read_table,
    table_path,
)
from quadrel.workspace import new_scratch_path

TITLES = Dimension(
    keys=("platform", "stage_sk"),
    attributes=tuple(FACT_ATTRIBUTES),
    version_key="fact_sk",
)
DELIVERED_FIELDS = {"show_id": "string", **TITLE_ATTRIBUTES}

CHOSEN_PLATFORMS = ("amberfen", "corvane", "dapplo")
CHOSEN_YEARS = (2000, 2022)


def stage_rejects_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine catalogue rows with a null key to CSV files and return the exported rows."""
    exported_df = export_rejects(
        _read_deliveries(spark, data_dir),
        ["show_id"],
        root or new_scratch_path(spark, "rejects"),
    )
    return exported_df.drop("show_id")


def stage_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and conflicting duplicate keys in each delivery before any data is written."""
    return delivery_key_violations(_read_deliveries(spark, data_dir), ["show_id"])


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, duplicates, null keys and malformed dates and integers for each CSV delivery."""
    return compute_delivery_quality(
        _read_deliveries(spark, data_dir), DELIVERED_FIELDS, ["show_id"]
    )


def fact_scd1_load(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 1, 7)
) -> DataFrame:
    """Overwrite the fact table with the staged titles from all platforms, discarding history."""
    staged_df, fact_table = _prepare_fact_load(spark, data_dir)
    fact_table.adopt(table_path(data_dir, "title_history"))
    fact_table.scd1_load(staged_df, at)
    return fact_table.read()


def fact_scd2_initial_load(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 1, 6, 3)
) -> DataFrame:
    """Populate an empty SCD Type 2 fact table with one open version per staged title."""
    staged_df, fact_table = _prepare_fact_load(spark, data_dir)
    fact_table.scd2_load(staged_df, at)
    return fact_table.read()


def fact_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged titles into the SCD Type 2 fact table, effective one day after the latest load in either table."""
    staged_df, fact_table = _prepare_fact_load(spark, data_dir)
    fact_table.adopt(table_path(data_dir, "title_history"))
    load_times_df = read_table(spark, data_dir, "stage_titles").select("load_timestamp")
    last_load = (
        load_times_df.union(
            _read_title_history(spark, data_dir).select("effective_from")
        )
        .agg(F.max("load_timestamp"))
        .first()[0]
    )
    if last_load is not None:
        fact_table.scd2_load(staged_df, last_load + timedelta(days=1))
    return fact_table.read()


def fact_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by classifying each title as new, changed, unchanged or absent from the staged data."""
    staged_df = read_table(spark, data_dir, "stage_titles").withColumnRenamed(
        "duration_season", "num_seasons"
    )
    return detect_changes(staged_df, _read_title_history(spark, data_dir), TITLES)


def fact_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose history has gaps, overlaps or an invalid number of open versions."""
    return audit_history(_read_title_history(spark, data_dir), TITLES.keys)


def fact_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attribute changes that produced new versions, per platform and load."""
    return count_attribute_changes(
        _read_title_history(spark, data_dir), TITLES, by=["platform", "effective_from"]
    )


def catalog_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2024, 10, 1, 2, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of the catalogue across all platforms as of ``at``."""
    snapshot_df = as_of(_read_title_history(spark, data_dir), TITLES.keys, at)
    return snapshot_df.selectExpr(
        *TITLES.keys, TITLES.version_key, *TITLES.attributes, "effective_from"
    )


def kpi_summary_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the stored KPI summary per platform, month added and release year."""
    return kpis.refresh_kpi_summary(
        _read_title_history(spark, data_dir),
        root or new_scratch_path(spark, "warehouse"),
    )


def kpi_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact averages and distinct counts for the current catalogue at three grains."""
    return kpis.compute_current_catalog_kpis(_read_title_history(spark, data_dir))


def approx_kpi_distincts(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = CHOSEN_YEARS
) -> DataFrame:
    """Estimate distinct director and country counts for a range of years using only the stored HLL sketches."""
    sketches_df = kpis.refresh_kpi_sketches(
        _read_title_history(spark, data_dir), new_scratch_path(spark, "warehouse")
    )
    return kpis.estimate_distinct_counts(
        dashboard.filter_cells(sketches_df, years=years)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics from the stored summary using the default filters."""
    return dashboard.compute_dashboard_metrics(
        dashboard.filter_cells(kpi_summary_refresh(spark, data_dir))
    )


def dashboard_filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's filter options from the stored summary."""
    return dashboard.get_filter_options(kpi_summary_refresh(spark, data_dir))


def dashboard_filtered_view(
    spark: SparkSession,
    data_dir: str,
    platforms: Sequence[str] = CHOSEN_PLATFORMS,
    years: tuple[int, int] = CHOSEN_YEARS,
) -> DataFrame:
    """Compute per-platform metrics from the stored summary for the selected platforms and release years."""
    return dashboard.compute_platform_metrics(
        dashboard.filter_cells(kpi_summary_refresh(spark, data_dir), platforms, years)
    )


def _read_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_history")


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "catalog_rows").selectExpr(
        *DELIVERY_COLUMNS, *DELIVERED_FIELDS
    )
    return empty_as_null(raw_df, list(DELIVERED_FIELDS))


def _prepare_fact_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FactTable]:
    """Run the fact job's SQL file over the staged titles and return the result with an empty target fact table."""
    spec = read_spec(DEFAULT_FACT_JOB)
    staged_df = scan_sql(
        spark, spec.sql_file, {"stage": read_table(spark, data_dir, "stage_titles")}
    )
    return staged_df, FactTable(
        spark, new_scratch_path(spark, "warehouse"), spec, dict(staged_df.dtypes)
    )
