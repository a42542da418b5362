"""Streaming jobs that incrementally update title history and KPIs as catalog rows arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quadrel.functions.dates import moment
from quadrel.operators.cleaning import empty_as_null, quarantine_null_keys
from quadrel.operators.history import OPEN_END, versions_from_observations
from quadrel.operators.joins import SizedJoinSide
from quadrel.operators.melting import melt, restore_column_names
from quadrel.plans.warehouse.kpis import (
    KPI_DIMENSIONS,
    show_type_aggs,
    with_month_added,
)
from quadrel.session import run_concurrently
from quadrel.sources.stored import StoredTable, UpsertTable
from quadrel.sources.tables import SCHEMAS, TITLE_ATTRIBUTES
from quadrel.streaming.jobs import StreamJob, build_upsert_job
from quadrel.streaming.repeats import deduplicate_stream
from quadrel.workspace import materialize

TITLE_KEY = ["platform", "show_id"]
VERSION_KEY = [*TITLE_KEY, "effective_from"]
VERSION_COLUMNS = {
    **dict.fromkeys([*TITLE_KEY, *TITLE_ATTRIBUTES], "string"),
    **dict.fromkeys(["effective_from", "effective_to"], "timestamp_ntz"),
}


def catalog_history_job(catalog_rows: DataFrame, root: str) -> StreamJob:
    """Build a job that maintains SCD Type 2 title history from catalog rows. Rows without a key go to ``rejects``.

    A late-arriving row can split or invalidate an old version, so every valid row is kept as an observation.
    Each batch upserts only the versions it may have changed; an invalidated version is stored as a
    tombstone with a null ``effective_to``.
    """
    spark = catalog_rows.sparkSession
    rejects = StoredTable(spark, f"{root}/rejects", SCHEMAS["catalog_rows"])
    observations = StoredTable(spark, f"{root}/sightings", SCHEMAS["catalog_rows"])
    history = UpsertTable(spark, f"{root}/table", VERSION_COLUMNS, VERSION_KEY)

    def read_versions() -> DataFrame:
        return history.read().filter("effective_to IS NOT NULL")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = quarantine_null_keys(batch_df, ["show_id"])
        run_concurrently(
            spark,
            [
                partial(rejects.append, rejected_df, batch_id),
                partial(observations.append, valid_df, batch_id),
            ],
        )
        if history.folders():
            history.upsert(
                _compute_changed_versions(
                    read_versions(), observations.read(), valid_df
                ),
                batch_id,
            )
        else:
            history.upsert(_versions(observations.read()), batch_id)

    cleaned_df = empty_as_null(catalog_rows, ["show_id", *TITLE_ATTRIBUTES])
    return StreamJob(
        spark, root, cleaned_df.writeStream.foreachBatch(process_batch), read_versions
    )


def kpi_summary_job(staged_titles: DataFrame, root: str) -> StreamJob:
    """Build a job that incrementally updates the KPI summary from a stream of staged titles.

    Streaming aggregations do not support distinct counts, so directors and countries are
    deduplicated within each group and then counted alongside the titles.
    """
    titles_df = with_month_added(staged_titles).withColumnRenamed(
        "duration_season", "num_seasons"
    )
    distinct_count_columns = ["director", "country"]
    distinct_values_df = deduplicate_stream(
        melt(titles_df, distinct_count_columns, keep=KPI_DIMENSIONS).filter(
            "value IS NOT NULL"
        )
    )
    summary_df = (
        titles_df.select(*KPI_DIMENSIONS, "show_type", "duration_min", "num_seasons")
        .unionByName(
            restore_column_names(distinct_values_df, distinct_count_columns),
            allowMissingColumns=True,
        )
        .groupBy(*KPI_DIMENSIONS)
        .agg(
            expr("count_if(column_name IS NULL) AS total_titles"),
            *show_type_aggs(),
            expr("count_if(column_name = 'director') AS unique_directors"),
            expr("count_if(column_name = 'country') AS unique_countries"),
        )
    )
    return build_upsert_job(summary_df, KPI_DIMENSIONS, root)


def _compute_changed_versions(
    history_df: DataFrame, observations_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return the versions to upsert for ``batch_df``, whose rows are already included in ``observations_df``.

    Only titles in the batch can change, and only from its earliest ``delivered_at`` onward. The version in
    effect just before then substitutes for all older observations, so their files are skipped using statistics.
    """
    cutoff = moment(batch_df.agg(F.min("delivered_at")).first()[0] or OPEN_END)
    affected_keys = SizedJoinSide(batch_df.select(*TITLE_KEY).distinct())
    affected_versions_df = materialize(
        affected_keys.matching(history_df).filter(col("effective_to") >= cutoff)
    )
    baseline_df = affected_versions_df.filter(
        col("effective_from") < cutoff
    ).withColumnRenamed("effective_from", "delivered_at")
    recent_df = affected_keys.matching(
        observations_df.filter(col("delivered_at") >= cutoff)
    )
    recomputed_df = _versions(recent_df.unionByName(baseline_df.drop("effective_to")))
    return recomputed_df.join(
        affected_versions_df.select(*VERSION_KEY), VERSION_KEY, "full"
    )


def _versions(observations_df: DataFrame) -> DataFrame:
    return versions_from_observations(
        observations_df, TITLE_KEY, list(TITLE_ATTRIBUTES), "delivered_at"
    )
