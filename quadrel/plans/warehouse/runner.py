"""Runs the warehouse's loads and refreshes from their job specs."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.dates import moment
from quadrel.plans.warehouse.facts import FactTable
from quadrel.plans.warehouse.kpis import (
    SUMMARY_TABLE,
    get_consumption_folder,
    refresh_kpi_summary,
)
from quadrel.plans.warehouse.reports import LOADED, SKIPPED, Delivery, LoadReport
from quadrel.plans.warehouse.specs import (
    BUNDLED_JOBS_DIR,
    FactSpec,
    JobSpec,
    StageSpec,
    find_collection_stage_job,
    read_spec,
    find_dependent_views,
)
from quadrel.plans.warehouse.staging import StageTables
from quadrel.session import run_concurrently
from quadrel.sizing import enough_tasks
from quadrel.sources.sql_files import materialize_view, scan_sql
from quadrel.sources.stored import read_published
from quadrel.sources.tables import FACT_ATTRIBUTES
from quadrel.workspace import materialize_as_parquet

log = logging.getLogger(__name__)

DEFAULT_FACT_JOB = "fact_titles"
# Target number of staged rows per task in a fact or view job.
ROWS_PER_TASK = 400_000


class Warehouse:
    """A warehouse with landing, stage, rejects, processed and consumption layers under one root folder.

    Each job commits its data together with a record of the deliveries it processed, so interrupted
    jobs can be rerun without losing or duplicating deliveries.
    """

    def __init__(
        self, spark: SparkSession, root: str, jobs_folder: str | Path = BUNDLED_JOBS_DIR
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jobs_folder = jobs_folder

    def run(self, job: str, at: datetime | None = None) -> list[LoadReport]:
        """Run the named job and return a report for each delivery. Exceptions are logged and re-raised.

        ``at`` is the timezone-naive run time. It is the load timestamp for plain files and for SQL results over
        full stage tables. Deliveries after ``at`` are deferred, so a backlog can be replayed incrementally.
        """
        try:
            reports = self._run(read_spec(job, self._jobs_folder), at)
        except Exception:
            log.exception("job %s failed", job)
            raise
        for report in reports:
            log.log(
                logging.INFO if report.status == LOADED else logging.WARNING,
                "%s",
                report,
            )
        return reports

    def run_all(
        self, fact_job: str = DEFAULT_FACT_JOB, at: datetime | None = None
    ) -> list[LoadReport]:
        """Run the upstream stage jobs, then the fact job, then refresh its views and, for titles, the KPI summary."""
        spec = read_spec(fact_job, self._jobs_folder, ("processed",))
        views = find_dependent_views(fact_job, self._jobs_folder)
        stage_jobs = [
            *spec.stage_jobs,
            *(job for consumer in (spec, *views) for job in consumer.lookup_jobs),
        ]
        job_names = dict.fromkeys(job.name for job in stage_jobs)
        stage_results = run_concurrently(
            self.spark, [partial(self.run, name, at) for name in job_names]
        )
        reports = [
            report for job_reports in stage_results for report in job_reports
        ] + self.run(fact_job, at)
        fact_table = self.fact_table(fact_job)
        refresh_tasks = [partial(self.run, view.name) for view in views]
        if {"platform", *FACT_ATTRIBUTES} <= fact_table.columns.keys():
            refresh_tasks.append(
                partial(refresh_kpi_summary, fact_table.read(), self.root)
            )
        run_concurrently(self.spark, refresh_tasks)
        return reports

    def stage_tables(self, job: str) -> StageTables:
        """Return the tables for a stage job."""
        return StageTables(
            self.spark, self.root, read_spec(job, self._jobs_folder, ("stage",))
        )

    def fact_table(self, job: str = DEFAULT_FACT_JOB) -> FactTable:
        """Return a fact job's target table, with its schema inferred from the job's SQL file."""
        spec = read_spec(job, self._jobs_folder, ("processed",))
        return FactTable(
            self.spark, self.root, spec, dict(self._united(spec, []).dtypes)
        )

    def collection(self, name: str) -> DataFrame:
        """Return the documents from the collection's latest accepted delivery, without ``_id``.

        The result is empty until a delivery has been accepted.
        """
        return StageTables(
            self.spark, self.root, find_collection_stage_job(name, self._jobs_folder)
        ).documents(name)

    def consumption_table(self, name: str = SUMMARY_TABLE) -> DataFrame:
        """Read the KPI summary or a view job's target table as of its last refresh."""
        return read_published(self.spark, get_consumption_folder(self.root, name))

    def _run(self, spec: JobSpec, at: datetime | None) -> list[LoadReport]:
        if isinstance(spec, StageSpec):
            return self.stage_tables(spec.name).load(at)
        with enough_tasks(self.spark, self._n_staged_rows(spec), ROWS_PER_TASK):
            return self._run_sql_job(spec, at)

    def _n_staged_rows(self, spec: JobSpec) -> int:
        """Count the rows in the stage tables that a job's SQL file reads, directly or through its fact table."""
        fact_job = spec if isinstance(spec, FactSpec) else spec.fact_job
        upstream_jobs = (
            [*fact_job.stage_jobs, *fact_job.lookup_jobs] if fact_job else []
        )
        job_names = {job.name for job in [*spec.lookup_jobs, *upstream_jobs]}
        return sum(self.stage_tables(name).n_current_rows() for name in job_names)

    def _run_sql_job(self, spec: JobSpec, at: datetime | None) -> list[LoadReport]:
        if isinstance(spec, FactSpec) and spec.stage_jobs:
            return self._load_facts(spec)
        if isinstance(spec, FactSpec):
            return [
                self._load_statement(spec, at or datetime.now(UTC).replace(tzinfo=None))
            ]
        tables = self._current_tables(spec.lookup_jobs)
        if spec.fact_job:
            tables["facts"] = self.fact_table(spec.fact_job.name).read()
        materialize_view(
            self.spark,
            spec.sql_file,
            tables,
            get_consumption_folder(self.root, spec.target_table),
        )
        return []

    def _load_statement(self, spec: FactSpec, at: datetime) -> LoadReport:
        """Run the job's SQL file over the current stage tables and load the result.

        For SCD Type 2, the run is skipped unless ``at`` is later than the last load.
        """
        result_df = self._united(spec, [])
        fact_table = FactTable(self.spark, self.root, spec, dict(result_df.dtypes))
        report = LoadReport(spec.name, "", at, LOADED)
        if spec.scd_type == 2:
            run_times = [
                LoadReport.from_json(note).delivered_at for note in fact_table.notes()
            ]
            if at <= max(
                [*run_times, *fact_table.last_loads().values()], default=datetime.min
            ):
                return replace(
                    report, status=SKIPPED, reason="not after the table's last load"
                )
        # Validation and the write both read the result, so materialize it to avoid recomputing the joins.
        result_df = materialize_as_parquet(result_df)
        n_rows = n_stored = result_df.count()
        notes = [replace(report, n_rows=n_rows).to_json()]
        if spec.scd_type == 1:
            fact_table.scd1_load(result_df, at, notes)
        else:
            n_stored = sum(
                fact_table.scd2_merge(
                    result_df.withColumn("load_timestamp", moment(at)), notes
                ).values()
            )
        return replace(report, n_rows=n_rows, n_stored=n_stored)

    def _load_facts(self, spec: FactSpec) -> list[LoadReport]:
        """Load accepted deliveries that are not yet recorded in the fact table's manifest."""
        fact_table = self.fact_table(spec.name)
        processed = set(map(LoadReport.from_json, fact_table.notes()))
        stage_reports = [
            report
            for job in spec.stage_jobs
            for report in self.stage_tables(job.name).accepted()
        ]
        stage_reports.sort(key=lambda report: report.delivered_at)
        pending = [report for report in stage_reports if report not in processed]
        if spec.scd_type == 1:
            return (
                self._rebuild(spec, fact_table, stage_reports, pending)
                if pending
                else []
            )
        return [
            report
            for batch in _split_on_timestamp_ties(pending)
            for report in self._merge(spec, fact_table, batch)
        ]

    def _rebuild(
        self,
        spec: FactSpec,
        fact_table: FactTable,
        stage_reports: list[LoadReport],
        pending: list[LoadReport],
    ) -> list[LoadReport]:
        """Overwrite the table with each platform's latest delivery (SCD Type 1)."""
        latest_reports = list(
            {report.platform: report for report in stage_reports}.values()
        )
        fact_table.scd1_load(
            self._united(spec, latest_reports),
            stage_reports[-1].delivered_at,
            [report.to_json() for report in pending],
        )
        return [
            replace(_build_fact_report(spec, report), n_stored=report.n_stored)
            for report in latest_reports
        ]

    def _merge(
        self, spec: FactSpec, fact_table: FactTable, batch: list[LoadReport]
    ) -> list[LoadReport]:
        """Apply all deliveries newer than their platform's last load in a single SCD Type 2 merge."""
        last_loads = fact_table.last_loads()
        has_platform_key = "platform" in spec.unique_keys
        loads = {
            report: Delivery(
                report.platform if has_platform_key else "", report.delivered_at
            )
            for report in batch
        }
        eligible_reports = [
            report
            for report, (platform, at) in loads.items()
            if at > last_loads.get(platform, datetime.min)
        ]
        notes, insert_counts = [report.to_json() for report in batch], {}
        if eligible_reports:
            insert_counts = fact_table.scd2_merge(
                self._united(spec, eligible_reports), notes
            )
        else:
            fact_table.add_notes(notes)
        return [
            (
                replace(
                    _build_fact_report(spec, report),
                    n_stored=insert_counts.get(loads[report], 0),
                )
                if report in eligible_reports
                else replace(
                    _build_fact_report(spec, report),
                    status=SKIPPED,
                    reason="not after the platform's last load",
                )
            )
            for report in batch
        ]

    def _united(self, spec: FactSpec, stage_reports: Sequence[LoadReport]) -> DataFrame:
        """Run the job's SQL file once over the union of the given deliveries' snapshots."""
        snapshots = [
            self.stage_tables(job.name).snapshots(
                report.delivery for report in stage_reports if report.job == job.name
            )
            for job in spec.stage_jobs
        ]
        tables = self._current_tables(spec.lookup_jobs)
        if snapshots:
            tables["stage"] = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), snapshots
            )
        return scan_sql(self.spark, spec.sql_file, tables)

    def _current_tables(self, jobs: Sequence[StageSpec]) -> dict[str, DataFrame]:
        return {job.name: self.stage_tables(job.name).current() for job in jobs}


def _build_fact_report(spec: FactSpec, stage_report: LoadReport) -> LoadReport:
    return LoadReport(
        spec.name, *stage_report.delivery, LOADED, n_rows=stage_report.n_stored
    )


def _split_on_timestamp_ties(stage_reports: list[LoadReport]) -> list[list[LoadReport]]:
    """Split sorted deliveries into batches with at most one delivery per platform and timestamp.

    Whether the second of two tied deliveries is stale depends on what the first one changed.
    """
    batches: list[dict[Delivery, LoadReport]] = []
    for report in stage_reports:
        if not batches or report.delivery in batches[-1]:
            batches.append({})
        batches[-1][report.delivery] = report
    return [list(batch.values()) for batch in batches]
