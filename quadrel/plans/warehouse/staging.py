"""The stage layer: cast, deduplicate and validate deliveries, and add surrogate keys.

Deliveries land as ``<input_path>/platform=<name>/delivered_at=<time>/<files>``. Unpartitioned files (``input_path``
itself, or the files directly in it) form one delivery for the spec's platform. Its timestamp is supplied by the
caller and defaults to the latest file modification time, in UTC. Each run ingests all new or changed deliveries
in one pass. Every accepted delivery is retained as a snapshot for the fact load, and a platform's
stage table is its latest snapshot.
"""

import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit

from quadrel.functions.dates import moment
from quadrel.functions.keys import surrogate_key, version_key
from quadrel.functions.sql_text import literal, literals
from quadrel.operators.cleaning import quarantine_null_keys
from quadrel.operators.constraints import count_copies
from quadrel.plans.warehouse.deliveries import DELIVERY_COLUMNS, compute_delivery_counts
from quadrel.plans.warehouse.reports import (
    FAILED,
    LOADED,
    REFUSED,
    Delivery,
    LoadReport,
)
from quadrel.plans.warehouse.specs import StageSpec
from quadrel.session import run_concurrently
from quadrel.sizing import enough_tasks
from quadrel.sources.csv_files import scan_csv_typed
from quadrel.sources.folders import (
    DATA_FILE_GLOB,
    FileEntry,
    Folder,
    resolve_folder_and_pattern,
)
from quadrel.sources.formats import CSV, JSON_LINES, PARQUET, FileFormat
from quadrel.sources.json_files import (
    DOCUMENT_ID,
    scan_documents,
    scan_json_typed,
    write_documents,
)
from quadrel.sources.schema_files import MALFORMED_COLUMN
from quadrel.sources.stored import Manifest, align_to_schema
from quadrel.workspace import materialize_as_parquet

log = logging.getLogger(__name__)

LandedFiles = Mapping[Delivery, list[FileEntry]]

# Target raw input size per task for deduplication, validation and sorting.
BYTES_PER_TASK = 32 << 20
ROWS_PER_PIECE = 50_000

_READ_ERRORS = (Py4JJavaError, PySparkException)

_DELIVERY_FOLDERS = "platform=*/delivered_at=*"
# Spark gives an empty partition value this folder name, and reads it back as null.
_UNNAMED = "__HIVE_DEFAULT_PARTITION__"
_PLATFORM = "coalesce(platform, '')"


class StageTables:
    """Manages one job's stage tables under a warehouse root."""

    def __init__(self, spark: SparkSession, root: str, spec: StageSpec):
        self.spark = spark
        self.spec = spec
        self._manifest = Manifest(spark, f"{root}/stage/{spec.target_table}")
        self._root = root
        self._delivered_columns = {**DELIVERY_COLUMNS, **spec.columns}

    def load(self, at: datetime | None = None) -> list[LoadReport]:
        """Incrementally stage new or changed deliveries and return a load report for each.

        ``at`` is the delivery time for unpartitioned files; partitions with a later timestamp are deferred.
        Empty folders are ignored. An unreadable delivery is reported as failed without blocking the
        others, and is retried on the next run. Rejects, collections and tables are written to new folders
        and published in one atomic commit, so a refusal or an interrupted run leaves existing data intact.
        """
        state = self._manifest.read()
        landing, pattern = resolve_folder_and_pattern(
            self.spark, self._located(self.spec.input_path)
        )
        committed_fingerprints = state.get("listings", {})
        landed_files = self._landed(landing, pattern, state, at)
        if not landed_files and not self.spec.may_be_absent:
            raise FileNotFoundError(
                f"job {self.spec.name} finds no file at {self._located(self.spec.input_path)}"
            )
        fingerprints = {
            d: _fingerprint_files(files)
            for d, files in landed_files.items()
            if d.delivered_at <= (at or datetime.max)
        }
        pending = {
            d: landed_files[d]
            for d, digest in fingerprints.items()
            if committed_fingerprints.get(_name(d)) != digest
        }
        n_bytes = sum(file.size for files in pending.values() for file in files)
        with enough_tasks(self.spark, n_bytes, BYTES_PER_TASK):
            return self._stage(landing, pending, state)

    def accepted(self) -> list[LoadReport]:
        """Return the latest successful load report for each delivery, sorted by delivery time."""
        reports = {
            report.delivery: report
            for _, report in _get_committed_loads(self._manifest.read())
            if report.status == LOADED
        }
        return sorted(reports.values(), key=lambda report: report.delivered_at)

    def current(self) -> DataFrame:
        """Return the union of the latest accepted snapshot of each platform."""
        return self.snapshots(self._latest())

    def n_current_rows(self) -> int:
        """Return the row count of :meth:`current` from the load reports, without scanning any table."""
        return sum(
            {report.platform: report.n_stored for report in self.accepted()}.values()
        )

    def snapshots(self, deliveries: Iterable[Delivery]) -> DataFrame:
        """Return the staged rows of the given accepted deliveries, scanning only their partitions."""
        schema = {
            **self.spec.columns,
            self.spec.surrogate_key: "string",
            **DELIVERY_COLUMNS,
        }
        df = self._scan(PARQUET, "stage", self._runs_holding(deliveries), schema)
        return df.withColumnRenamed("delivered_at", "load_timestamp")

    def collection(self) -> DataFrame:
        """Return the job's documents, including ``_id``, from each platform's latest accepted delivery."""
        schema = {DOCUMENT_ID: "string", **self.spec.columns, **DELIVERY_COLUMNS}
        return self._scan(
            JSON_LINES, "collections", self._runs_holding(self._latest()), schema
        )

    def documents(self, collection: str) -> DataFrame:
        """Return a snapshot of the named collection with its declared fields. Later loads do not affect it."""
        deliveries = [
            delivery
            for delivery in self._latest()
            if self.spec.collection_of(delivery.platform) == collection
        ]
        documents_df = self._scan(
            JSON_LINES,
            "collections",
            self._runs_holding(deliveries),
            self._delivered_columns,
        )
        return align_to_schema(documents_df, self.spec.columns)

    def rejects(self) -> DataFrame:
        """Read the distinct null-key rows quarantined by each delivery's latest load, including refused loads."""
        latest_runs = {
            report.delivery: run
            for run, report in _get_committed_loads(self._manifest.read())
        }
        return self._scan(
            CSV, "rejects", _group_by_run(latest_runs), self._delivered_columns
        )

    def published_folders(self, layer: str) -> list[str]:
        """List the committed ``stage`` or ``rejects`` folders, oldest first, or the current ``collections`` partitions."""
        if layer != "collections":
            return [
                self._folder(layer, run)
                for run in self._manifest.read().get("runs", {})
            ]
        return [
            f"{self._folder(layer, run)}/{partition_path}"
            for run, deliveries in self._runs_holding(self._latest()).items()
            for partition_path in Folder(self.spark, self._folder(layer, run)).glob(
                _DELIVERY_FOLDERS
            )
            if _parse_delivery_path(partition_path) in deliveries
        ]

    def _stage(
        self, landing: Folder, pending: LandedFiles, state: dict
    ) -> list[LoadReport]:
        records_df, failures = self._read_what_can_be_read(landing, pending)
        reports = [
            LoadReport(self.spec.name, *delivery, FAILED, reason)
            for delivery, reason in failures.items()
        ]
        if records_df is not None:
            run = _generate_run_name(state)
            readable = sorted(pending.keys() - failures.keys())
            valid_df, rejected_df = quarantine_null_keys(
                align_to_schema(records_df, self._delivered_columns),
                self.spec.unique_keys,
            )

            def validate_and_write() -> list[LoadReport]:
                validation_reports = self._judge(records_df, readable)
                accepted_filter = _build_partition_filter(
                    report.delivery
                    for report in validation_reports
                    if report.status == LOADED
                )
                self._write_snapshots(valid_df.filter(accepted_filter), run)
                return validation_reports

            write_rejects = partial(
                CSV.write,
                rejected_df.hint("rebalance"),
                self._folder("rejects", run),
                ["platform"],
            )
            validation_reports, _ = run_concurrently(
                self.spark, [validate_and_write, write_rejects]
            )
            runs = {
                **state.get("runs", {}),
                run: [report.to_json() for report in validation_reports],
            }
            fingerprints = state.get("listings", {}) | {
                _name(d): _fingerprint_files(pending[d]) for d in readable
            }
            self._manifest.commit(state, runs=runs, listings=fingerprints)
            reports += validation_reports
        return sorted(reports, key=lambda report: report.delivery)

    def _latest(self) -> list[Delivery]:
        return list(
            {report.platform: report.delivery for report in self.accepted()}.values()
        )

    def _runs_holding(
        self, deliveries: Iterable[Delivery]
    ) -> dict[str, list[Delivery]]:
        runs = {
            report.delivery: run
            for run, report in _get_committed_loads(self._manifest.read())
            if report.status == LOADED
        }
        return _group_by_run(
            {delivery: runs[delivery] for delivery in deliveries if delivery in runs}
        )

    def _scan(
        self,
        file_format: FileFormat,
        layer: str,
        runs: dict[str, list[Delivery]],
        columns: dict,
    ) -> DataFrame:
        # Partition discovery accepts only one root folder per scan.
        dfs = [
            file_format.read(self.spark, [self._folder(layer, run)], columns).filter(
                _build_partition_filter(deliveries)
            )
            for run, deliveries in runs.items()
        ]
        df = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else file_format.read(self.spark, [], columns)
        )
        return df.withColumn("platform", expr(_PLATFORM))

    def _landed(
        self, landing: Folder, pattern: str, state: dict, at: datetime | None
    ) -> LandedFiles:
        """List the files in the landing folder, grouped by delivery."""
        landed_files = defaultdict(list)
        if pattern == DATA_FILE_GLOB:
            for file in landing.files(f"{_DELIVERY_FOLDERS}/{DATA_FILE_GLOB}"):
                landed_files[_parse_delivery_path(file.path)].append(file)
        if unpartitioned_files := landing.files(pattern):
            landed_files[
                Delivery(
                    self.spec.platform,
                    at or self._changed_at(unpartitioned_files, state),
                )
            ] += unpartitioned_files
        return landed_files

    def _changed_at(self, files: list[FileEntry], state: dict) -> datetime:
        """Derive the delivery time of unpartitioned files. Replacements count as the latest even with an older mtime."""
        modified_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=max(file.modified for file in files)
        )
        prior_deliveries = [
            report.delivery
            for _, report in _get_committed_loads(state)
            if report.platform == self.spec.platform
        ]
        if not prior_deliveries:
            return modified_at
        latest_delivery = max(prior_deliveries)
        if state.get("listings", {}).get(_name(latest_delivery)) == _fingerprint_files(
            files
        ):
            return latest_delivery.delivered_at
        return max(
            modified_at, latest_delivery.delivered_at + timedelta(microseconds=1)
        )

    def _read_what_can_be_read(
        self, landing: Folder, pending: LandedFiles
    ) -> tuple[DataFrame | None, dict[Delivery, str]]:
        """Return the deduplicated records, if any, and a failure reason for each unreadable delivery.

        Deliveries are read individually only if the combined read fails.
        """
        if not pending:
            return None, {}
        try:
            return self._distinct_records(landing, pending), {}
        except _READ_ERRORS:
            read_checks = [
                partial(self._read_failure, landing, delivery, files)
                for delivery, files in pending.items()
            ]
            failures = {
                d: reason
                for d, reason in zip(pending, run_concurrently(self.spark, read_checks))
                if reason
            }
            if not failures:
                raise
        readable = {
            delivery: files
            for delivery, files in pending.items()
            if delivery not in failures
        }
        records_df, retry_failures = self._read_what_can_be_read(landing, readable)
        return records_df, failures | retry_failures

    def _distinct_records(self, landing: Folder, deliveries: LandedFiles) -> DataFrame:
        """Read, deduplicate and materialize the records with their occurrence counts.

        A multi-line CSV file is read by a single task. If any is large, the rows are first written to
        smaller Parquet files so that the aggregation can run in parallel.
        """
        records_df = self._typed(landing, deliveries)
        is_non_splittable = self.spec.source_type == "csv" and self.spec.multi_line
        if is_non_splittable and any(
            file.size > BYTES_PER_TASK
            for files in deliveries.values()
            for file in files
        ):
            records_df = materialize_as_parquet(
                records_df, maxRecordsPerFile=ROWS_PER_PIECE
            )
        return materialize_as_parquet(count_copies(records_df))

    def _read_failure(
        self, landing: Folder, delivery: Delivery, files: list[FileEntry]
    ) -> str | None:
        try:
            self._typed(landing, {delivery: files}).write.format("noop").mode(
                "append"
            ).save()
        except _READ_ERRORS:
            log.exception(
                "job %s cannot read the delivery of %s at %s", self.spec.name, *delivery
            )
            return "its files cannot be read"
        return None

    def _typed(self, landing: Folder, deliveries: LandedFiles) -> DataFrame:
        readers = {
            "csv": partial(scan_csv_typed, int_digits=self.spec.int_digits),
            "documents": scan_json_typed,
        }

        def scan(paths: list[str], partitions: Mapping[str, str]) -> DataFrame:
            reader = readers[self.spec.source_type]
            return reader(
                self.spark,
                landing.path,
                paths,
                self.spec.columns,
                partitions,
                self.spec.multi_line,
            )

        partitioned_paths = [
            file.path
            for files in deliveries.values()
            for file in files
            if "/" in file.path
        ]
        dfs = [scan(partitioned_paths, DELIVERY_COLUMNS)] if partitioned_paths else []
        for (platform, delivered_at), files in deliveries.items():
            if unpartitioned_paths := [
                file.path for file in files if "/" not in file.path
            ]:
                dfs.append(
                    scan(unpartitioned_paths, {}).withColumns(
                        {
                            "platform": lit(platform),
                            "delivered_at": moment(delivered_at),
                        }
                    )
                )
        return reduce(DataFrame.unionByName, dfs)

    def _judge(
        self, records_df: DataFrame, deliveries: Iterable[Delivery]
    ) -> list[LoadReport]:
        """Validate each delivery from its aggregate counts, collecting one row per delivery to the driver."""
        count_rows = compute_delivery_counts(
            records_df, self.spec.unique_keys, {"n_malformed": MALFORMED_COLUMN}
        ).collect()
        counts = {
            Delivery(row.platform or "", row.delivered_at): row for row in count_rows
        }
        return [self._report(delivery, counts.get(delivery)) for delivery in deliveries]

    def _report(self, delivery: Delivery, counts: Row | None) -> LoadReport:
        if counts is None:
            return LoadReport(self.spec.name, *delivery, REFUSED, "no records")
        reason = None
        if counts.n_malformed:
            reason = "records do not fit the schema"
        elif counts.n_keyed > counts.n_keys:
            reason = "differing records share a key"
        return LoadReport(
            self.spec.name,
            *delivery,
            status=REFUSED if reason else LOADED,
            reason=reason,
            n_rows=counts.n_rows,
            n_repeats=counts.n_repeats,
            n_rejected=counts.n_null_keys,
            n_stored=0 if reason else counts.n_keys,
        )

    def _write_snapshots(self, accepted_df: DataFrame, run: str) -> None:
        """Add surrogate keys and write the accepted rows. Documents are written to a collection, then staged from it."""
        if self.spec.source_type == "documents":
            collection_path = self._folder("collections", run)
            write_documents(
                accepted_df,
                collection_path,
                version_key(["platform", *self.spec.unique_keys]),
                list(DELIVERY_COLUMNS),
            )
            accepted_df = scan_documents(
                self.spark, collection_path, self._delivered_columns
            )
        staged_df = accepted_df.withColumn(
            self.spec.surrogate_key, surrogate_key(self.spec.unique_keys)
        )
        PARQUET.write(staged_df, self._folder("stage", run), list(DELIVERY_COLUMNS))

    def _folder(self, layer: str, run: str) -> str:
        base_path = (
            self.spec.rejects_path
            if layer == "rejects"
            else f"{layer}/{self.spec.target_table}"
        )
        return f"{self._located(base_path)}/{run}"

    def _located(self, path: str) -> str:
        return path if path.startswith("/") or ":/" in path else f"{self._root}/{path}"


def _parse_delivery_path(path: str) -> Delivery:
    platform, delivered_at = (
        unquote(segment.partition("=")[2]) for segment in path.split("/")[:2]
    )
    return Delivery(
        "" if platform == _UNNAMED else platform, datetime.fromisoformat(delivered_at)
    )


def _generate_run_name(state: dict) -> str:
    """Generate a unique run folder name that sorts chronologically.

    The name is a Hive-style partition, so a job's rejects location can be read as one dataset.
    """
    return f"run={state['version'] + 1:010d}-{uuid.uuid4().hex}"


def _name(delivery: Delivery) -> str:
    return f"{delivery.delivered_at.isoformat()} {delivery.platform}"


def _fingerprint_files(files: list[FileEntry]) -> str:
    """Hash the file metadata to detect added, removed or rewritten files."""
    return hashlib.sha256(repr(list(map(tuple, files))).encode()).hexdigest()[:32]


def _group_by_run(runs: Mapping[Delivery, str]) -> dict[str, list[Delivery]]:
    deliveries_by_run = defaultdict(list)
    for delivery, run in runs.items():
        deliveries_by_run[run].append(delivery)
    return deliveries_by_run


def _get_committed_loads(state: dict) -> list[tuple[str, LoadReport]]:
    """Return a ``(run name, report)`` pair for every committed load."""
    return [
        (run, LoadReport.from_json(report_json))
        for run, reports in state.get("runs", {}).items()
        for report_json in reports
    ]


def _build_partition_filter(deliveries: Iterable[Delivery]) -> str:
    """Build a SQL predicate for the deliveries, using only partition columns to allow partition pruning."""
    times_by_platform = defaultdict(list)
    for platform, delivered_at in sorted(deliveries):
        times_by_platform[platform].append(delivered_at)
    predicates = [
        f"({_PLATFORM} = {literal(name)} AND delivered_at IN ({literals(times)}))"
        for name, times in times_by_platform.items()
    ]
    return " OR ".join(predicates) or "false"
