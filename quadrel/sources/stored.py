"""Atomic table writes on plain files.

Spark can neither overwrite a folder atomically nor overwrite one it is reading. Every write therefore goes
to a new folder and becomes visible only when that folder is committed to a manifest. An interrupted job
leaves the table unchanged. Nothing is ever deleted; a single writer per table is assumed.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from quadrel.functions.sql_text import quoted
from quadrel.session import run_concurrently
from quadrel.sources.folders import Folder
from quadrel.sources.formats import PARQUET, FileFormat

# Compaction threshold: this many folders at the same level (covering the same number of upserts) are merged into one.
MAX_UPSERT_FOLDERS = 16


class Manifest:
    """A table's committed state, stored as versioned JSON files. The latest is current; older ones may be expired."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._folder = Folder(spark, f"{self.root}/manifests")

    def read(self) -> dict:
        """Return the latest state; ``version`` is 0 before the first commit."""
        latest_file = self._folder.last("*.json")
        return (
            json.loads(self._folder.first_line(latest_file))
            if latest_file
            else {"version": 0}
        )

    def commit(self, base_state: dict, **changes) -> None:
        """Commit ``changes`` on top of ``base_state``. Fails if another commit has already followed ``base_state``."""
        version = base_state["version"] + 1
        self._folder.create(
            _manifest_name(version),
            json.dumps({**base_state, **changes, "version": version}),
        )

    def new_folder(self) -> str:
        """Return a unique data folder path. Readers do not see its data until it is committed."""
        return f"{self.root}/data-{uuid.uuid4().hex}"


class StoredTable:
    """A table with a declared schema that supports atomic overwrites and appends.

    A write may pass a streaming ``batch_id`` for idempotency: a batch that is already committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Mapping[str, str],
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.columns = columns
        self._format = file_format
        self._partition_by = partition_by
        self._manifest = Manifest(spark, root)

    def folders(self) -> list[str]:
        """Return the table's current data folders, oldest first. Any other data folder may be expired."""
        return self._manifest.read().get("folders", [])

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later writes."""
        return self._scan(self.folders())

    def adopt(self, path: str) -> None:
        """Initialize the table from existing files without copying or modifying them. No-op after the first commit."""
        state = self._manifest.read()
        if not state["version"]:
            self._manifest.commit(state, folders=[path])

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        state = self._manifest.read()
        if not _is_batch_committed(state, batch_id):
            self._write(state, rows, [], batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows``, matching columns by name, and return them as stored."""
        state = self._manifest.read()
        if _is_batch_committed(state, batch_id):
            return self._scan([])
        return self._scan(
            [self._write(state, rows, state.get("folders", []), batch_id)]
        )

    def _write(
        self,
        state: dict,
        rows: DataFrame,
        retained_folders: list[str],
        batch_id: int | None,
    ) -> str:
        folder = self._manifest.new_folder()
        self._format.write(
            align_to_schema(rows, self.columns), folder, self._partition_by
        )
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        self._manifest.commit(
            state, folders=[*retained_folders, folder], **batch_metadata
        )
        return folder

    def _scan(self, folders: list[str]) -> DataFrame:
        if self._partition_by and len(folders) > 1:
            # Partition discovery accepts only one root folder per scan.
            return reduce(DataFrame.union, (self._scan([folder]) for folder in folders))
        return self._format.read(self.spark, folders, self.columns)


class UpsertTable(StoredTable):
    """A table with one row per key and last-write-wins semantics.

    An upsert writes only its own rows, and folders are merged by tiered compaction, so write
    amplification is logarithmic in the number of upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
    ):
        super().__init__(spark, root, columns)
        self._keys = keys

    def read(self) -> DataFrame:
        """Return the latest committed row for each key."""
        return self._latest(self.folders())

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace ``rows``, which must have unique keys. Retrying the last upsert is idempotent."""
        self.append(rows, batch_id)
        while self._merge_newest():
            pass

    def _merge_newest(self) -> bool:
        state = self._manifest.read()
        older_folders = state["folders"][:-MAX_UPSERT_FOLDERS]
        newest_folders = state["folders"][-MAX_UPSERT_FOLDERS:]
        levels = state.get("levels", {})
        level = levels.get(newest_folders[0], 0)
        if len(newest_folders) < MAX_UPSERT_FOLDERS or level > levels.get(
            newest_folders[-1], 0
        ):
            return False
        compacted_folder = self._manifest.new_folder()
        self._format.write(self._latest(newest_folders), compacted_folder)
        levels = {folder: levels.get(folder, 0) for folder in older_folders} | {
            compacted_folder: level + 1
        }
        self._manifest.commit(
            state, folders=[*older_folders, compacted_folder], levels=levels
        )
        return True

    def _latest(self, folders: list[str]) -> DataFrame:
        if len(folders) <= 1:
            return self._scan(folders)
        folder_dfs = [
            self._scan([folder]).withColumn("_write", lit(index))
            for index, folder in enumerate(folders)
        ]
        recency_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_write"))
        )
        ranked_df = reduce(DataFrame.union, folder_dfs).withColumn(
            "_recency", recency_rank
        )
        return ranked_df.filter("_recency = 1").drop("_write", "_recency")


def align_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select only the declared columns by name, in schema order, and cast them to their declared types."""
    casts = [
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in columns.items()
    ]
    return rows.selectExpr(*casts)


def publish(rows: DataFrame, root: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Atomically overwrite the table at ``root`` with ``rows``, and return them as stored."""
    table = StoredTable(rows.sparkSession, root, dict(rows.dtypes), file_format)
    table.replace(rows)
    return table.read()


def publish_all(results: Mapping[str, DataFrame], root: str) -> None:
    """:func:`publish` several results concurrently, each to ``<root>/<name>``."""
    spark = next(iter(results.values())).sparkSession
    run_concurrently(
        spark,
        [partial(publish, rows, f"{root}/{name}") for name, rows in results.items()],
    )


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the Parquet result last published at ``root``."""
    folders = published_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return spark.read.parquet(*folders)


def published_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the data folders of the result or table last published at ``root``."""
    return Manifest(spark, root).read().get("folders", [])


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _is_batch_committed(state: dict, batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= state.get("batch_id", -1)
