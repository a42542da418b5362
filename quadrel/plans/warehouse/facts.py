"""The processed layer: a fact table maintained as a Type 1 or Type 2 slowly changing dimension (SCD).

Open and closed versions are stored in separate partitions. A merge reads and rewrites only the open
versions and appends a folder of newly closed ones, so its cost scales with the size of the catalogue
rather than the length of its history. Both partitions are published in a single commit.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, lit, struct, when

from quadrel.functions.dates import moment
from quadrel.operators.constraints import ConstraintError, validate_constraints
from quadrel.operators.history import (
    IS_OPEN,
    Dimension,
    close_versions,
    build_initial_versions,
    compute_new_periods,
    build_new_versions,
)
from quadrel.operators.joins import SizedJoinSide
from quadrel.operators.skew import find_skewed_keys
from quadrel.plans.warehouse.reports import Delivery
from quadrel.plans.warehouse.specs import FactSpec
from quadrel.sources.folders import Folder
from quadrel.sources.formats import PARQUET
from quadrel.sources.stored import Manifest, align_to_schema

_VALIDITY_COLUMNS = dict.fromkeys(
    ["update_timestamp", "effective_from", "effective_to"], "timestamp_ntz"
)


class StaleLoadError(ValueError):
    """Raised when a load is not later than the last load, which would put versions out of order."""


class FactTable:
    """A stored fact table. ``staged_schema`` holds the column names and types returned by the job's SQL file."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: FactSpec,
        staged_schema: Mapping[str, str],
    ):
        self.spark = spark
        data_columns = {
            name: data_type
            for name, data_type in staged_schema.items()
            if name != "load_timestamp"
        }
        attributes = [name for name in data_columns if name not in spec.unique_keys]
        self.dimension = Dimension(spec.unique_keys, attributes, spec.surrogate_key)
        self.columns = {
            spec.surrogate_key: "string",
            **data_columns,
            **_VALIDITY_COLUMNS,
        }
        self._manifest = Manifest(spark, f"{root}/processed/{spec.target_table}")
        self._platform = col("platform") if "platform" in spec.unique_keys else lit("")

    def adopt(self, path: str) -> None:
        """Register the versions at ``path`` without copying or modifying them. No-op if the table has any commits."""
        state = self._manifest.read()
        if not state["version"]:
            self._manifest.commit(state, open=[path], closed=[path])

    def read(self) -> DataFrame:
        """Read all committed versions."""
        return self._versions(self._manifest.read())

    def notes(self) -> list:
        """Return the notes (commit metadata) recorded by previous loads."""
        return self._manifest.read().get("notes", [])

    def add_notes(self, notes: Sequence) -> None:
        """Commit notes for loads that did not change any rows."""
        state = self._manifest.read()
        self._manifest.commit(state, notes=[*state.get("notes", []), *notes])

    def last_loads(self) -> dict[str, datetime]:
        """Return the latest ``effective_from`` per platform, or overall under "" if platform is not a key column.

        Merges maintain these timestamps in the manifest, so the table is scanned only once, before the first merge.
        """
        state = self._manifest.read()
        timestamps = state.get("last_loads")
        if timestamps is None and (state.get("open") or state.get("closed")):
            latest_per_platform = (
                self._versions(state)
                .groupBy(self._platform)
                .agg(F.max("effective_from"))
                .dropna()
                .collect()
            )
            timestamps = {
                platform: load_time.isoformat()
                for platform, load_time in latest_per_platform
            }
            self._manifest.commit(state, last_loads=timestamps)
        return {
            platform: datetime.fromisoformat(load_time)
            for platform, load_time in (timestamps or {}).items()
        }

    def scd1_load(
        self, staged_df: DataFrame, load_time: datetime, notes: Sequence = ()
    ) -> None:
        """Overwrite the table with one open version per staged row. Unlike an upsert, this deletes absent keys."""
        state = self._manifest.read()
        self._publish(
            {**state, "closed": []},
            self._checked_first_versions(staged_df, load_time),
            notes,
        )

    def scd2_load(self, staged_df: DataFrame, load_time: datetime) -> None:
        """Insert a version for each new or changed key at ``load_time`` and close the superseded versions.

        Unchanged and absent keys stay open, so reloading the same rows is idempotent.
        """
        last_load = max(self.last_loads().values(), default=None)
        if last_load is None:
            self._publish(
                self._manifest.read(),
                self._checked_first_versions(staged_df, load_time),
            )
        elif load_time <= last_load:
            raise StaleLoadError(
                f"a load at {load_time} is not after the last one, at {last_load}"
            )
        else:
            self.scd2_merge(staged_df.withColumn("load_timestamp", moment(load_time)))

    def scd2_merge(
        self, staged_df: DataFrame, notes: Sequence = ()
    ) -> dict[Delivery, int]:
        """Merge a batch of loads using each row's ``load_timestamp`` and return the number of new versions per load.

        When few keys change, their validity periods are broadcast to avoid shuffling full rows.
        """
        last_loads = self.last_loads()
        state = self._manifest.read()
        source_df = staged_df.withColumnRenamed("load_timestamp", "effective_from")
        current_df = self._open_versions(state)
        periods = SizedJoinSide(
            compute_new_periods(source_df, current_df, self.dimension)
        )
        invalid_key_agg = any_value(
            when(col("is_broken"), struct(*self.dimension.keys)), ignoreNulls=True
        )
        load_stats = (
            periods.rows.groupBy(self._platform, "effective_from")
            .agg(F.count("*"), invalid_key_agg)
            .collect()
        )
        insert_counts = {}
        for platform, load_time, count, invalid_key in load_stats:
            if invalid_key is not None:
                raise ConstraintError(
                    f"key {tuple(invalid_key)} of the load at {load_time} holds a null or occurs more than once"
                )
            insert_counts[Delivery(platform, load_time)], last_loads[platform] = (
                count,
                max(load_time, last_loads.get(platform, load_time)),
            )
        skewed_keys = (
            {}
            if periods.is_small
            else find_skewed_keys(current_df, self.dimension.keys)
        )
        periods_df = periods.hinted.drop("is_broken")
        updated_df = close_versions(current_df, periods_df, self.dimension, skewed_keys)
        self._publish(
            state,
            updated_df.unionByName(
                build_new_versions(source_df, periods_df, self.dimension)
            ),
            notes,
            last_loads,
        )
        return insert_counts

    def _checked_first_versions(
        self, staged_df: DataFrame, load_time: datetime
    ) -> DataFrame:
        versions_df = build_initial_versions(staged_df, self.dimension, load_time)
        validate_constraints(
            versions_df, [self.dimension.version_key], not_null=self.dimension.keys
        )
        return versions_df

    def _publish(
        self,
        state: dict,
        versions_df: DataFrame,
        notes: Sequence = (),
        last_loads: dict | None = None,
    ) -> None:
        folder = self._manifest.new_folder()
        PARQUET.write(
            align_to_schema(versions_df, self.columns).withColumn(
                "is_open", expr(IS_OPEN)
            ),
            folder,
            ["is_open"],
        )
        partition_paths = {
            partition_dir: [f"{folder}/{partition_dir}"]
            for partition_dir in Folder(self.spark, folder).glob("is_open=*")
        }
        self._manifest.commit(
            state,
            open=partition_paths.get("is_open=true", []),
            closed=state.get("closed", []) + partition_paths.get("is_open=false", []),
            notes=[*state.get("notes", []), *notes],
            last_loads=last_loads
            and {
                platform: load_time.isoformat()
                for platform, load_time in last_loads.items()
            },
        )

    def _open_versions(self, state: dict) -> DataFrame:
        # A folder registered by adopt() contains both open and closed versions, so reads must filter.
        return PARQUET.read(self.spark, state.get("open", []), self.columns).filter(
            IS_OPEN
        )

    def _versions(self, state: dict) -> DataFrame:
        closed_df = PARQUET.read(
            self.spark, state.get("closed", []), self.columns
        ).filter(f"NOT {IS_OPEN}")
        return self._open_versions(state).union(closed_df)
