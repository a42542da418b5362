"""Data quality checks on delivered catalogue rows, run across all deliveries at once."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quadrel.functions.dates import parse_iso_date
from quadrel.functions.keys import fingerprint
from quadrel.functions.sql_text import format_per_column
from quadrel.operators.cleaning import quarantine_null_keys
from quadrel.operators.constraints import (
    COPY_COUNT_COLUMN,
    count_copies,
    find_key_violations,
)
from quadrel.sources.csv_files import cast_to_schema
from quadrel.sources.folders import Folder
from quadrel.sources.formats import CSV
from quadrel.sources.schema_files import MALFORMED_COLUMN
from quadrel.sources.stored import StoredTable, published_folders

DELIVERY_COLUMNS = {"platform": "string", "delivered_at": "timestamp_ntz"}


def compute_delivery_counts(
    distinct_df: DataFrame, keys: Sequence[str], flags: Mapping[str, str]
) -> DataFrame:
    """Aggregate the output of :func:`count_copies` into row, duplicate, key and flag counts per delivery.

    ``flags`` maps each output column name to the SQL condition it counts. ``n_keyed`` exceeds ``n_keys``
    if and only if distinct rows share a key.
    """
    has_key = format_per_column("{column} IS NOT NULL", keys, " AND ")
    key_counts_df = distinct_df.groupBy(*DELIVERY_COLUMNS, *keys).agg(
        expr(f"sum({COPY_COUNT_COLUMN}) AS copies"),
        expr("count(*) AS variants"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in flags.items()
        ],
    )
    return key_counts_df.groupBy(*DELIVERY_COLUMNS).agg(
        expr("sum(copies) AS n_rows"),
        expr("sum(copies - variants) AS n_repeats"),
        expr(f"sum(if({has_key}, 0, variants)) AS n_null_keys"),
        expr(f"sum(if({has_key}, variants, 0)) AS n_keyed"),
        expr(f"count_if({has_key}) AS n_keys"),
        *[expr(f"sum({name}) AS {name}") for name in flags],
    )


def delivery_key_violations(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find null keys and keys shared by distinct rows in each delivery of untyped rows."""
    # Rows are only compared for equality, so shuffle their hashes instead of the full rows.
    hashed_df = raw_df.select(
        *DELIVERY_COLUMNS, *keys, fingerprint(raw_df.columns).alias("content")
    )
    return find_key_violations(count_copies(hashed_df), list(DELIVERY_COLUMNS), keys)


def compute_delivery_quality(
    raw_df: DataFrame, schema: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Count duplicates, null keys and rows with malformed dates or numbers in each delivery of untyped rows."""
    has_bad_date = lit(False)
    for name in (
        name for name, data_type in schema.items() if data_type == "timestamp_ntz"
    ):
        has_bad_date |= col(name).isNotNull() & parse_iso_date(name).isNull()
    flagged_df = raw_df.withColumns(
        {"content": fingerprint(list(schema)), "has_bad_date": has_bad_date}
    )
    typed_df = cast_to_schema(flagged_df, schema).select(
        *DELIVERY_COLUMNS, *keys, "content", "has_bad_date", MALFORMED_COLUMN
    )
    flags = {"n_bad_dates": "has_bad_date", "n_bad_integers": MALFORMED_COLUMN}
    return compute_delivery_counts(count_copies(typed_df), keys, flags).drop("n_keyed")


def export_rejects(raw_df: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Export distinct rows with a null key as CSV, partitioned by platform, and read them back.

    Replaces any previous export at ``root``, so :func:`get_reject_folders` returns only the new folders.
    """
    _, rejected_df = quarantine_null_keys(raw_df, keys)
    export_df = rejected_df.distinct().withColumn("recipient", col("platform"))
    export_table = StoredTable(
        raw_df.sparkSession,
        root,
        dict(export_df.dtypes),
        CSV,
        partition_by=["recipient"],
    )
    export_table.replace(export_df)
    return export_table.read().drop("recipient")


def get_reject_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each platform to its partition folder from the latest :func:`export_rejects` run at ``root``."""
    return {
        unquote(partition_dir.partition("=")[2]): f"{folder}/{partition_dir}"
        for folder in published_folders(spark, root)
        for partition_dir in Folder(spark, folder).glob("recipient=*")
    }
