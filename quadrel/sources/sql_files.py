"""Extend the warehouse with queries and materialized views defined in SQL files."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quadrel.sources.stored import publish


def scan_sql(
    spark: SparkSession, sql_file: str | Path, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the query in ``sql_file``, binding each ``{name}`` placeholder to the matching entry in ``tables``."""
    return spark.sql(Path(sql_file).read_text(encoding="utf-8"), **tables)


def materialize_view(
    spark: SparkSession,
    sql_file: str | Path,
    tables: Mapping[str, DataFrame],
    root: str,
) -> DataFrame:
    """Store the result of :func:`scan_sql` at ``root`` and return it. Calling again refreshes it atomically."""
    return publish(scan_sql(spark, sql_file, tables), root)
