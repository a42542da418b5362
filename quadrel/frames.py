"""Helpers for creating, inspecting and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, as a local relation that needs no Spark job to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a small result, such as category levels. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and shuffle partition count, to suit both cores and data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that AQE would otherwise coalesce into a single task."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def get_columns_by_type(
    df: DataFrame, types: Iterable[str], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns whose Spark type is in ``types``, in schema order."""
    included_types = set(types)
    excluded_names = set(exclude)
    return [
        name
        for name, data_type in df.dtypes
        if data_type in included_types and name not in excluded_names
    ]
