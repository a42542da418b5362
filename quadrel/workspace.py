"""Shared storage for checkpoints and intermediate tables."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Fallback environment variable for local-mode sessions started without the setting above.
LOCAL_FOLDER_VARIABLE = "QUADREL_LOCAL_FOLDER"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, which must be accessible to all executors."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, **options) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that reads of a wide table benefit from column pruning.

    ``options`` are passed to Spark's Parquet writer.
    """
    path = new_scratch_path(df.sparkSession, "working")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
