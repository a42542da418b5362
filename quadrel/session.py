"""Helpers for creating tuned Spark sessions and running Spark actions concurrently."""

import functools
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quadrel.workspace import SHARED_FOLDER_SETTING

Result = TypeVar("Result")

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Batch jobs in a single JVM need a throughput-oriented GC and enough metaspace for generated code.
LOCAL_JAVA_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=512m"


def get_submit_session(app_name: str) -> SparkSession:
    """Get or create a session whose master and resources are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, defaulting to one shuffle partition per core and a temporary shared folder."""
    local_settings = {
        SHARED_FOLDER_SETTING: single_machine_folder().name,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JAVA_OPTIONS,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("quadrel")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


@functools.cache
def single_machine_folder() -> tempfile.TemporaryDirectory:
    """Return a process-scoped temporary directory for sessions whose executors all run on this machine."""
    return tempfile.TemporaryDirectory(prefix="quadrel-", ignore_cleanup_errors=True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group and scheduler pool. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
