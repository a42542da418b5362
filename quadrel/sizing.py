"""Scale parallelism with input size to keep the data volume per task bounded.

Caller-supplied SQL cannot be repartitioned externally, and repartitioning before an aggregation would send all rows
of a hot key to one task. The session config is temporarily overridden instead, which does not affect results.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# AQE coalesces partitions by compressed size, but a hash table built from them is about 15 times larger.
_MAX_COALESCED_SIZE = "8m"


class _ParallelismRequests:
    """Tracks the task counts requested by a session's running jobs and the original config to restore."""

    def __init__(self, spark: SparkSession):
        self.counts: list[int] = []
        self._conf = spark.conf
        self._before = {
            key: spark.conf.get(key, None)
            for key in (
                _MIN_SCAN_PARTITIONS_KEY,
                _SHUFFLE_PARTITIONS_KEY,
                _ADVISORY_PARTITION_SIZE_KEY,
            )
        }
        self._least = {
            _MIN_SCAN_PARTITIONS_KEY: int(
                self._before[_MIN_SCAN_PARTITIONS_KEY]
                or spark.sparkContext.defaultParallelism
            ),
            _SHUFFLE_PARTITIONS_KEY: int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        }

    def apply(self) -> None:
        overrides = {
            key: max([min_partitions, *self.counts])
            for key, min_partitions in self._least.items()
        }
        settings = (
            {**overrides, _ADVISORY_PARTITION_SIZE_KEY: _MAX_COALESCED_SIZE}
            if self.counts
            else self._before
        )
        for key, value in settings.items():
            if value is None:
                self._conf.unset(key)
            else:
                self._conf.set(key, value)


_lock = threading.Lock()
_parallelism_requests: dict[SparkSession, _ParallelismRequests] = {}


@contextmanager
def enough_tasks(spark: SparkSession, total: int, per_task: int) -> Iterator[None]:
    """Temporarily increase scan and shuffle parallelism so each task processes about ``per_task`` of ``total``.

    Concurrent jobs share the highest requested task count, and the last to finish restores the original config.
    """
    if total <= per_task:
        yield
        return
    n_tasks = -(-total // per_task)
    with _lock:
        active_requests = _parallelism_requests[spark] = _parallelism_requests.get(
            spark
        ) or _ParallelismRequests(spark)
        active_requests.counts.append(n_tasks)
        active_requests.apply()
    try:
        yield
    finally:
        with _lock:
            active_requests.counts.remove(n_tasks)
            if not active_requests.counts:
                del _parallelism_requests[spark]
            active_requests.apply()
