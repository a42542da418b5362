"""Streaming jobs that incrementally update a stored table and resume from a checkpoint."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quadrel.sources.stored import UpsertTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Without a watermark, state grows with the number of distinct keys, so it is kept on disk rather than on the heap.
# Tracking the state row count for progress metrics would cost a lookup before every write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. The checkpoint and output table are stored under ``root``; reuse it to resume."""

    spark: SparkSession
    root: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, passing ``trigger`` to ``DataStreamWriter.trigger``, e.g. ``processingTime="1 minute"``."""
        with _apply_default_settings(self.spark, STATE_STORE_SETTINGS):
            return (
                self.writer.option("checkpointLocation", f"{self.root}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def build_append_job(stream_df: DataFrame, root: str) -> StreamJob:
    """Build a job that appends a stream to a Parquet table. The file sink's metadata log makes this exactly-once."""
    spark = stream_df.sparkSession
    table_path = f"{root}/table"
    writer = stream_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        spark,
        root,
        writer,
        lambda: spark.read.schema(stream_df.schema).parquet(table_path),
    )


def build_upsert_job(
    aggregates_df: DataFrame, keys: Sequence[str], root: str
) -> StreamJob:
    """Build a job that upserts the groups changed by each micro-batch.

    A batch replayed after a restart is rewritten rather than skipped, because it must run to restore the state store.
    """
    table = UpsertTable(
        aggregates_df.sparkSession, f"{root}/table", dict(aggregates_df.dtypes), keys
    )
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(aggregates_df.sparkSession, root, writer, table.read)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A query copies them when it starts."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
