"""Streaming deduplication that limits skew from heavily duplicated keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key over the lifetime of the stream. ``keys`` defaults to all columns.

    On a stream, Spark's ``dropDuplicates`` does no partial aggregation before the shuffle, so a burst of
    retries would all go to one task. To limit that skew, each task first deduplicates every Arrow batch it reads.
    """
    keys = list(keys or stream_df.columns)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_occurrences = indexed_keys.group_by(
                keys, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_occurrences["_row_min"].combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates(keys)
