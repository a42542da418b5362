"""Linear algebra on tall matrices: tasks process Arrow batches with NumPy, and Spark aggregates the results."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate maximum number of partial sums received by any one task or by the driver.
FAN_IN = 64

_PARTIAL_SUM_SCHEMA = "doubles binary"


def arrow_to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between ``left`` and ``right`` rows with one matrix product."""
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return np.maximum(distances, 0, out=distances)


def iter_row_slices(
    n_rows: int, n_columns: int, max_cells: int = 1 << 20
) -> Iterator[slice]:
    """Split an ``n_rows`` by ``n_columns`` matrix into row slices that fit in ``max_cells`` (minimum one row each)."""
    chunk_size = max(1, max_cells // max(1, n_columns))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum ``statistic``, which returns an array of ``shape``, over all batches of a checkpointed DataFrame.

    Each task sums its own batches. The partial sums are then merged by tree aggregation, so the driver
    collects at most ``fan_in`` arrays regardless of the input size.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(_sum_arrays(map(statistic, batches), shape))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["doubles"]
        )
        yield _to_record_batch(_sum_arrays(partial_sums, shape))

    partial_sums_df, n_partitions = (
        df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA),
        df.rdd.getNumPartitions(),
    )
    while n_partitions > fan_in:
        n_partitions = -(-n_partitions // fan_in)
        partial_sums_df = partial_sums_df.repartition(n_partitions).mapInArrow(
            merge_partial_sums, _PARTIAL_SUM_SCHEMA
        )
    return _sum_arrays(
        (np.frombuffer(row.doubles) for row in partial_sums_df.collect()), shape
    )


def _sum_arrays(arrays: Iterable[np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    return sum((array.reshape(shape) for array in arrays), np.zeros(shape))


def _to_record_batch(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doubles": [array.tobytes()]})
