"""Helpers for running vectorised NumPy and Arrow code in Spark tasks, on slices of bounded size."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrel.functions.sql_text import quoted

# Intermediate arrays are many times larger than the input text. This size keeps them roughly within the CPU cache.
SLICE_BYTES = 1 << 19
_STRIPE_SIZE = 512


def text_of(column: str) -> Column:
    """Normalise a text column for the operators: convert null to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(quoted(column)), lit("")))


def cast_id(column: str) -> Column:
    """Cast an id column of any integer type to long."""
    return col(quoted(column)).cast("long")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data of any dtype, inverting :func:`flatten_bytes`. Only offsets are copied."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent value, as delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each flattened element's position within its parent value, as delimited by ``offsets``."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield consecutive row slices limited to ``max_bytes`` and ``max_rows``.

    An oversized value gets its own slice. For list arrays, each element counts as one byte.
    """
    offsets = (
        values.offsets.to_numpy().astype(np.int64)
        if pa.types.is_list(values.type)
        else flatten_bytes(values)[1]
    )
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], **limits)
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal integer ``keys``. Callers must bound group sizes."""

    def iter_chunks() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    for _, group in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield pa.concat_batches([batch for _, batch in group])


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    ddl: str,
    **limits: int,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to each slice of ``inputs`` in an Arrow UDF.

    Slices come from :func:`iter_slices` on the first input, which must be a string, binary or array column.
    Only ``inputs`` are sent to Python; all other columns stay in the JVM.
    """
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], **limits):
                results = func(*(column[row_slice] for column in columns))
                yield to_record_batch(results, schema).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    temp_column = f"computed_{uuid.uuid4().hex[:8]}"
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    computed_df = df.withColumn(
        temp_column, compute_columns.asNondeterministic()(input_struct)
    )
    return computed_df.withColumns(
        {name: col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns declared in ``ddl`` as arrays or lists."""
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        ddl,
    )


def aggregate_array(
    df: DataFrame,
    seq_op: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate a DataFrame into an array of ``shape``, with ``seq_op`` adding each batch's contribution in place.

    Each task accumulates its own partial sums. These are split into fixed-size stripes, shuffled and summed
    on the executors, so the driver collects a single array regardless of the number of tasks.
    """
    size = math.prod(shape)
    ddl = "stripe long, sums binary"

    def sum_stripes(
        add: Callable[[pa.RecordBatch, np.ndarray], None],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator:
        stripes = np.zeros((math.ceil(size / _STRIPE_SIZE), _STRIPE_SIZE))
        for batch in filter(len, batches):
            add(batch, stripes)
        nonzero_indices = np.flatnonzero(stripes.any(axis=1))
        yield nonzero_indices, [stripes[index].tobytes() for index in nonzero_indices]

    def add_rows(batch: pa.RecordBatch, stripes: np.ndarray) -> None:
        seq_op(batch, stripes.reshape(-1)[:size].reshape(shape))

    def add_partial_sums(batch: pa.RecordBatch, stripes: np.ndarray) -> None:
        for index, sums in zip(batch["stripe"].to_numpy(), batch["sums"]):
            stripes[index] += np.frombuffer(sums.as_buffer())

    partial_sums_df = map_batches(df, partial(sum_stripes, add_rows), ddl).repartition(
        "stripe"
    )
    totals = np.zeros((math.ceil(size / _STRIPE_SIZE), _STRIPE_SIZE))
    for index, sums in map_batches(
        partial_sums_df, partial(sum_stripes, add_partial_sums), ddl
    ).collect():
        totals[index] = np.frombuffer(sums)
    return totals.reshape(-1)[:size].reshape(shape)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


class WorkerSingleton:
    """An object of bounded size, such as an automaton, built lazily once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        # Workers cache a broadcast value across tasks and release it along with the job.
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]
