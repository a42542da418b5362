"""HyperLogLog sketches for approximate distinct counts. Sketches can be stored, merged and queried later."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_agg, hll_sketch_estimate, hll_union

from quadrel.functions.sql_text import quoted

# 2^14 registers give a standard error of about 0.8% in at most 16 KB.
LOG_REGISTERS = 14


def hash_for_sketch(column: str) -> Column:
    """Hash non-null values of any type as sketch input. Without hashing, the sketch would skip empty strings."""
    value = quoted(column)
    return expr(f"CASE WHEN {value} IS NOT NULL THEN xxhash64({value}) END")


def sketch_from_hashes(hashes: Column) -> Column:
    """Aggregate :func:`hash_for_sketch` values into a sketch."""
    return hll_sketch_agg(hashes, LOG_REGISTERS)


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a sketch."""
    return sketch_from_hashes(hash_for_sketch(column))


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count, independent of row order and duplicates.

    The estimate of an unmerged sketch depends on its insertion history. Merging the sketch with itself
    switches to an estimator that uses only the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
