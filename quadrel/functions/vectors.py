"""Expressions for float-array embeddings and MLlib sparse vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from quadrel.functions.sql_text import quoted


def is_valid_vector(column: str, dimension: int) -> Column:
    """Return whether the array has exactly ``dimension`` elements, all finite and non-null. Never returns null.

    Avoids higher-order functions to remain eligible for codegen. It relies on NaN sorting above infinity,
    and on ``array_contains`` returning null instead of false when the array contains a null.
    """
    vector = quoted(column)
    return expr(f"""(size({vector}) = {dimension:d}
        AND array_min({vector}) > float('-inf') AND array_max({vector}) < float('inf')
        AND array_contains({vector}, float('inf')) IS NOT NULL) IS TRUE""")


def sparse_vector(entries: Column, dimension: int) -> Column:
    """Build an MLlib sparse vector from an array of ``(axis, value)`` structs sorted by ascending ``axis``."""
    fields = {
        "type": lit(0),
        "size": lit(dimension),
        "indices": entries["axis"],
        "values": entries["value"],
    }
    struct = F.struct(*(column.alias(name) for name, column in fields.items()))
    # Spark cannot cast a struct to a vector, so round-trip through JSON to avoid a Python UDF.
    return from_json(
        to_json(F.struct(struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def vector_entries(column: str) -> Column:
    """Unpack a vector into entries, the inverse of :func:`sparse_vector`. A dense vector returns every element."""
    struct = unwrap_udt(col(quoted(column)))
    indices = coalesce(
        struct["indices"], transform(struct["values"], lambda _, index: index)
    )
    return arrays_zip(indices, struct["values"]).cast(
        "array<struct<axis: int, value: double>>"
    )
