"""Batch inference with user-supplied models, using Arrow UDFs.

A model is any picklable callable. Python workers are reused, so models with large weights should load
them lazily and cache them, for example with ``functools.cache`` in an importable module.
"""

from collections.abc import Callable, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quadrel.operators.matrix import matrix_to_arrow

Encoder = Callable[[Sequence[str]], ArrayLike]

TEXTS_PER_CALL = 256


def embed_text(column: str, encoder: Encoder) -> Column:
    """One ``array<float>`` per text. ``encoder`` turns a list of texts into a matrix with a row for each."""

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        batches = [
            texts.slice(start, TEXTS_PER_CALL).to_pylist()
            for start in range(0, len(texts), TEXTS_PER_CALL)
        ]
        return matrix_to_arrow(
            np.concatenate(
                [np.asarray(encoder(batch), dtype=np.float32) for batch in batches]
            )
        )

    return embed(column)


def try_embed_text(column: str, encoder: Encoder) -> Column:
    """Like :func:`embed_text`, but return a struct with either a finite ``vector`` or an ``error``.

    A failed batch is retried one text at a time, so a bad input does not fail the rest of the batch.
    """

    def try_encode(texts: list[str]) -> list[dict]:
        try:
            vectors = np.asarray(encoder(texts), dtype=np.float32).reshape(
                len(texts), -1
            )
        except Exception as error:
            return (
                [try_encode([text])[0] for text in texts]
                if len(texts) > 1
                else [{"error": str(error)}]
            )
        return [
            (
                {"vector": vec}
                if np.isfinite(vec).all()
                else {"error": "the vector is not finite"}
            )
            for vec in vectors
        ]

    @arrow_udf("vector array<float>, error string")
    def embed(texts: pa.Array) -> pa.Array:
        results = [
            result
            for batch in batched(texts.to_pylist(), TEXTS_PER_CALL)
            for result in try_encode(list(batch))
        ]
        return pa.array(
            results, pa.struct({"vector": pa.list_(pa.float32()), "error": pa.string()})
        )

    return embed.asNondeterministic()(column)


def try_predict(column: str, model: Callable[[Any], str]) -> Column:
    """Apply ``model`` to each value and return a struct with its text ``output`` or the ``error`` it raised.

    The UDF is marked nondeterministic so the optimiser does not duplicate calls or move them ahead of a filter.
    """

    def try_predict_value(value: Any) -> dict[str, str]:
        try:
            return {"output": model(value)}
        except Exception as error:
            return {"error": str(error)}

    @arrow_udf("output string, error string")
    def predict(values: pa.Array) -> pa.Array:
        result_type = pa.struct({"output": pa.string(), "error": pa.string()})
        return pa.array(
            [try_predict_value(value.as_py()) for value in values], result_type
        )

    return predict.asNondeterministic()(column)
