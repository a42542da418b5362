"""Compact feature storage for model fits that make multiple passes over the data."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quadrel.operators.encoding import (
    MAX_MATRIX_FEATURES,
    Feature,
    feature_vector,
    level_codes,
    validate_feature_count,
)
from quadrel.operators.matrix import arrow_to_matrix, iter_row_slices, sum_over_batches
from quadrel.workspace import materialize


class _FeatureLocation(NamedTuple):
    """A feature's index in the ``numbers`` array, or in the ``codes`` array if it has a ``level_code``."""

    place: int
    level_code: int | None = None


class FeatureMatrix:
    """A design matrix with one row per input row and one column per feature, materialised in the shared directory.

    Each categorical column takes one small integer code per row, regardless of cardinality. Rows are stored as
    serialised Arrow batches, which Spark passes to Python without converting them again, and only the columns
    that a pass requests are expanded to doubles. Model fits aggregate feature-by-feature matrices, so the
    feature count is limited to ``max_features``.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[Feature],
        max_features: int = MAX_MATRIX_FEATURES,
    ):
        validate_feature_count(features, max_features)
        stored_columns, self._sources = _build_compact_layout(features)
        self._blocks = materialize(
            df.select(*stored_columns).mapInArrow(_serialise_batches, "block binary")
        )

    def total(
        self,
        statistic: Callable[[np.ndarray], np.ndarray],
        shape: tuple[int, ...],
        columns: Sequence[int] | None = None,
    ) -> np.ndarray:
        """Sum ``statistic`` over row blocks of ``columns`` (all by default). Each result must have shape ``shape``."""
        locations = (
            self._sources
            if columns is None
            else [self._sources[column] for column in columns]
        )

        def aggregate_batch(blocks: pa.RecordBatch) -> np.ndarray:
            return sum(
                map(statistic, _iter_dense_matrices(blocks, locations)), np.zeros(shape)
            )

        return sum_over_batches(self._blocks, aggregate_batch, shape)


def _build_compact_layout(
    features: Sequence[Feature],
) -> tuple[list[Column], list[_FeatureLocation]]:
    """Return the ``numbers`` and ``codes`` array columns, and each feature's location in them."""
    numeric_features = []
    levels = defaultdict(list)
    locations = []
    for feature in features:
        if feature.is_indicator:
            levels[feature.category].append(feature.level)
            locations.append(
                _FeatureLocation(
                    list(levels).index(feature.category), len(levels[feature.category])
                )
            )
        else:
            locations.append(_FeatureLocation(len(numeric_features)))
            numeric_features.append(feature)
    return [
        feature_vector(numeric_features).alias("numbers"),
        level_codes(levels).alias("codes"),
    ], locations


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _iter_dense_matrices(
    blocks: pa.RecordBatch, locations: Sequence[_FeatureLocation]
) -> Iterator[np.ndarray]:
    """Deserialise the blocks and yield their rows as dense matrices of bounded size."""
    for block in blocks["block"]:
        batch = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
        numbers, codes = (
            arrow_to_matrix(batch["numbers"]).T.copy(),
            arrow_to_matrix(batch["codes"], np.int16).T.copy(),
        )
        for row_slice in iter_row_slices(batch.num_rows, len(locations)):
            columns = [
                (
                    numbers[index, row_slice]
                    if code is None
                    else codes[index, row_slice] == code
                )
                for index, code in locations
            ]
            yield np.array(columns, dtype=np.float64).T
