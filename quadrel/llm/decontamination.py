"""Benchmark contamination detection using an Aho-Corasick automaton.

Questions, answers and documents share the same normalisation: A-Z are lower-cased, and words (runs of ASCII
letters, digits and non-ASCII characters) are joined by single spaces. The automaton indexes every sliding
window of words (n-gram) in every benchmark item. It scans each document once regardless of the number of
windows, and matches are mapped back to offsets in the original text. The corpus is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from quadrel.functions.sql_text import quoted
from quadrel.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    to_bytes_list,
    text_of,
    with_computed_columns,
)
from quadrel.llm.hashing import WORD_BYTES
from quadrel.workspace import materialize

_RESULT_COLUMNS = {
    "n_words": "long",
    "n_hit": "long",
    "items": "array<string>",
    "spans": "array<struct<start: long, end: long, first_word: long, n_words: long>>",
}
_NORMALISATION_TABLE = bytes(
    byte if WORD_BYTES[byte] else 0x20 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words in any matched window), the sorted matching ``items``, and match ``spans``.

    Each span has ``start`` and exclusive ``end`` code point offsets into the original text, plus ``first_word``
    and ``n_words``. Windows are built separately for each ``item_texts`` column, such as question and answer.
    A text shorter than ``window`` words forms a single window, and a null or wordless text yields none. Rows
    with the same item id count as one item. Items with a null id still match but are omitted from ``items``.

    The automaton uses up to 50 bytes of memory on each worker per byte of window text. If the windows exceed
    ``automaton_bytes`` in total, they are split across multiple passes, which does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    windows = _build_benchmark_windows(benchmark, window, item_id, item_texts)
    n_bytes = windows.agg(F.sum(octet_length("window"))).first()[0] or 0
    n_passes = max(1, math.ceil(n_bytes / automaton_bytes))
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()
    )
    previous_matches = [
        array().cast(_RESULT_COLUMNS["items"]),
        array().cast(_RESULT_COLUMNS["spans"]),
    ]
    for pass_index in range(n_passes):
        shard = windows.filter(
            pmod(xxhash64("window", "item"), lit(n_passes)) == pass_index
        )
        patterns = [(bytes(row.window), row.item) for row in shard.collect()]
        scanner = WorkerSingleton(
            docs.sparkSession, partial(_ContaminationScanner, patterns)
        )
        source = materialize(docs) if pass_index else docs
        docs = with_computed_columns(
            source,
            partial(_scan, scanner),
            [text_of(text), *previous_matches],
            output_schema,
        )
        previous_matches = [col("items"), col("spans")]
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. ``options`` are passed to :func:`find_contamination`."""
    nested_docs = docs.select(
        struct("*").alias("document"), col(quoted(text)).alias("text")
    )
    return (
        find_contamination(nested_docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("document.*")
    )


class _ContaminationScanner:
    """Aho-Corasick matcher built from (normalised window, item id) pairs."""

    def __init__(self, patterns: list[tuple[bytes, str | None]]):
        items_by_window = defaultdict(set)
        for window, item in patterns:
            items_by_window[window].add(item)
        self._items = list(items_by_window.values())
        self._n_words = np.array(
            [window.count(b" ") + 1 for window in items_by_window], np.int64
        )
        self._automaton = Automaton()
        for window_id, window in enumerate(items_by_window):
            self._automaton.add_word(_join_and_pad_words(window), window_id)
        self._automaton.make_automaton()

    def scan(self, text: bytes, items: list[str], spans: list[dict]) -> tuple:
        """Scan one text and merge its matches with the ``items`` and ``spans`` from previous passes."""
        words = text.translate(_NORMALISATION_TABLE).split()
        matches = (
            list(self._automaton.iter(_join_and_pad_words(b" ".join(words))))
            if self._items
            else []
        )
        if not matches and not spans:
            return len(words), 0, [], []
        end_offsets, window_ids = np.array(matches, np.int64).reshape(-1, 2).T
        stop_indices = np.searchsorted(
            lengths_to_offsets([len(word) + 1 for word in words]), end_offsets
        )
        coverage_deltas = np.bincount(
            stop_indices - self._n_words[window_ids], minlength=len(words) + 1
        )
        coverage_deltas -= np.bincount(stop_indices, minlength=len(words) + 1)
        for span in spans:
            coverage_deltas[
                [span["first_word"], span["first_word"] + span["n_words"]]
            ] += (1, -1)
        is_hit = np.cumsum(coverage_deltas) > 0
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        hit_ranges = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).tolist()
        )
        matched_items = set(items).union(
            *(self._items[window_id] for window_id in np.unique(window_ids))
        ) - {None}
        hit_spans = [
            (word_spans[start][0], word_spans[stop - 1][1], start, stop - start)
            for start, stop in hit_ranges
        ]
        return len(words), int(is_hit.sum()), sorted(matched_items), hit_spans


def _scan(
    scanner: WorkerSingleton, texts: pa.Array, items: pa.Array, spans: pa.Array
) -> list:
    return list(
        zip(
            *map(
                scanner.get().scan,
                to_bytes_list(texts),
                items.to_pylist(),
                spans.to_pylist(),
            )
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, size: int, item_id: str, item_texts: Sequence[str]
) -> DataFrame:
    """Return the benchmark's distinct (normalised ``window``, ``item``) pairs."""

    def extract_windows(text: bytes) -> list[bytes]:
        words = text.translate(_NORMALISATION_TABLE).split()
        return [
            b" ".join(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]

    def extract_batch_windows(texts: pa.Array) -> tuple:
        return (list(map(extract_windows, to_bytes_list(texts))),)

    item = col(quoted(item_id)).cast("string").alias("item")
    exploded = benchmark.select(
        item, explode(array(*map(text_of, item_texts))).alias("text")
    )
    windows = with_computed_columns(
        exploded, extract_batch_windows, [col("text")], "windows array<binary>"
    )
    return materialize(
        windows.select(explode("windows").alias("window"), "item").distinct()
    )


def _join_and_pad_words(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "
