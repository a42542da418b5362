"""Cross-document line deduplication using a sharded minimal perfect hash.

The first pass computes the document frequency of every distinct line by its 128-bit hash. The hashes are
partitioned into shards, and each shard is stored as a perfect hash plus three arrays: each line's fingerprint,
document count and first document, about 20 bytes per line in total. The second pass rehashes each document's
lines and looks them up in these arrays. Lines are never joined, and their text is never shuffled.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z lower-cased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from quadrel.frames import spread, get_parallelism
from quadrel.functions.sql_text import quoted
from quadrel.llm.batches import (
    WorkerSingleton,
    to_bytes_list,
    iter_groups,
    cast_id,
    map_batches,
    slice_batches,
    text_of,
    with_computed_columns,
)
from quadrel.llm.perfect_hash import NO_SLOT, PerfectHash
from quadrel.sources.keyed_files import resolve_arrow_filesystem
from quadrel.workspace import new_scratch_path, materialize

_SHARD_ARRAY_DTYPES = {
    "words": "<u8",
    "level_bits": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "first_docs": "<i8",
}
_BYTES_PER_LINE = 21
_NULL_ID_SENTINEL = (1 << 63) - 1
# Each slice probes every shard, so use large slices to amortise the cost.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class LineIndex:
    """A stored, sharded index of ``n_lines`` keys of at least ``min_length`` code points, each in at least ``min_docs`` documents."""

    folder: str
    n_shards: int
    n_lines: int
    min_length: int
    min_docs: int


def build_line_index(
    docs: DataFrame,
    folder: str,
    doc_id: str = "doc_id",
    text: str = "text",
    min_length: int = 10,
    min_docs: int = 2,
    shard_lines: int = 1 << 18,
) -> LineIndex:
    """Write an index of the keys that have at least ``min_length`` code points and occur in at least ``min_docs`` documents.

    Fingerprints reject lines that are not in the index, so rarer lines need not be stored. Rows that share
    an id count as one document, and all rows with a null id count as one document that sorts last.
    ``folder`` must be accessible to executors through Arrow's file systems.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text", max_bytes=_SLICE_BYTES):
            row_indices, _, hashes = _hash_lines(batch["text"], min_length)
            yield *hashes.view(np.int64).T, batch["doc"].take(row_indices)

    rows = docs.select(
        _doc_id_or_sentinel(doc_id).alias("doc"), text_of(text).alias("text")
    )
    lines_by_hash = map_batches(
        rows, hash_lines, "high long, low long, doc long"
    ).groupBy("high", "low")
    line_stats = lines_by_hash.agg(
        count_distinct("doc").alias("n_docs"), F.min("doc").alias("first_doc")
    )
    duplicate_lines = materialize(line_stats.filter(col("n_docs") >= min_docs))
    n_lines = duplicate_lines.count()
    n_shards = max(get_parallelism(docs.sparkSession), math.ceil(n_lines / shard_lines))
    sharded = spread(
        duplicate_lines.withColumn("shard", pmod("high", lit(n_shards))), "shard"
    )
    shard_schema = "shard long, " + ", ".join(
        f"{name} binary" for name in _SHARD_ARRAY_DTYPES
    )
    map_batches(
        sharded.sortWithinPartitions("shard"), _build_shards, shard_schema
    ).write.partitionBy("shard").parquet(folder)
    return LineIndex(folder, n_shards, n_lines, min_length, min_docs)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    min_docs: int = 2,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_docs`` documents, except in the first such document.

    Adds ``n_lines`` (the count before removal) and ``n_dropped``. Texts are split on line feeds, and a null
    or empty text counts as one empty line. A document whose lines are all removed is kept with an empty text.
    If ``index`` is not given, it is built from ``docs``.

    If the index fits in ``memory_bytes``, each worker caches it and no shuffle is needed. Otherwise, line hashes
    are shuffled by shard, and the line numbers to drop are joined back. Both strategies give the same result.
    """
    spark = docs.sparkSession
    index = index or build_line_index(
        docs, new_scratch_path(spark, "line-index"), doc_id, text, min_docs=min_docs
    )
    if min_docs < index.min_docs:
        raise ValueError(
            f"the index holds only lines of at least {index.min_docs} documents"
        )
    shards = WorkerSingleton(spark, partial(_ShardCache, index, min_docs, memory_bytes))
    output_schema = f"{quoted(text)} string, n_lines long, n_dropped long"
    if index.n_lines * _BYTES_PER_LINE <= memory_bytes:
        inputs = [text_of(text), _doc_id_or_sentinel(doc_id)]
        return with_computed_columns(
            docs,
            partial(_probe_and_drop, shards),
            inputs,
            output_schema,
            max_bytes=_SLICE_BYTES,
        )
    duplicates = _find_duplicates_by_shard(docs, index, shards, doc_id, text)
    keyed_docs = docs.select(
        _row_key(doc_id, text).alias("row"), struct("*").alias("document")
    )
    joined = keyed_docs.join(duplicates, "row", "left").select("document.*", "dropped")
    cleaned = with_computed_columns(
        joined, _drop_lines_batch, [text_of(text), duplicates["dropped"]], output_schema
    )
    return cleaned.drop(duplicates["dropped"])


class _ShardCache:
    """A per-worker cache of index shards, with lazy loading and FIFO eviction."""

    def __init__(self, index: LineIndex, min_docs: int, memory_bytes: int):
        self.index, self._min_docs = index, min_docs
        self._capacity = max(
            1, index.n_shards * memory_bytes // max(1, index.n_lines * _BYTES_PER_LINE)
        )
        self._held: dict[int, tuple[PerfectHash, dict[str, np.ndarray]]] = {}

    def are_repeats(self, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return a mask of the lines that occur in at least ``min_docs`` documents and first occur in another document."""
        line_shard_ids = hashes[:, 0].view(np.int64) % self.index.n_shards
        order = np.argsort(line_shard_ids)
        shard_ids, starts = np.unique(line_shard_ids[order], return_index=True)
        is_duplicate = np.zeros(len(hashes), bool)
        for shard_id, line_indices in zip(
            shard_ids.tolist(), np.split(order, starts[1:])
        ):
            perfect_hash, arrays = self._shard(shard_id)
            slots = perfect_hash.slots(hashes[line_indices])
            line_indices = line_indices[slots != NO_SLOT]
            slots = slots[slots != NO_SLOT]
            is_indexed = arrays["fingerprints"][slots] == hashes[line_indices, 1]
            is_frequent = arrays["counts"][slots] >= self._min_docs
            is_duplicate[line_indices] = (
                is_indexed
                & is_frequent
                & (arrays["first_docs"][slots] != docs[line_indices])
            )
        return is_duplicate

    def _shard(self, shard_id: int) -> tuple[PerfectHash, dict[str, np.ndarray]]:
        if shard_id not in self._held:
            if len(self._held) >= self._capacity:
                del self._held[next(iter(self._held))]
            buffers = self._read(shard_id)
            arrays = {
                name: np.frombuffer(buffers.get(name, b""), dtype)
                for name, dtype in _SHARD_ARRAY_DTYPES.items()
            }
            self._held[shard_id] = (
                PerfectHash(arrays["words"], arrays["level_bits"]),
                arrays,
            )
        return self._held[shard_id]

    def _read(self, shard_id: int) -> dict[str, bytes]:
        """Read a shard. A missing shard directory means the shard is empty, but a missing index root is an error."""
        filesystem, root = resolve_arrow_filesystem(self.index.folder)
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{root}/shard={shard_id}", allow_not_found=True)
        ):
            if entry.extension == "parquet":
                with filesystem.open_input_file(entry.path) as stream:
                    return pq.ParquetFile(stream).read(use_threads=False).to_pylist()[0]
        if filesystem.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(self.index.folder)
        return {}


def _doc_id_or_sentinel(doc_id: str) -> Column:
    return coalesce(cast_id(doc_id), lit(_NULL_ID_SENTINEL))


def _row_key(doc_id: str, text: str) -> Column:
    return struct(
        _doc_id_or_sentinel(doc_id).alias("doc"), xxhash64(text_of(text)).alias("tag")
    )


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and two 64-bit hash halves of each line whose key meets ``min_length``."""
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(to_bytes_list(texts)):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                row_indices.append(row_index)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return np.array(row_indices, np.int64), np.array(line_numbers, np.int64), hashes


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for lines in iter_groups(batches, ["shard"]):
        keys = np.column_stack(
            [lines["high"].to_numpy(), lines["low"].to_numpy()]
        ).view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        arrays = {
            "words": perfect_hash.words,
            "level_bits": perfect_hash.level_bits,
            "fingerprints": keys[slot_order, 1],
            "counts": lines["n_docs"]
            .to_numpy()[slot_order]
            .clip(max=np.iinfo(np.uint32).max),
            "first_docs": lines["first_doc"].to_numpy()[slot_order],
        }
        yield [
            lines["shard"][:1],
            *(
                [arrays[name].astype(dtype).tobytes()]
                for name, dtype in _SHARD_ARRAY_DTYPES.items()
            ),
        ]


def _probe_and_drop(shards: WorkerSingleton, texts: pa.Array, docs: pa.Array) -> list:
    row_indices, line_numbers, hashes = _hash_lines(
        texts, shards.get().index.min_length
    )
    is_duplicate = shards.get().are_repeats(hashes, docs.to_numpy()[row_indices])
    dropped = np.split(
        line_numbers[is_duplicate],
        np.searchsorted(row_indices[is_duplicate], np.arange(1, len(texts))),
    )
    return list(
        zip(
            *map(
                _drop_lines,
                to_bytes_list(texts),
                (doc_line_numbers.tolist() for doc_line_numbers in dropped),
            )
        )
    )


def _find_duplicates_by_shard(
    docs: DataFrame, index: LineIndex, shards: WorkerSingleton, doc_id: str, text: str
) -> DataFrame:
    """Return each ``row`` that has lines to remove, with their line numbers in ``dropped``."""
    line_schema = "row struct<doc: long, tag: long>, number long"

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text", max_bytes=_SLICE_BYTES):
            row_indices, line_numbers, hashes = _hash_lines(
                batch["text"], index.min_length
            )
            yield batch["row"].take(row_indices), line_numbers, *hashes.view(np.int64).T

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            hashes = np.column_stack(
                [batch["high"].to_numpy(), batch["low"].to_numpy()]
            ).view(np.uint64)
            is_duplicate = shards.get().are_repeats(
                hashes, batch["row"].flatten()[0].to_numpy()
            )
            yield batch["row"].filter(is_duplicate), batch["number"].filter(
                is_duplicate
            )

    rows = docs.select(_row_key(doc_id, text).alias("row"), text_of(text).alias("text"))
    probes = materialize(
        map_batches(rows, build_probes, f"{line_schema}, high long, low long")
    )
    # Range partitioning limits each task to a few shards while spreading the probes for a hot line across tasks.
    shard = pmod("high", lit(index.n_shards))
    duplicates = map_batches(
        probes.repartitionByRange(shard, "row").sortWithinPartitions(shard),
        probe_shards,
        line_schema,
    )
    return duplicates.groupBy("row").agg(collect_set("number").alias("dropped"))


def _drop_lines_batch(texts: pa.Array, dropped: pa.Array) -> list:
    return list(zip(*map(_drop_lines, to_bytes_list(texts), dropped.to_pylist())))


def _drop_lines(text: bytes, dropped: list[int] | None) -> tuple[bytes, int, int]:
    if not dropped:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    dropped_set = set(dropped)
    return (
        b"\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in dropped_set
        ),
        len(lines),
        len(dropped_set),
    )
