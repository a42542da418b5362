"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

Folder layout::

    records/  the record files, whose names sort in document id order
    index/    Parquet, one row per record: file, offset, size, doc_id, first_token, n_tokens
    files/    Parquet, one row per record file: file, n_records, n_bytes, tokens_before

Records use TFRecord framing, with all numbers little-endian::

    frame     length u64, masked CRC-32C of the length u32, payload, masked CRC-32C of the payload u32
    payload   doc_id i64, has_id flag u8, bytes per token id u8, the token ids

Each task attempt writes to unique file names, and Spark commits the index rows of only one attempt.
Readers open only the files listed in the index, so executor loss and task retries are safe.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import batched, groupby, pairwise
from struct import calcsize, pack, unpack_from

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from quadrel.frames import spread
from quadrel.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_list,
    cast_id,
    map_batches,
    slice_batches,
    text_of,
)
from quadrel.llm.checksums import Crc32c
from quadrel.llm.pieces import (
    ENCODING_SLICE_BYTES,
    PACKED_ID_DTYPE,
    PieceEncoder,
    ids_column,
    ids_type,
    word_start_mask,
)
from quadrel.sources.keyed_files import resolve_arrow_filesystem

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_LENGTH_BYTES, _CHECKSUM_BYTES, _HEADER_BYTES = map(
    calcsize, (_LENGTH, _CHECKSUM, _HEADER)
)
_LEAD_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_INDEX_SCHEMA = (
    "file string, offset long, size long, doc_id long, first_token long, n_tokens long"
)
_FILES_SCHEMA = "file string, n_records long, n_bytes long, tokens_before long"
_READ_BUFFER_BYTES = 2 << 20


class DamagedRecords(Exception):
    """Raised when a record file is truncated or fails checksum validation."""


class TokenRecords:
    """Reader and writer for a record folder, which must be accessible to executors through an Arrow filesystem."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_json: str,
        end_id: int,
        doc_id: str = "doc_id",
        text: str = "text",
        file_bytes: int = 256 << 20,
    ) -> None:
        """Write one record per row in ascending id order: the text's token ids, followed by ``end_id``.

        Null or empty texts produce only ``end_id``. Null ids sort last, and rows with duplicate ids
        are ordered by a hash of their text. Each task rolls over to a new file after about ``file_bytes``.
        The write fails if the folder already contains an index.
        """
        encoder = WorkerSingleton(self.spark, lambda: library_encoder(tokenizer_json))
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        folder = self.folder

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            with closing(_RecordWriter(folder, file_bytes)) as writer:
                for batch in slice_batches(
                    batches, "text", max_bytes=min(file_bytes, ENCODING_SLICE_BYTES)
                ):
                    ids, offsets = encoder.get().encode(batch["text"])
                    terminated_ids = np.insert(
                        ids.astype(id_dtype), offsets[1:], end_id
                    )
                    yield writer.append(
                        batch["doc_id"].to_pylist(),
                        terminated_ids,
                        offsets + np.arange(len(offsets)),
                    )

        input_df = docs.select(
            cast_id(doc_id).alias("doc_id"), text_of(text).alias("text")
        )
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        map_batches(sorted_df, write_files, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
        self._summarise_files().write.parquet(f"{folder}/files")

    def index(self) -> DataFrame:
        """Return the index: each record's byte ``offset`` and ``size``, and ``first_token``, within its ``file``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def files(self) -> DataFrame:
        """Return the manifest of committed record files. It is written last, so it also marks the folder complete."""
        return self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/files")

    def read(self, packed: bool = False) -> DataFrame:
        """Scan each file sequentially, returning ``doc_id``, ``n_tokens``, ``ids`` and global token offset ``start``.

        ``ids`` is an array or, if ``packed``, a binary column of little-endian unsigned 32-bit integers.
        """
        folder = self.folder

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            (fs, root), crc = resolve_arrow_filesystem(folder), Crc32c()
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                start = entry["tokens_before"]
                with fs.open_input_stream(
                    f"{root}/records/{entry['file']}", compression=None
                ) as stream:
                    for frames in _iter_frames(stream, entry["n_bytes"], crc):
                        doc_ids, ids, offsets = _decode_frames(frames, crc)
                        yield doc_ids, np.diff(offsets), ids_column(
                            ids, offsets, packed
                        ), start + offsets[:-1]
                        start += offsets[-1]

        schema = f"doc_id long, n_tokens long, ids {ids_type(packed)}, start long"
        return map_batches(spread(self.files()), read_files, schema)

    def read_shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``n_tokens`` and ``ids`` in an order determined by ``seed``. Only the index is shuffled."""
        folder = self.folder

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            crc = Crc32c()
            for batch in batches:
                buffer_ids = (
                    np.cumsum(batch["size"].to_numpy()) // _READ_BUFFER_BYTES
                ).tolist()
                for _, entries in groupby(
                    zip(buffer_ids, batch.to_pylist()), key=lambda entry: entry[0]
                ):
                    doc_ids, ids, offsets = _decode_frames(
                        _read_indexed_frames(folder, [entry for _, entry in entries]),
                        crc,
                    )
                    yield doc_ids, np.diff(offsets), ids_column(ids, offsets, packed)

        shuffle_key = xxhash64(
            lit(seed), coalesce("doc_id", xxhash64("file", "offset"))
        )
        entries = (
            self.index()
            .orderBy(shuffle_key, "file", "offset")
            .select("file", "offset", "size")
        )
        return map_batches(
            entries, read_records, f"doc_id long, n_tokens long, ids {ids_type(packed)}"
        )

    def _summarise_files(self) -> DataFrame:
        agg_exprs = (
            count("*").alias("n_records"),
            F.sum("size").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        # This unpartitioned window processes only one row per file.
        tokens_before = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        return (
            self.index()
            .groupBy("file")
            .agg(*agg_exprs)
            .withColumn("tokens_before", tokens_before)
            .drop("n_tokens")
        )


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build an encoder backed by the ``tokenizers`` library, with no truncation, padding or added special tokens."""
    spec = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_prefixes = {
        b" %c" % byte for byte in np.flatnonzero(word_start_mask(spec)).tolist()
    }
    token_lengths = _token_byte_lengths(spec)

    def encode(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        for batch in batched(map(bytes.decode, texts), 16):
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            yield from (
                np.array(encoding.ids, PACKED_ID_DTYPE) for encoding in encodings
            )

    def encode_individually(pieces: list[bytes]) -> list[bytes]:
        return [ids.tobytes() for ids in encode(pieces)]

    def encode_concatenated(pieces: list[bytes]) -> list[bytes]:
        """Concatenate pieces at pre-tokenizer boundaries, encode, then split the ids by byte length. Twice as fast."""
        starts = [
            i
            for i, piece in enumerate(pieces)
            if i % 64 == 0 or piece[:2] not in word_prefixes
        ]
        concatenated = (
            b"".join(pieces[start:stop])
            for start, stop in pairwise([*starts, len(pieces)])
        )
        ids = np.concatenate([np.empty(0, PACKED_ID_DTYPE), *encode(concatenated)])
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        return to_bytes_list(to_binary_array(ids, offsets))

    return PieceEncoder(
        spec, encode_individually if token_lengths is None else encode_concatenated
    )


def _token_byte_lengths(spec: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or ``None`` if the tokenizer isn't lossless byte-level BPE."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    has_affixes = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    is_plain_byte_level = pre_tokenizer.get("type") == "ByteLevel" and not (
        pre_tokenizer["add_prefix_space"] or spec["normalizer"] or has_affixes
    )
    if not (
        is_plain_byte_level
        and model["type"] == "BPE"
        and set(pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


class _RecordWriter:
    """Rolling record file writer for a single task attempt."""

    def __init__(self, folder: str, file_bytes: int):
        self._files, self._root = resolve_arrow_filesystem(f"{folder}/records")
        self._file_bytes, self._crc = file_bytes, Crc32c()
        self._stream = None
        self._name = ""
        self._n_files = 0
        self._n_tokens = 0

    def append(
        self, doc_ids: list[int | None], ids: np.ndarray, token_offsets: np.ndarray
    ) -> tuple:
        """Write records and return their index columns."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self._start_file()
        payloads = [
            pack(_HEADER, doc_id or 0, doc_id is not None, ids.itemsize)
            + ids[start:stop].tobytes()
            for doc_id, (start, stop) in zip(
                doc_ids, pairwise(token_offsets.tolist()), strict=True
            )
        ]
        parts = [
            part
            for payload in payloads
            for part in (pack(_LENGTH, len(payload)), payload)
        ]
        sizes = [_LEAD_BYTES + len(payload) + _CHECKSUM_BYTES for payload in payloads]
        byte_offsets = self._stream.tell() + lengths_to_offsets(sizes)[:-1]
        first_tokens = self._n_tokens + token_offsets[:-1]
        self._stream.write(
            b"".join(
                part + pack(_CHECKSUM, crc)
                for part, crc in zip(parts, self._crc.masked(parts))
            )
        )
        self._n_tokens += token_offsets[-1]
        return (
            [self._name] * len(sizes),
            byte_offsets,
            sizes,
            doc_ids,
            first_tokens,
            np.diff(token_offsets),
        )

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()

    def _start_file(self) -> None:
        self.close()
        self._files.create_dir(self._root)
        self._name = f"{TaskContext.get().partitionId():08d}-{self._n_files:06d}-{uuid.uuid4().hex}.tfrecord"
        self._stream = self._files.open_output_stream(
            f"{self._root}/{self._name}", compression=None
        )
        self._n_files, self._n_tokens = self._n_files + 1, 0


def _iter_frames(
    stream: pa.NativeFile, n_bytes: int, crc: Crc32c
) -> Iterator[list[bytes]]:
    """Yield a file's frames one buffer at a time, verifying a length's checksum before using it for a larger read."""
    buffer, read_size = b"", _READ_BUFFER_BYTES
    while chunk := stream.read(read_size):
        buffer = buffer + chunk
        n_bytes = n_bytes - len(chunk)
        read_size = _READ_BUFFER_BYTES
        frames = []
        offset = 0
        while offset + _LEAD_BYTES <= len(buffer):
            end = (
                offset
                + _LEAD_BYTES
                + unpack_from(_LENGTH, buffer, offset)[0]
                + _CHECKSUM_BYTES
            )
            if end > len(buffer):
                _verify_and_strip_checksums(
                    [buffer[offset : offset + _LEAD_BYTES]], crc
                )
                read_size = max(read_size, end - len(buffer))
                break
            frames.append(buffer[offset:end])
            offset = end
        buffer = buffer[offset:]
        if frames:
            yield frames
    if buffer or n_bytes:
        raise DamagedRecords(
            "a record file does not have the size that it was written with"
        )


def _read_indexed_frames(folder: str, entries: list[dict]) -> list[bytes]:
    """Read the frames for the given index entries, preserving entry order and opening each file once."""
    fs, root = resolve_arrow_filesystem(folder)
    frames = [b""] * len(entries)
    sorted_entries = sorted(
        (entry["file"], entry["offset"], entry["size"], i)
        for i, entry in enumerate(entries)
    )
    for file_name, file_entries in groupby(sorted_entries, key=lambda entry: entry[0]):
        with fs.open_input_file(f"{root}/records/{file_name}") as stream:
            for _, offset, size, i in file_entries:
                frames[i] = stream.read_at(size, offset)
    return frames


def _decode_frames(
    frames: list[bytes], crc: Crc32c
) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Decode frames into document ids, concatenated token ids and per-document token offsets."""
    _verify_and_strip_checksums([frame[:_LEAD_BYTES] for frame in frames], crc)
    doc_ids, sequences = [], []
    for payload in _verify_and_strip_checksums(
        [frame[_LEAD_BYTES:] for frame in frames], crc
    ):
        doc_id, has_id, id_bytes = unpack_from(_HEADER, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(np.frombuffer(payload, f"<u{id_bytes}", offset=_HEADER_BYTES))
    return (
        doc_ids,
        np.concatenate(sequences, dtype=PACKED_ID_DTYPE),
        lengths_to_offsets([len(ids) for ids in sequences]),
    )


def _verify_and_strip_checksums(parts: list[bytes], crc: Crc32c) -> list[bytes]:
    """Verify each part's trailing checksum and return the parts with the checksums removed."""
    bodies = [part[:-_CHECKSUM_BYTES] for part in parts]
    if [pack(_CHECKSUM, checksum) for checksum in crc.masked(bodies)] != [
        part[-_CHECKSUM_BYTES:] for part in parts
    ]:
        raise DamagedRecords("a record does not match its checksum")
    return bodies
