"""Read files that each contain a single JSON array, producing one row per element.

Spark's ``multiLine`` reader silently drops anything after a file's first value, and its ``wholetext`` reader
loads a whole file into one cell. Here tasks stream each file, so memory use is bounded by the largest element.
"""

import io
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from quadrel.sources.formats import FileFormat
from quadrel.sources.keyed_files import resolve_arrow_filesystem

# Sentinel for everything from a parse error to the end of the file. An empty string is never valid JSON.
MALFORMED_ELEMENT = ""

_BINARY_FILE = FileFormat("binaryFile")
_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "long",
    "content": "binary",
}
_CHARS_PER_READ = 1 << 20
_CHARS_PER_BATCH = 8 << 20
_ELEMENTS_PER_BATCH = 10_000
_WHITESPACE = re.compile(r"[ \t\r\n]*")
# A truncated number, literal or escape sequence stops the parser within this many characters of the buffer's end.
_MAX_TOKEN_LENGTH = 16


def scan_array_elements(
    spark: SparkSession, root: str, paths: Sequence[str], partitions: Mapping[str, str]
) -> DataFrame:
    """Return one ``value`` row per array element of the files at ``paths``, in partition folders under ``root``.

    Executors open the files with Arrow, which also decompresses gzip, bzip2 and zstd, and split them with
    :func:`iter_array_elements`. An empty file produces no rows.
    """
    filesystem, root_path = resolve_arrow_filesystem(root)

    def read_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, relative_path in enumerate(batch["value"].to_pylist()):
                with filesystem.open_input_stream(
                    f"{root_path}/{relative_path}"
                ) as stream:
                    text_stream = io.TextIOWrapper(
                        stream, "utf-8-sig", errors="replace", newline=""
                    )
                    for elements in _batch_elements(iter_array_elements(text_stream)):
                        yield batch.take([row_index] * len(elements)).set_column(
                            0, "value", pa.array(elements, batch["value"].type)
                        )

    files_df = _BINARY_FILE.read(
        spark, paths, {**_BINARY_FILE_COLUMNS, **partitions}, basePath=root
    )
    paths_df = files_df.select(
        substring_index("path", "/", -1 - len(partitions)).alias("value"), *partitions
    )
    return paths_df.mapInArrow(read_elements, paths_df.schema)


def iter_array_elements(
    stream: TextIO, chars_per_read: int = _CHARS_PER_READ
) -> Iterator[str]:
    """Yield the raw JSON text of each array element.

    If the stream is not exactly one array, yield the elements before the first error, then ``MALFORMED_ELEMENT``.
    """
    cursor = _JsonCursor(stream, chars_per_read)
    try:
        if cursor.skip("["):
            if cursor.peek() != "]":
                yield cursor.value()
                while cursor.skip(","):
                    yield cursor.value()
            if cursor.skip("]") and not cursor.peek():
                return
    except (json.JSONDecodeError, RecursionError):
        pass
    yield MALFORMED_ELEMENT


class _JsonCursor:
    """A buffered, forward-only cursor over a JSON text stream. Consumed text is discarded."""

    def __init__(self, stream: TextIO, chars_per_read: int):
        self._stream = stream
        self._chars_per_read = chars_per_read
        self._decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
        self._held, self._at = "", 0

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or '' at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._held, self._at).end()
            if self._at < len(self._held) or not self._read_on():
                return self._held[self._at : self._at + 1]

    def skip(self, delimiter: str) -> bool:
        """Consume ``delimiter`` if it comes next, and return whether it was found."""
        found = self.peek() == delimiter
        self._at += found
        return found

    def value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self.peek()
        while True:
            try:
                _, end = self._decode(self._held, self._at)
            except json.JSONDecodeError as error:
                may_be_truncated = self._is_near_end(error.pos) or error.msg.startswith(
                    "Unterminated string"
                )
                if may_be_truncated and self._read_on():
                    continue
                raise
            if not (self._is_near_end(end) and self._read_on()):
                start, self._at = self._at, end
                return self._held[start:end]

    def _is_near_end(self, position: int) -> bool:
        return position + _MAX_TOKEN_LENGTH > len(self._held)

    def _read_on(self) -> bool:
        """Refill the buffer, returning False at EOF.

        Requests enough to at least double the unconsumed text, so a large element is reparsed only a few times.
        """
        chunk = self._stream.read(max(self._chars_per_read, len(self._held) - self._at))
        if chunk:
            self._held, self._at = self._held[self._at :] + chunk, 0
        return bool(chunk)


def _batch_elements(elements: Iterable[str]) -> Iterator[list[str]]:
    batch, batch_chars = [], 0
    for element in elements:
        batch.append(element)
        batch_chars += len(element)
        if batch_chars >= _CHARS_PER_BATCH or len(batch) >= _ELEMENTS_PER_BATCH:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
