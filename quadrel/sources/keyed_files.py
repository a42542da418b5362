"""Read folders of binary files keyed by file name.

Files are listed and read inside tasks. Unlike Spark's ``binaryFile`` source, this keeps empty files,
builds no file index on the driver, and opens a file only if its content is used after filters and joins
on the key. Subfolders are listed in parallel. On a mounted file system the listing is streamed, so memory
is bounded however many files a folder contains; in other stores Arrow loads a folder's full listing.
"""

import os
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, left, length, substring_index

from quadrel.frames import create_literal_df, spread
from quadrel.workspace import materialize

_ENTRY_SCHEMA = "path string, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 << 20
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def scan_keyed_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return one row of ``key`` and binary ``content`` per file named ``<key>.<extension>`` under ``folder``."""
    filesystem, root = resolve_arrow_filesystem(folder)
    suffix = f".{extension}"

    def expand_entries(entries_df: DataFrame, recursive: bool) -> DataFrame:
        return entries_df.mapInArrow(
            lambda batches: _expand_folders(batches, filesystem, suffix, recursive),
            _ENTRY_SCHEMA,
        )

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_content_batches(
            (path for paths in batches for path in paths.to_pylist()), filesystem
        )

    top_level_df = expand_entries(
        create_literal_df(spark, [(root, True)], _ENTRY_SCHEMA), recursive=False
    )
    files_df = materialize(expand_entries(spread(top_level_df, "path"), recursive=True))
    file_name = substring_index("path", "/", -1)
    return files_df.select(
        left(file_name, length(file_name) - len(suffix)).alias("key"),
        read_content("path").alias("content"),
    )


def resolve_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark folder path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(to_arrow_uri(folder))


def to_arrow_uri(folder: str) -> str:
    """Convert a Spark path to an Arrow URI. Spark takes paths literally; Arrow expects them percent-encoded."""
    scheme, separator, path = folder.partition(":/")
    if not separator:
        return os.path.abspath(folder)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(path, safe='/:@')}"


def _read_content_batches(
    paths: Iterator[str], filesystem: fs.FileSystem
) -> Iterator[pa.Array]:
    """Yield file contents in order, in size-limited batches, since one batch of paths may refer to gigabytes."""
    batch, batch_bytes = [], 0
    for path in paths:
        with filesystem.open_input_stream(path, compression=None) as stream:
            batch.append(stream.read())
        batch_bytes += len(batch[-1])
        if batch_bytes >= _BYTES_PER_BATCH or len(batch) >= _ENTRIES_PER_BATCH:
            yield pa.array(batch, pa.binary())
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch, pa.binary())


def _expand_folders(
    batches: Iterator[pa.RecordBatch],
    filesystem: fs.FileSystem,
    suffix: str,
    recursive: bool,
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each folder with its matching files and, unless recursive, its subfolders."""

    def iter_entries() -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if not entry["is_folder"]:
                yield entry
                continue
            for path, is_file in _list_entries(filesystem, entry["path"], recursive):
                if path.endswith(suffix) if is_file else not recursive:
                    yield {"path": path, "is_folder": not is_file}

    for entry_batch in batched(iter_entries(), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entry_batch))


def _list_entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_file)`` for each entry in ``folder``."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, recursive=recursive)
        )
        yield from ((entry.path, entry.is_file) for entry in file_infos)
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            yield entry.path, entry.is_file()
            if recursive and entry.is_dir():
                yield from _list_entries(filesystem, entry.path, recursive)
