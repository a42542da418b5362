"""File listing and small control file I/O, using the same file systems and credentials as Spark's readers."""

import math
import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's readers skip names that begin with these characters.
DATA_FILE_GLOB = "[^_.]*"


class FileEntry(NamedTuple):
    """Metadata of a listed file. ``modified`` is the modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that file listings and Spark's readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(self._settings)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries matching ``pattern``."""
        depth = pattern.count("/") + 1
        return sorted(
            _path_suffix(status.getPath().toString(), depth)
            for status in self._matches(pattern)
        )

    def files(self, pattern: str) -> list[FileEntry]:
        """List the files matching ``pattern``, sorted by relative path."""
        depth = pattern.count("/") + 1
        return sorted(
            FileEntry(
                _path_suffix(status.getPath().toString(), depth),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._matches(pattern)
            if status.isFile()
        )

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching ``pattern``. Only that entry is fetched from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path_class(self.path))

    def first_line(
        self, pattern: str, soft_limit_bytes: float = math.inf
    ) -> str | None:
        """Read the first line, including its terminator, of the first non-empty matching file.

        The file is decompressed if needed. A line longer than ``soft_limit_bytes`` may be truncated.
        """
        path = next(
            (status.getPath() for status in self._matches(pattern) if status.getLen()),
            None,
        )
        if path is None:
            return None
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(path)
        with closing(self._files.open(path)) as raw_stream:
            stream, buffer = (
                codec.createInputStream(raw_stream) if codec else raw_stream
            ), b""
            while len(buffer.splitlines()) < 2 and len(buffer) < soft_limit_bytes:
                if not (chunk := stream.readNBytes(len(buffer) + 4_096)):
                    break
                buffer += chunk
        return b"".join(buffer.splitlines(keepends=True)[:1]).decode(errors="replace")

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._locate(f".draft-{uuid.uuid4().hex}")
        target_path = self._locate(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _locate(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or ()


def resolve_folder_and_pattern(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Resolve a file or folder ``path`` to a base folder and a glob pattern matching its data files."""
    folder = Folder(spark, path)
    if not folder.is_file():
        return folder, DATA_FILE_GLOB
    parent, _, name = folder.path.rpartition("/")
    return Folder(spark, parent or "."), literal_pattern(name)


def _path_suffix(path: str, depth: int) -> str:
    return "/".join(path.split("/")[-depth:])
