"""Split texts into overlapping chunks at line boundaries.

Each chunk's start depends on where the previous one ended. Spark's ``aggregate`` can express that, but
carrying the finished chunks in the accumulator takes time quadratic in the text length. Splitting
therefore uses a small Python UDF over Arrow batches, which runs in linear time.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, posexplode

from quadrel.functions.text import WHITE_SPACE

# As Python strings, chunks use several times the memory of their text, so batches are processed and yielded in slices.
_SLICE_CHARACTERS = 1 << 18


def chunk_text(
    df: DataFrame, column: str, size: int = 1000, overlap: int = 200
) -> DataFrame:
    """Replace a text column with one row of ``chunk_no`` and ``chunk_text`` per chunk, without a shuffle.

    Non-empty lines are packed into chunks of up to ``size`` characters; longer lines are never split. Each
    chunk repeats as many trailing lines of the previous one as fit within ``overlap`` and, together with the
    next line, within ``size``. Chunks are stripped of surrounding whitespace, and blank ones are dropped.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and less than size")

    def split_text(text: str) -> list[str]:
        stripped = (
            span.strip(WHITE_SPACE) for span in _line_spans(text, size, overlap)
        )
        return [chunk for chunk in stripped if chunk]

    @arrow_udf("array<string>")
    def split_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_text_slices(batch):
                yield pa.array(
                    [split_text(text) for text in texts], pa.list_(pa.string())
                )

    chunks = posexplode(split_text_udf(make_valid_utf8(column))).alias(
        "chunk_no", "chunk_text"
    )
    return df.select("*", chunks).drop(column)


def _iter_text_slices(batch: pa.Array) -> Iterator[list[str]]:
    """Yield a batch's texts in order, in small lists of whole texts. Nulls become empty strings."""
    texts, n_characters = [], 0
    for text in batch:
        texts.append(text.as_py() or "")
        n_characters += len(texts[-1])
        if n_characters >= _SLICE_CHARACTERS:
            yield texts
            texts, n_characters = [], 0
    if texts:
        yield texts


def _line_spans(text: str, size: int, overlap: int) -> Iterator[str]:
    """Yield unstripped chunks by searching for the newlines nearest to the size and overlap limits."""
    lines = "\n".join(filter(None, text.split("\n"))) + "\n"
    start, next_line_end = 0, lines.find("\n")
    while next_line_end >= 0:
        end = max(next_line_end, lines.rfind("\n", start, start + size + 1))
        yield lines[start:end]
        next_line_end = lines.find("\n", end + 1)
        earliest_start = max(end - overlap, next_line_end - size)
        start = lines.find("\n", min(earliest_start - 1, end)) + 1
