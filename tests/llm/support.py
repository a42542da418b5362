"""Synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quadrel.frames import create_literal_df
from quadrel.llm.batches import arrow_schema

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!! ???",
    "12345",
    "x",
    "It's  two\t spaces \r\n and\x00a null,\x1c then\x85\xa0 \u2003wide \u3000 ones  ",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u0301 \u212a ſ 東京 \U0001f3ac\u200d\U0001f3ac ½ ٣",
    "before <|endoftext|> after\n\n <|endoftext|><|startoftext|>  <|ENDOFTEXT|>",
    "a" * 30_000,
    "ab" * 9_000 + "c",
]
# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "row document dropped content vertex group vector rank key draw language features names found kind items spans "
    "entities secrets ids decoded score lang_pred n_words n_hit n_tokens n_lines n_dropped n_links log_weight noise"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    """Generate deterministic text of ``n_words`` words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows covering edge-case and very long texts, duplicate rows, duplicate IDs and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 120_000),
                generate_text(2, 40),
                generate_text(3, 40),
            ],
            start=-2,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text(4, 30)),
        (None, generate_text(5, 30)),
        (None, rows[-1][1]),
        (2**62, ""),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, by default adding columns with conflicting names."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(df) if add_conflicting_columns else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns and a dotted one, each holding its own name as a literal."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]),
    )


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are empty, and missing trailing fields are null."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def split_words(text: str | None) -> list[str]:
    """Split text into words, defined as runs of ASCII alphanumeric or non-ASCII characters."""
    return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")


def extract_shingles(text: str | None, width: int = 5) -> frozenset:
    """Return lowercase shingles of ``width`` words. A shorter text yields one shingle; a text with no words yields itself."""
    words = split_words((text or "").lower())
    shingles = [
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    ]
    return frozenset(shingles if words else [text or ""])


def brute_force_components(
    ids: Sequence[int | None], are_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return each row's ID, its degree and the minimum ID in its connected component."""
    neighbours = [[] for _ in ids]
    for i in range(len(ids)):
        for j in filter(lambda j: are_linked(i, j), range(i)):
            neighbours[i].append(j)
            neighbours[j].append(i)
    results = []
    for row_index, row_id in enumerate(ids):
        visited, frontier = {row_index}, {row_index}
        while frontier := {j for i in frontier for j in neighbours[i]} - visited:
            visited |= frontier
        component_id = min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )
        results.append((row_id, len(neighbours[row_index]), component_id))
    return results


def brute_force_jaccard_components(
    rows: Sequence[tuple], threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    """Run :func:`brute_force_components` on (doc_id, text) rows, linking them by Jaccard similarity of their shingles."""
    shingle_sets = [extract_shingles(text, width) for _, text in rows]

    def are_linked(i: int, j: int) -> bool:
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        return (
            intersection_size
            / (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size)
            >= threshold
        )

    return brute_force_components([doc_id for doc_id, _ in rows], are_linked)
