"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the
last preserve the input columns. Each stage's output is materialised as Parquet in the shared directory,
so losing an executor only requires recomputing part of one stage.

Empty input gives empty output, and extra columns are passed through to the last stage regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from quadrel.llm.decontamination import drop_contaminated
from quadrel.llm.jaccard_join import JaccardJoin
from quadrel.llm.language_id import fit_language_model
from quadrel.llm.line_dedup import drop_repeated_lines
from quadrel.llm.queries import read_corpus_table, tokenise_with_digests
from quadrel.workspace import materialize_as_parquet

# Set below 0.5 to retain documents that contain long quotations in a second language.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the ``lang`` labels and keep the documents it classifies confidently.

    Documents whose text is null or has no letters are dropped. A null ``lang`` does not exclude a document.
    If no document is labelled, every document containing a letter is kept.
    """
    return fit_language_model(docs).recognised(docs, MIN_LANGUAGE_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower id, and recompute ``n_chars``.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped.select(
        *(updates.get(name, col("document")[name]).alias(name) for name in docs.columns)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Identical rows and empty texts count as duplicates."""
    return JaccardJoin().deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter.

    Documents with null or empty text never match and are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per document, with digests of the ids and decoded text. Null or empty text has no tokens."""
    return tokenise_with_digests(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
