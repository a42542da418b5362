"""Queries over the consultation tables in a data directory. Models default to the stubs.

Queries that append to a store write under ``root``, which defaults to a new path in the shared scratch directory.
Reuse the same ``root`` to avoid repeating inference. Searches only consider embeddings of dimension ``width``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quadrel.operators.cell_search import approx_nearest
from quadrel.operators.chunking import chunk_text
from quadrel.plans.consultation.models import EMBEDDING_WIDTH, STAND_INS, Models
from quadrel.plans.consultation.retrieval import (
    deduplicate_requests,
    find_nearest_chunks,
    route_requests,
    with_prompts,
    filter_valid_embeddings,
)
from quadrel.plans.consultation.stores import TranscriptStore, VectorStore
from quadrel.sources.tables import read_table, table_path
from quadrel.workspace import new_scratch_path


def consult_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as missing audio, having a cached transcript or needing transcription."""
    return route_requests(
        *(
            read_table(spark, data_dir, name)
            for name in ("questions", "recordings", "transcripts")
        )
    )


def consult_transcribe_missing(
    spark: SparkSession,
    data_dir: str,
    models: Models = STAND_INS,
    root: str | None = None,
) -> DataFrame:
    """Transcribe the recordings that have no transcript, store the results, and return every patient's status."""
    store = TranscriptStore(spark, root or new_scratch_path(spark, "transcripts"))
    store.adopt(table_path(data_dir, "transcripts"))
    return store.transcribe_missing(
        read_table(spark, data_dir, "recordings"), models.recogniser
    )


def consult_chunk_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transcripts into overlapping chunks on line boundaries."""
    chunks = chunk_text(read_table(spark, data_dir, "transcripts"), "transcript")
    return chunks.withColumn("n_chars", length("chunk_text"))


def consult_index_build(
    spark: SparkSession,
    data_dir: str,
    models: Models = STAND_INS,
    root: str | None = None,
) -> DataFrame:
    """Add patients who are not yet indexed to the vector store, and return the new rows."""
    store = VectorStore(spark, root or new_scratch_path(spark, "vectors"))
    store.adopt(table_path(data_dir, "stored_chunks"))
    return store.index_missing(
        read_table(spark, data_dir, "transcripts"), models.encoder
    )


def consult_nearest_chunks(
    spark: SparkSession, data_dir: str, k: int = 1, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return the ``k`` nearest stored chunks for each question, searching only that patient's chunks."""
    hits = find_nearest_chunks(
        _read_requests(spark, data_dir, width, "patient_id"),
        _read_chunks(spark, data_dir, width),
        k,
    )
    return hits.drop("neighbour_rank")


def consult_build_prompts(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Build each question's prompt, using its patient's nearest stored chunk as context."""
    requests = _read_requests(spark, data_dir, width, "patient_id", "question")
    hits = find_nearest_chunks(requests, _read_chunks(spark, data_dir, width))
    return with_prompts(hits).select("request_id", "chunk_id", "prompt")


def approx_nearest_chunks(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Find each question's approximate nearest chunk across all patients, to identify similar cases.

    No text is returned.
    """
    return approx_nearest(
        _read_requests(spark, data_dir, width),
        _read_chunks(spark, data_dir, width),
        "request_id",
        "chunk_id",
    )


def _read_requests(
    spark: SparkSession, data_dir: str, width: int, *columns: str
) -> DataFrame:
    valid_questions = filter_valid_embeddings(
        read_table(spark, data_dir, "questions"), width
    )
    return deduplicate_requests(valid_questions, *columns, "embedding")


def _read_chunks(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return filter_valid_embeddings(read_table(spark, data_dir, "stored_chunks"), width)
