"""Streaming jobs that index transcripts and serve retrieval requests."""

from pyspark.sql import DataFrame

from quadrel.operators.inference import Encoder
from quadrel.plans.consultation.models import EMBEDDING_WIDTH
from quadrel.plans.consultation.retrieval import serve_requests
from quadrel.plans.consultation.stores import chunk_and_embed
from quadrel.sources.stored import StoredTable
from quadrel.streaming.jobs import StreamJob, build_append_job
from quadrel.streaming.repeats import deduplicate_stream
from quadrel.workspace import materialize

RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "patient_id": "string",
    "status": "string",
    "chunk_id": "bigint",
    "squared_distance": "double",
}


def indexing_job(transcripts: DataFrame, root: str, encoder: Encoder) -> StreamJob:
    """Build a job that chunks and embeds incoming transcripts into a vector table."""
    return build_append_job(chunk_and_embed(transcripts, encoder), root)


def build_retrieval_job(
    questions_df: DataFrame,
    recordings_df: DataFrame,
    chunks_df: DataFrame,
    root: str,
    embedding_dim: int = EMBEDDING_WIDTH,
) -> StreamJob:
    """Build a job that retrieves the nearest stored chunk for each request, deduplicating retries by request ID."""
    responses = StoredTable(
        questions_df.sparkSession, f"{root}/table", RESPONSE_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: the search reads it several times, and the upstream deduplication must run only once.
        responses.append(
            serve_requests(
                materialize(batch_df), recordings_df, chunks_df, embedding_dim
            ),
            batch_id,
        )

    requests_df = deduplicate_stream(
        questions_df.select("request_id", "patient_id", "embedding"), ["request_id"]
    )
    return StreamJob(
        questions_df.sparkSession,
        root,
        requests_df.writeStream.foreachBatch(process_batch),
        responses.read,
    )
