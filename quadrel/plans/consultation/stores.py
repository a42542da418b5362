"""Persistent transcript and embedding stores that avoid repeated model inference.

Each run appends its results in one atomic commit, so an interrupted run never leaves a patient partially written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.frames import spread
from quadrel.operators.chunking import chunk_text
from quadrel.operators.inference import Encoder, embed_text, try_embed_text, try_predict
from quadrel.operators.joins import SizedJoinSide, anti_join_by_key
from quadrel.sources.stored import StoredTable
from quadrel.sources.tables import SCHEMAS
from quadrel.workspace import materialize_as_parquet

CHUNK_COLUMNS = {
    "patient_id": "string",
    "chunk_no": "int",
    "chunk_text": "string",
    "embedding": "array<float>",
}


class TranscriptStore(StoredTable):
    """Persistent table with one transcript per patient."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCHEMAS["transcripts"])

    def transcribe_missing(
        self, recordings: DataFrame, transcribe_fn: Callable[[bytes], str]
    ) -> DataFrame:
        """Transcribe recordings that have no transcript and append the results.

        Failures are not stored, so they are retried on the next run.
        Returns every patient in the store or ``recordings``, with a ``status`` of stored, transcribed or failed.
        """
        existing = self.read()
        missing = anti_join_by_key(recordings, existing, "patient_id")
        transcripts = missing.select(
            "patient_id",
            try_predict("audio", transcribe_fn)["output"].alias("transcript"),
        )
        appended = self.append(transcripts.filter("transcript IS NOT NULL"))
        failed = missing.select("patient_id").join(appended, "patient_id", "left_anti")
        return (
            existing.selectExpr("patient_id", "'stored' AS status", "transcript")
            .union(appended.selectExpr("patient_id", "'transcribed'", "transcript"))
            .union(failed.selectExpr("patient_id", "'failed'", "NULL"))
        )


class VectorStore(StoredTable):
    """Persistent table of chunk embeddings with their text and patient ID.

    Chunks indexed by this class are ordered by ``chunk_no``. Chunks from an imported store use ``chunk_id`` instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {**CHUNK_COLUMNS, "chunk_id": "bigint"})

    def index_missing(self, transcripts: DataFrame, encoder: Encoder) -> DataFrame:
        """Chunk, embed and store the transcripts of patients not yet indexed. Returns the appended rows."""
        chunks = chunk_and_embed(
            anti_join_by_key(transcripts, self.read(), "patient_id"), encoder
        )
        return self.append(chunks.selectExpr("*", "NULL AS chunk_id")).drop("chunk_id")

    def try_index_missing(self, transcripts: DataFrame, encoder: Encoder) -> DataFrame:
        """Like :meth:`index_missing`, but skip a patient if any of their chunks fails to embed.

        Returns the skipped patients with their ``error``.
        """
        chunks = _chunk_and_repartition(
            anti_join_by_key(transcripts, self.read(), "patient_id")
        )
        results = materialize_as_parquet(
            chunks.withColumn("outcome", try_embed_text("chunk_text", encoder))
        )
        errors_by_patient = results.filter("outcome.error IS NOT NULL").groupBy(
            "patient_id"
        )
        failed_patients = SizedJoinSide(
            errors_by_patient.agg(F.min("outcome.error").alias("error"))
        )
        valid_chunks = results.join(failed_patients.hinted, "patient_id", "left_anti")
        self.append(
            valid_chunks.selectExpr(
                "*", "outcome.vector AS embedding", "NULL AS chunk_id"
            )
        )
        return failed_patients.rows

    def chunks(self) -> DataFrame:
        """Return all indexed and imported chunks, with a ``chunk_id`` that orders them within each patient."""
        return self.read().selectExpr(
            "coalesce(chunk_id, chunk_no) AS chunk_id", "* EXCEPT (chunk_id, chunk_no)"
        )


def chunk_and_embed(transcripts: DataFrame, encoder: Encoder) -> DataFrame:
    """Chunk and embed each transcript. Chunks are repartitioned before encoding to avoid skew from long texts."""
    return _chunk_and_repartition(transcripts).withColumn(
        "embedding", embed_text("chunk_text", encoder)
    )


def _chunk_and_repartition(transcripts: DataFrame) -> DataFrame:
    return spread(
        chunk_text(transcripts.select("patient_id", "transcript"), "transcript"),
        "patient_id",
        "chunk_no",
    )
