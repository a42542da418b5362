"""Readers for questions in JSON Lines and for recording and transcript files named by patient ID."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.session import run_concurrently
from quadrel.sources.formats import JSON_LINES
from quadrel.sources.keyed_files import scan_keyed_files


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``request_id``, ``patient_id`` and ``question`` from a JSON Lines file or directory."""
    return JSON_LINES.read(
        spark,
        [path],
        {"request_id": "bigint", "patient_id": "string", "question": "string"},
    )


def read_recordings(spark: SparkSession, audio_dir: str) -> DataFrame:
    """Read each ``<patient_id>.wav`` file as ``patient_id`` and ``audio``."""
    return scan_keyed_files(spark, audio_dir, "wav").toDF("patient_id", "audio")


def read_transcripts(spark: SparkSession, transcript_dir: str) -> DataFrame:
    """Read each UTF-8 ``<patient_id>.txt`` file as ``patient_id`` and ``transcript``, preserving line endings."""
    return scan_keyed_files(spark, transcript_dir, "txt").selectExpr(
        "key AS patient_id", "string(content) AS transcript"
    )


def build_file_inventory(
    spark: SparkSession, audio_dir: str, transcript_dir: str
) -> DataFrame:
    """List the patient ID, kind, size and SHA-256 hash of every file, including empty files."""
    recordings, transcripts = run_concurrently(
        spark,
        [
            lambda: read_recordings(spark, audio_dir),
            lambda: read_transcripts(spark, transcript_dir),
        ],
    )
    files = recordings.selectExpr(
        "patient_id", "'audio' AS kind", "audio AS content"
    ).union(transcripts.selectExpr("patient_id", "'transcript'", "binary(transcript)"))
    return files.selectExpr(
        "patient_id",
        "kind",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS content_hash",
    )
