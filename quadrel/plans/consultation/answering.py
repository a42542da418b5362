"""End-to-end batch question answering: check for audio, transcribe, index, retrieve, build prompts and generate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from quadrel.frames import spread
from quadrel.functions.text import strip
from quadrel.operators.inference import try_embed_text, try_predict
from quadrel.operators.joins import SizedJoinSide
from quadrel.plans.consultation.models import Models
from quadrel.plans.consultation.retrieval import (
    deduplicate_requests,
    find_nearest_chunks,
    with_audio_flag,
    with_prompts,
)
from quadrel.plans.consultation.stores import TranscriptStore, VectorStore
from quadrel.workspace import materialize

# Prepended to the model's error message in the response to a failed request.
ERROR_PREFIX = "[LLM Error] Failed to generate response: "


def answer_questions(
    questions: DataFrame,
    recordings: DataFrame,
    transcripts: DataFrame,
    store_root: str,
    models: Models,
) -> DataFrame:
    """Return one row per request with its ``status``, the ``chunk_no`` used as context, and its ``response``.

    Only requested patients with a recording are transcribed and indexed, and only if they are not already
    in ``transcripts`` or the stores under ``store_root``. The result is materialized, so rereading it does
    not recompute the answers. A failed model call affects only the requests that depend on it.
    """
    requests = materialize(
        with_audio_flag(
            deduplicate_requests(questions, "patient_id", "question"), recordings
        )
    )
    answerable = requests.filter("has_audio")
    requested_patients = SizedJoinSide(answerable.select("patient_id").distinct())

    all_transcripts = _get_or_create_transcripts(
        requested_patients.matching(recordings),
        transcripts,
        f"{store_root}/transcripts",
        models,
    )
    vector_store = VectorStore(questions.sparkSession, f"{store_root}/vectors")
    index_failures = SizedJoinSide(
        vector_store.try_index_missing(
            requested_patients.matching(all_transcripts), models.encoder
        )
    )
    embedded = index_failures.attach_to(answerable, ["patient_id"], "request_id")
    embedded = embedded.withColumn(
        "outcome", try_embed_text("question", models.encoder)
    )
    embedded = materialize(
        embedded.withColumn("error", coalesce("error", "outcome.error"))
    )
    searchable = (
        embedded.filter("error IS NULL")
        .withColumn("embedding", col("outcome.vector"))
        .drop("outcome")
    )
    responses = _generate_responses(
        searchable, requested_patients.prefilter(vector_store.chunks()), models
    )
    failures = embedded.filter("error IS NOT NULL").select("request_id", "error")

    status_expr = """CASE WHEN NOT has_audio THEN 'missing_audio' WHEN error IS NOT NULL THEN 'error'
        WHEN chunk_id IS NULL THEN 'no_context' ELSE 'answered' END AS status"""
    response_expr = coalesce(concat(lit(ERROR_PREFIX), "error"), strip(col("output")))
    results = responses.unionByName(failures, allowMissingColumns=True)
    answers = requests.join(results, "request_id", "left").withColumn(
        "response", response_expr
    )
    return materialize(
        answers.selectExpr(
            "request_id",
            "patient_id",
            status_expr,
            "int(chunk_id) AS chunk_no",
            "response",
        )
    )


def _get_or_create_transcripts(
    recordings: DataFrame, transcripts: DataFrame, store_root: str, models: Models
) -> DataFrame:
    """Return ``transcripts`` plus those of the remaining recordings, transcribing any that are not already stored."""
    store = TranscriptStore(recordings.sparkSession, store_root)
    store.transcribe_missing(
        recordings.join(transcripts, "patient_id", "left_anti"), models.recogniser
    )
    return transcripts.unionByName(
        store.read().join(transcripts, "patient_id", "left_anti")
    )


def _generate_responses(
    requests: DataFrame, chunks: DataFrame, models: Models
) -> DataFrame:
    """Return the nearest ``chunk_id`` and model ``output`` or ``error`` for each request whose patient has chunks."""
    hits = find_nearest_chunks(requests, chunks)
    prompts = spread(
        with_prompts(hits).select("request_id", "chunk_id", "prompt"), "request_id"
    )
    responses = prompts.withColumn("reply", try_predict("prompt", models.generator))
    return responses.select("request_id", "chunk_id", "reply.*")
