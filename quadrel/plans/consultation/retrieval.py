"""Request routing, nearest-neighbour chunk retrieval and prompt construction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quadrel.functions.text import fill_template
from quadrel.functions.vectors import is_valid_vector
from quadrel.operators.joins import SizedJoinSide
from quadrel.operators.neighbours import knn_search
from quadrel.operators.skew import find_skewed_keys, salted_left_join
from quadrel.plans.consultation.models import EMBEDDING_WIDTH

# Prompt template for the language model.
PROMPT_TEMPLATE = (
    "\nYou are a professional medical assistant. Based only on the following context, "
    "provide a helpful and accurate answer.\n\nContext:\n{context}\n\nUser Query:\n{query}\n\nAnswer:"
)

_PATIENT_KEY = ("patient_id",)


def deduplicate_requests(questions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request. Retries are exact duplicates, so deduplicating on ``request_id`` is enough."""
    return questions.select("request_id", *columns).dropDuplicates(["request_id"])


def filter_valid_embeddings(
    df: DataFrame, embedding_dim: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return the rows whose embedding is valid for vector search."""
    return df.filter(is_valid_vector("embedding", embedding_dim))


def route_requests(
    questions: DataFrame, recordings: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Assign each request a ``route``: missing_audio (takes precedence), cached or transcribe."""
    cached = transcripts.selectExpr("patient_id", "'cached' AS route")
    routes = (
        recordings.select("patient_id")
        .join(cached, "patient_id", "left")
        .fillna("transcribe", "route")
    )
    requests = deduplicate_requests(questions, "patient_id")
    routed = salted_left_join(
        requests,
        routes,
        _PATIENT_KEY,
        "request_id",
        find_skewed_keys(questions, _PATIENT_KEY),
    )
    return routed.selectExpr(
        "request_id", "patient_id", "coalesce(route, 'missing_audio') AS route"
    )


def with_audio_flag(requests: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add ``has_audio``. The join is salted to handle skew, as one patient may send a large share of the requests."""
    audio_flags = recordings.selectExpr("patient_id", "true AS has_audio")
    joined = salted_left_join(
        requests,
        audio_flags,
        _PATIENT_KEY,
        "request_id",
        find_skewed_keys(requests, _PATIENT_KEY),
    )
    return joined.fillna(False, "has_audio")


def find_nearest_chunks(
    requests: DataFrame, chunks: DataFrame, k: int = 1
) -> DataFrame:
    """Return up to ``k`` nearest chunks for each request, searching only the same patient's chunks."""
    return knn_search(requests, chunks, "patient_id", "request_id", "chunk_id", k=k)


def with_prompts(matches: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add a ``prompt`` column by filling the template with each request's chunk text and question."""
    return matches.withColumn(
        "prompt", fill_template(template, context="chunk_text", query="question")
    )


def serve_requests(
    requests: DataFrame,
    recordings: DataFrame,
    chunks: DataFrame,
    embedding_dim: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Return each request's nearest chunk, or a status explaining why there is no match.

    Requests must already be deduplicated and have an ``embedding`` column.
    """
    is_valid_embedding = is_valid_vector("embedding", embedding_dim)
    flagged = with_audio_flag(requests, recordings).withColumn(
        "is_usable", is_valid_embedding
    )
    valid_requests = flagged.filter("has_audio AND is_usable").select(
        "request_id", "patient_id", "embedding"
    )
    patient_keys = SizedJoinSide(requests.select("patient_id").distinct())
    candidates = filter_valid_embeddings(
        patient_keys.prefilter(chunks.drop("chunk_text")), embedding_dim
    )
    matches = find_nearest_chunks(valid_requests, candidates).select(
        "request_id", "chunk_id", "squared_distance"
    )
    status = expr(
        """CASE WHEN NOT has_audio THEN 'missing_audio' WHEN NOT is_usable THEN 'bad_vector'
        WHEN chunk_id IS NULL THEN 'no_context' ELSE 'found' END AS status"""
    )
    joined = flagged.join(matches, "request_id", "left")
    return joined.select(
        "request_id", "patient_id", status, "chunk_id", "squared_distance"
    )
