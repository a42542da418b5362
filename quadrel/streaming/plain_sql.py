"""DuckDB reference queries. Tests compare them with each streaming job's output after all input is processed."""

from quadrel.plans.consultation.plain_sql import BEST_CHUNKS, IS_USABLE
from quadrel.plans.scores.plain_sql import VALID_SCORES
from quadrel.plans.targeting.plain_sql import DOCTOR_FEATURE_TABLE
from quadrel.plans.warehouse.plain_sql import (
    DELIVERED,
    MEASURES,
    MONTH_ADDED,
    OPEN_END,
    STAGED,
)
from quadrel.sources.tables import TITLE_ATTRIBUTES

_ATTRIBUTES = ", ".join(TITLE_ATTRIBUTES)

STREAM_CATALOG_HISTORY = f"""
    WITH agreed AS (
        SELECT *, [{_ATTRIBUTES}] AS content
        FROM (SELECT DISTINCT * FROM ({DELIVERED}) WHERE show_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY platform, show_id, delivered_at) = 1
    ),
    starts AS (
        SELECT * FROM agreed
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY platform, show_id ORDER BY delivered_at)
    )
    SELECT platform, show_id, {_ATTRIBUTES}, delivered_at AS effective_from,
        lead(delivered_at, 1, {OPEN_END}) OVER (PARTITION BY platform, show_id ORDER BY delivered_at) AS effective_to
    FROM starts"""

STREAM_KPI_SUMMARY = f"""
    SELECT platform, {MONTH_ADDED} AS content_added_month, release_year, {MEASURES} FROM ({STAGED}) GROUP BY ALL"""

STREAM_READMISSION_SCORING = """
    SELECT encounter_id,
        CASE WHEN diag_2 = '?' OR diag_3 = '?' THEN 'unknown_diagnosis'
            WHEN z IS NULL THEN 'incomplete' ELSE 'scored' END AS status,
        CASE WHEN status = 'scored' THEN 1 / (1 + exp(-z)) END AS probability,
        CAST(probability > 0.5 AS INT) AS predicted
    FROM (
        SELECT DISTINCT *,
            -1.405e0 + 0.45e0 * number_inpatient + 0.11e0 * number_diagnoses + 0.03e0 * time_in_hospital AS z
        FROM encounters
    )"""

STREAM_SCORE_MONITOR = f"""
    SELECT model_name, CAST(scored_at AS DATE) AS scored_on,
        count(*) FILTER (predicted = 1 AND outcome = 1) AS true_positives,
        count(*) FILTER (predicted = 1 AND outcome = 0) AS false_positives,
        count(*) FILTER (predicted = 0 AND outcome = 0) AS true_negatives,
        count(*) FILTER (predicted = 0 AND outcome = 1) AS false_negatives,
        avg(CAST(predicted = outcome AS INT)) AS accuracy
    FROM ({VALID_SCORES})
    GROUP BY ALL"""

STREAM_DOCTOR_ROLLUP = f"""
    SELECT doctor_id, n_rows, prescription_rate, average_cost_eur, specialty, marketing_push
    FROM ({DOCTOR_FEATURE_TABLE})
    JOIN (SELECT doctor_id, count(*) AS n_rows FROM prescriptions GROUP BY doctor_id) USING (doctor_id)"""

STREAM_QUESTION_RETRIEVAL = f"""
    WITH recorded AS (SELECT patient_id FROM recordings)
    SELECT request_id, patient_id,
        CASE WHEN patient_id NOT IN (FROM recorded) THEN 'missing_audio' WHEN NOT {IS_USABLE} THEN 'bad_vector'
            WHEN chunk_id IS NULL THEN 'no_context' ELSE 'found' END AS status,
        chunk_id, squared_distance
    FROM (SELECT DISTINCT * FROM questions)
    LEFT JOIN (FROM ({BEST_CHUNKS}) WHERE patient_id IN (FROM recorded)) USING (request_id, patient_id)"""
