"""Streaming jobs that score hospital encounters and monitor model performance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date, when

from quadrel.functions.numbers import linear_score, logistic, predicted_class
from quadrel.functions.sql_text import format_per_column, quoted
from quadrel.operators.evaluation import ACCURACY, confusion_counts
from quadrel.plans.readmission.stays import HAS_KNOWN_DIAGNOSES
from quadrel.plans.scores.score_log import filter_valid_scores
from quadrel.streaming.jobs import StreamJob, build_append_job, build_upsert_job
from quadrel.streaming.repeats import deduplicate_stream


def build_scoring_job(
    encounters_df: DataFrame,
    root: str,
    intercept: float,
    coefficients: Mapping[str, float],
) -> StreamJob:
    """Build a job that scores each encounter once with the given logistic model, or records why it cannot be scored."""
    status_sql = f"""CASE WHEN NOT ({HAS_KNOWN_DIAGNOSES}) THEN 'unknown_diagnosis'
        WHEN {format_per_column("{column} IS NULL", coefficients, " OR ")} THEN 'incomplete' ELSE 'scored' END"""
    raw_probability = logistic(
        linear_score(
            intercept, [(quoted(name), weight) for name, weight in coefficients.items()]
        )
    )
    probability = when(expr("status = 'scored'"), raw_probability).alias("probability")
    scored_df = encounters_df.withColumn("status", expr(status_sql)).select(
        "encounter_id", "status", probability
    )
    deduplicated_df = deduplicate_stream(scored_df, ["encounter_id"])
    return build_append_job(
        deduplicated_df.withColumn("predicted", predicted_class("probability")), root
    )


def score_monitor_job(score_log: DataFrame, root: str) -> StreamJob:
    """Build a job that tracks each model's daily confusion matrix and accuracy.

    A late-arriving record updates the metrics for the date on which it was scored.
    """
    group_keys = ["model_name", "scored_on"]
    scores_df = deduplicate_stream(filter_valid_scores(score_log)).withColumn(
        "scored_on", to_date("scored_at")
    )
    return build_upsert_job(
        confusion_counts(scores_df, group_keys, "outcome", "score").selectExpr(
            "*", ACCURACY
        ),
        group_keys,
        root,
    )
