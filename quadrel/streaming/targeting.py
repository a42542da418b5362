"""Streaming aggregation of prescription metrics per doctor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from quadrel.functions.aggregates import earliest_value, finite_mean, most_frequent
from quadrel.plans.targeting.doctor_features import was_prescribed
from quadrel.streaming.jobs import StreamJob, build_upsert_job


def doctor_rollup_job(prescriptions: DataFrame, root: str) -> StreamJob:
    """Build a job that upserts metrics for the doctors in each micro-batch. Per-doctor state does not grow with row count."""
    doctor_metrics = (
        prescriptions.filter("doctor_id IS NOT NULL")
        .groupBy("doctor_id")
        .agg(
            expr("count(*) AS n_rows"),
            avg(was_prescribed()).alias("prescription_rate"),
            finite_mean("average_cost_eur").alias("average_cost_eur"),
            earliest_value("specialty", "row_id").alias("specialty"),
            most_frequent("marketing_push").alias("marketing_push"),
        )
    )
    return build_upsert_job(doctor_metrics, ["doctor_id"], root)
