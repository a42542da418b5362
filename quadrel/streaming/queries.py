"""Run the streaming jobs on the tables in a data folder until all available data is processed.

Pass the same ``root`` again to resume a job from its checkpoint and process only new files. Without a ``root``,
the job starts from the beginning in a new scratch path in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrel.plans.consultation.models import STAND_INS, Models
from quadrel.sources.tables import read_table, stream_table
from quadrel.streaming.catalog import catalog_history_job, kpi_summary_job
from quadrel.streaming.consultation import indexing_job, build_retrieval_job
from quadrel.streaming.readmission import score_monitor_job, build_scoring_job
from quadrel.streaming.targeting import doctor_rollup_job
from quadrel.workspace import new_scratch_path

# Parameters of the production readmission model, in log odds.
READMISSION_INTERCEPT = -1.405
READMISSION_COEFFICIENTS = {
    "number_inpatient": 0.45,
    "number_diagnoses": 0.11,
    "time_in_hospital": 0.03,
}


def stream_catalog_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 title history from incoming catalog rows, handling late and duplicate rows."""
    return catalog_history_job(
        stream_table(spark, data_dir, "catalog_rows"), _resolve_job_root(spark, root)
    ).catch_up()


def stream_kpi_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the dashboard's KPI summary from incoming staged titles, without a full refresh."""
    return kpi_summary_job(
        stream_table(spark, data_dir, "stage_titles"), _resolve_job_root(spark, root)
    ).catch_up()


def stream_readmission_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score each incoming encounter once with the production readmission model."""
    encounters_df = stream_table(spark, data_dir, "encounters")
    return build_scoring_job(
        encounters_df,
        _resolve_job_root(spark, root),
        READMISSION_INTERCEPT,
        READMISSION_COEFFICIENTS,
    ).catch_up()


def stream_score_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each model's daily confusion matrix and accuracy to detect model degradation."""
    return score_monitor_job(
        stream_table(spark, data_dir, "risk_scores"), _resolve_job_root(spark, root)
    ).catch_up()


def stream_doctor_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each doctor's prescribing metrics from incoming prescription rows."""
    return doctor_rollup_job(
        stream_table(spark, data_dir, "prescriptions"), _resolve_job_root(spark, root)
    ).catch_up()


def stream_transcript_indexing(
    spark: SparkSession,
    data_dir: str,
    models: Models = STAND_INS,
    root: str | None = None,
) -> DataFrame:
    """Chunk and embed transcripts as they arrive, so they can be searched soon after a consultation."""
    return indexing_job(
        stream_table(spark, data_dir, "transcripts"),
        _resolve_job_root(spark, root),
        models.encoder,
    ).catch_up()


def stream_question_retrieval(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the nearest stored chunk for each incoming request, or a status explaining why there is none."""
    recordings_df = read_table(spark, data_dir, "recordings")
    chunks_df = read_table(spark, data_dir, "stored_chunks")
    questions_df = stream_table(spark, data_dir, "questions")
    return build_retrieval_job(
        questions_df, recordings_df, chunks_df, _resolve_job_root(spark, root)
    ).catch_up()


def _resolve_job_root(spark: SparkSession, root: str | None) -> str:
    return root or new_scratch_path(spark, "stream")
