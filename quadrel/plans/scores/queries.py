"""Queries over the risk score log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.functions.dates import week_bucket
from quadrel.operators import evaluation
from quadrel.plans.scores.score_log import filter_valid_scores
from quadrel.sources.tables import read_table

PER_MODEL = ("model_name",)


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(_confusion_counts(spark, data_dir), PER_MODEL)


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall and F1 per class, with macro and weighted averages."""
    return evaluation.classification_report(
        _confusion_counts(spark, data_dir), PER_MODEL
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, with a point at every distinct score threshold."""
    return evaluation.roc_curve(_threshold_counts(spark, data_dir), PER_MODEL)


def score_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall at every distinct score threshold."""
    return evaluation.pr_curve(_threshold_counts(spark, data_dir), PER_MODEL)


def score_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, precision, recall, F1 and exact AUC, ranked by AUC."""
    return evaluation.compare_models(
        _read_scores(spark, data_dir), "model_name", "outcome", "score"
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate weekly AUC, to monitor performance degradation."""
    weekly_scores = _read_scores(spark, data_dir).withColumn(
        "week_start", week_bucket("scored_at")
    )
    return evaluation.approx_roc_auc(
        weekly_scores, [*PER_MODEL, "week_start"], "outcome", "score"
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "risk_scores")).distinct()


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        _read_scores(spark, data_dir), PER_MODEL, "outcome", "score"
    )


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_counts(
        _read_scores(spark, data_dir), PER_MODEL, "outcome", "score"
    )
