"""Validation of score log records before evaluation."""

from pyspark.sql import DataFrame

from quadrel.functions.numbers import finite_or_null


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows with a finite score and a 0/1 outcome. Does not deduplicate."""
    # Adding 0 normalizes -0.0 to 0.0, so the two are treated as equal during deduplication.
    scores = score_log.withColumn("score", finite_or_null("score") + 0)
    return scores.filter("score IS NOT NULL AND outcome IN (0, 1)")
