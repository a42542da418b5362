"""Binary classifier evaluation. Metrics are computed per group, for any number of models or periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, desc_nulls_last, expr, row_number

from quadrel.functions.numbers import DECISION_THRESHOLD
from quadrel.functions.sql_text import literal, quoted
from quadrel.operators.ordering import with_running_totals

# Each class's scores are summarised by this many quantiles, each with a relative rank error of at most
# 1 / AUC_SKETCH_ACCURACY. The estimated AUC is then within 1 / 500 + 2 / 2000 = 0.003 of the exact value.
AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 2_000

_N_ROWS = "(true_positives + false_positives + true_negatives + false_negatives)"
ACCURACY = f"(true_positives + true_negatives) / {_N_ROWS} AS accuracy"


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count true and false positives and negatives per group. A score strictly above the threshold predicts 1."""
    return df.groupBy(*group_cols).agg(
        *_confusion_aggregates(
            quoted(label_col), f"1 - {quoted(label_col)}", quoted(score_col), threshold
        )
    )


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot :func:`confusion_counts` to four ``(outcome, predicted, n_rows)`` rows per group, including zeros."""
    cells = "0, 0, true_negatives, 0, 1, false_positives, 1, 0, false_negatives, 1, 1, true_positives"
    return counts_df.selectExpr(
        *group_cols, f"stack(4, {cells}) AS (outcome, predicted, n_rows)"
    )


def binary_metrics(
    counts_df: DataFrame, group_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and positive-class precision, recall and F1 from :func:`confusion_counts`."""
    pos_metrics = _class_metrics("true_positives", "false_positives", "false_negatives")
    metric_exprs = [f"{formula} AS {name}" for name, formula in pos_metrics.items()]
    return counts_df.selectExpr(
        *group_cols, f"{_N_ROWS} AS n_rows", ACCURACY, *metric_exprs, *keep
    )


def classification_report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    neg_metrics = _class_metrics("true_negatives", "false_negatives", "false_positives")
    pos_metrics = _class_metrics("true_positives", "false_positives", "false_negatives")
    n_negative = "(true_negatives + false_positives)"
    n_positive = "(true_positives + false_negatives)"
    # Every report row is a weighted average of the two classes.
    stack_expr = f"""stack(4, '0', 1L, 0L, {n_negative}, '1', 0L, 1L, {n_positive},
        'macro', 1L, 1L, {_N_ROWS}, 'weighted', {n_negative}, {n_positive}, {_N_ROWS})"""
    means = [
        f"(w0 * {neg_metrics[name]} + w1 * {pos_metrics[name]}) / (w0 + w1) AS {name}"
        for name in pos_metrics
    ]
    weighted_df = counts_df.selectExpr(
        "*", f"{stack_expr} AS (report_line, w0, w1, n_support)"
    )
    return weighted_df.selectExpr(*group_cols, "report_line", *means, "n_support")


def threshold_counts(
    df: DataFrame, group_cols: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score.

    Also adds group totals, and running totals in descending score order.
    """
    per_score_df = df.groupBy(
        *group_cols, expr(f"double({quoted(score_col)}) AS threshold")
    ).agg(
        expr(f"count_if({quoted(label_col)} = 1) AS positives"),
        expr(f"count_if({quoted(label_col)} = 0) AS negatives"),
    )
    return with_running_totals(
        per_score_df, group_cols, [desc("threshold")], ["positives", "negatives"]
    )


def roc_curve(thresholds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve from :func:`threshold_counts`. The origin is included with a null threshold."""
    return _with_origin(thresholds_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, total_positives) AS tpr",
        "try_divide(false_positives, total_negatives) AS fpr",
    )


def pr_curve(thresholds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve from :func:`threshold_counts`. The null-threshold endpoint has precision 1."""
    return _with_origin(thresholds_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "true_positives + false_positives AS n_flagged",
        "coalesce(try_divide(true_positives, true_positives + false_positives), 1) AS precision_score",
        "if(threshold IS NULL, 0, try_divide(true_positives, total_positives)) AS recall_score",
    )


def confusion_and_auc(
    thresholds_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute :func:`confusion_counts` and the exact ``roc_auc`` from :func:`threshold_counts`. Ties count as 0.5."""
    # Count pairs as decimals to avoid overflow and keep the sum independent of the order of addition.
    twice_concordant = "sum(CAST(negatives AS decimal(18)) * CAST(2 * running_positives - positives AS decimal(18)))"
    total_pairs = (
        "CAST(sum(negatives) AS decimal(18)) * CAST(sum(positives) AS decimal(18))"
    )
    return thresholds_df.groupBy(*group_cols).agg(
        *_confusion_aggregates("positives", "negatives", "threshold", threshold),
        expr(
            f"try_divide(double({twice_concordant}), 2 * double({total_pairs})) AS roc_auc"
        ),
    )


def compare_models(
    df: DataFrame, model_col: str, label_col: str, score_col: str
) -> DataFrame:
    """Compute :func:`binary_metrics` and exact AUC per model, with ``auc_rank`` ordered by descending AUC."""
    counts_df = confusion_and_auc(
        threshold_counts(df, [model_col], label_col, score_col), [model_col]
    )
    # An unpartitioned window is safe here because there is only one row per model.
    rank_window = Window.orderBy(desc_nulls_last("roc_auc"), model_col)
    return binary_metrics(counts_df, [model_col], keep=["roc_auc"]).withColumn(
        "auc_rank", row_number().over(rank_window)
    )


def approx_roc_auc(
    df: DataFrame, group_cols: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Return each group's exact class counts and its AUC to within 0.003, for any score distribution.

    A single aggregation sketches each class's quantiles, with no global sort or join. The AUC is then
    computed from the rank sums of the two equal-length quantile arrays.
    """
    n_quantiles = AUC_QUANTILES
    midpoints = ", ".join(
        f"{(step + 0.5) / n_quantiles}D" for step in range(n_quantiles)
    )

    def build_quantiles_sql(label: int) -> str:
        scores = (
            f"if({quoted(label_col)} = {label}, double({quoted(score_col)}) + 0, NULL)"
        )
        return f"percentile_approx({scores}, array({midpoints}), {AUC_SKETCH_ACCURACY})"

    def build_u_statistic_sql(tie_break: int) -> str:
        positives = (
            f"transform(positives, x -> struct(x AS score, {tie_break} AS side))"
        )
        negatives = "transform(negatives, x -> struct(x AS score, 0 AS side))"
        ranks = f"transform(sort_array({positives} || {negatives}), (entry, rank) -> abs(entry.side) * rank)"
        return f"(aggregate({ranks}, 0, (total, rank) -> total + rank) - {n_quantiles * (n_quantiles - 1) // 2})"

    quantiles_df = df.groupBy(*group_cols).agg(
        expr(f"count_if({quoted(label_col)} = 1) AS n_positive"),
        expr(f"count_if({quoted(label_col)} = 0) AS n_negative"),
        expr(f"{build_quantiles_sql(1)} AS positives"),
        expr(f"{build_quantiles_sql(0)} AS negatives"),
    )
    auc = f"({build_u_statistic_sql(1)} + {build_u_statistic_sql(-1)}) / {2 * n_quantiles * n_quantiles} AS roc_auc"
    return quantiles_df.selectExpr(*group_cols, "n_positive", "n_negative", auc)


def _confusion_aggregates(
    positives: str, negatives: str, score: str, threshold: float
) -> list:
    predicted_positive = f"{score} > {literal(threshold)}"
    return [
        expr(f"sum(if({predicted_positive}, {positives}, 0)) AS true_positives"),
        expr(f"sum(if({predicted_positive}, {negatives}, 0)) AS false_positives"),
        expr(f"sum(if({predicted_positive}, 0, {negatives})) AS true_negatives"),
        expr(f"sum(if({predicted_positive}, 0, {positives})) AS false_negatives"),
    ]


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision_score": f"coalesce(try_divide({tp}, {tp} + {fp}), 0)",
        "recall_score": f"coalesce(try_divide({tp}, {tp} + {fn}), 0)",
        "f1_score": f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0)",
    }


def _with_origin(thresholds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the curve points. Each group's highest-threshold row also emits the origin (no predicted positives)."""
    point = "struct(threshold, running_positives AS true_positives, running_negatives AS false_positives)"
    origin = (
        "struct(double(NULL) AS threshold, 0L AS true_positives, 0L AS false_positives)"
    )
    is_max_threshold = "running_positives = positives AND running_negatives = negatives"
    points = f"inline(if({is_max_threshold}, array({origin}, {point}), array({point})))"
    return thresholds_df.selectExpr(
        *group_cols, "total_positives", "total_negatives", points
    )
