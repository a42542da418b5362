"""What the score queries return, stated independently in DuckDB SQL. The tests compare the two."""

VALID_SCORES = """
    SELECT DISTINCT *, CAST(score > 0.5 AS INT) AS predicted
    FROM risk_scores
    WHERE isfinite(score) AND outcome IN (0, 1)"""

_CLASS_METRICS = f"""
    SELECT model_name, class_no,
        coalesce(hits / nullif(n_predicted, 0), 0) AS precision_score,
        coalesce(hits / nullif(n_support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        n_support
    FROM (
        SELECT model_name, class_no, count(*) FILTER (outcome = class_no AND predicted = class_no) AS hits,
            count(*) FILTER (predicted = class_no) AS n_predicted, count(*) FILTER (outcome = class_no) AS n_support
        FROM (SELECT *, unnest([0, 1]) AS class_no FROM ({VALID_SCORES}))
        GROUP BY model_name, class_no
    )"""

_CURVE_POINTS = f"""
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (outcome = 1) OVER down_to AS true_positives,
        count(*) FILTER (outcome = 0) OVER down_to AS false_positives,
        count(*) FILTER (outcome = 1) OVER whole AS positives,
        count(*) FILTER (outcome = 0) OVER whole AS negatives
    FROM ({VALID_SCORES})
    WINDOW whole AS (PARTITION BY model_name), down_to AS (PARTITION BY model_name ORDER BY score DESC)"""

SCORE_CONFUSION_MATRIX = f"""
    SELECT model_name, cell // 2 AS outcome, cell % 2 AS predicted, count(*) FILTER (own_cell = cell) AS n_rows
    FROM (SELECT model_name, 2 * outcome + predicted AS own_cell, unnest([0, 1, 2, 3]) AS cell FROM ({VALID_SCORES}))
    GROUP BY model_name, cell"""

SCORE_CLASSIFICATION_REPORT = f"""
    WITH classes AS ({_CLASS_METRICS})
    SELECT model_name, CAST(class_no AS VARCHAR) AS report_line, precision_score, recall_score, f1_score, n_support
    FROM classes
    UNION ALL
    SELECT model_name, 'macro', avg(COLUMNS('_score')), CAST(sum(n_support) AS BIGINT)
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted', sum(COLUMNS('_score') * n_support) / sum(n_support), CAST(sum(n_support) AS BIGINT)
    FROM classes GROUP BY model_name"""

SCORE_ROC_CURVE = f"""
    WITH points AS ({_CURVE_POINTS})
    SELECT model_name, threshold, true_positives, false_positives,
        true_positives / nullif(positives, 0) AS tpr, false_positives / nullif(negatives, 0) AS fpr
    FROM (FROM points UNION SELECT model_name, NULL, 0, 0, positives, negatives FROM points)"""

SCORE_PRECISION_RECALL_CURVE = f"""
    WITH points AS ({_CURVE_POINTS})
    SELECT model_name, threshold, true_positives + false_positives AS n_flagged,
        true_positives / n_flagged AS precision_score, true_positives / nullif(positives, 0) AS recall_score
    FROM points
    UNION SELECT model_name, NULL, 0, 1, 0 FROM points"""

SCORE_MODEL_RANKING = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
        FROM ({VALID_SCORES})
    ),
    models AS (
        SELECT model_name, count(*) AS n_rows, avg(CAST(outcome = predicted AS INT)) AS accuracy,
            CAST(sum(outcome) AS DOUBLE) AS positives,
            (sum(mid_rank * outcome) - positives * (positives + 1) / 2)
                / nullif(positives * (n_rows - positives), 0) AS roc_auc
        FROM ranked GROUP BY model_name
    )
    SELECT model_name, n_rows, accuracy, precision_score, recall_score, f1_score, roc_auc,
        CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) AS INT) AS auc_rank
    FROM models JOIN ({_CLASS_METRICS}) USING (model_name)
    WHERE class_no = 1"""
