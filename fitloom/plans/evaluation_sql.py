"""DuckDB SQL equivalents of the classifier evaluation queries."""

VALID_SCORES_CTE = """
checked AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN len(probs) > 0 AND len([p FOR p IN probs IF isfinite(p)]) = len(probs)
             THEN probs END AS probs)
    FROM model_scores
),
decided AS (SELECT *, list_position(probs, list_max(probs)) - 1 AS predicted_class FROM checked),
usable AS (FROM decided WHERE true_class >= 0 AND true_class < len(probs))"""

_CLASS_METRICS_CTE = f"""{VALID_SCORES_CTE},
classes AS (
    SELECT model_name, split, true_class AS class FROM usable
    UNION SELECT model_name, split, predicted_class FROM usable
),
per_class AS (
    SELECT model_name, split, class, count(*) FILTER (true_class = class) AS support,
           count(*) FILTER (predicted_class = class) AS predicted,
           count(*) FILTER (true_class = class AND predicted_class = class) AS hits,
           hits / greatest(predicted, 1) AS "precision", hits / greatest(support, 1) AS recall,
           2 * hits / (support + predicted) AS f1
    FROM classes JOIN usable USING (model_name, split) GROUP BY model_name, split, class
)"""

PREDICTIONS = f"""
WITH {VALID_SCORES_CTE}
SELECT score_id, predicted_class, list_max(probs) AS top_prob,
       CASE WHEN len(probs) = 2 THEN CAST(probs[2] > 0.5 AS INTEGER) END AS is_positive
FROM decided
"""

ROC_AUC = f"""
WITH {VALID_SCORES_CTE},
ranked AS (
    SELECT model_name, split, true_class,
           rank() OVER (PARTITION BY model_name, split ORDER BY probs[2])
           + (count(*) OVER (PARTITION BY model_name, split, probs[2]) - 1) / 2 AS mid_rank
    FROM usable WHERE len(probs) = 2
)
SELECT model_name, split, count(*) FILTER (true_class = 1) AS n_pos,
       count(*) FILTER (true_class = 0) AS n_neg,
       (sum(mid_rank * true_class) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM ranked GROUP BY model_name, split
"""

CONFUSION_MATRIX = f"""
WITH {_CLASS_METRICS_CTE},
grid AS (
    SELECT model_name, split, truth.class AS true_class, guess.class AS predicted_class
    FROM classes AS truth JOIN classes AS guess USING (model_name, split)
)
SELECT model_name, split, true_class, predicted_class, count(score_id) AS n
FROM grid LEFT JOIN usable USING (model_name, split, true_class, predicted_class) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_CLASS_METRICS_CTE}
SELECT model_name, split, CAST(class AS VARCHAR) AS entry, "precision", recall, f1, support
FROM per_class
UNION ALL
SELECT model_name, split, 'macro avg', avg("precision"), avg(recall), avg(f1),
       CAST(sum(support) AS BIGINT)
FROM per_class GROUP BY model_name, split
UNION ALL
SELECT model_name, split, 'weighted avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
FROM per_class GROUP BY model_name, split
"""

SUMMARY_METRICS = f"""
WITH {_CLASS_METRICS_CTE}
SELECT model_name, split, CAST(sum(support) AS BIGINT) AS n, sum(hits) / sum(support) AS accuracy,
       avg(recall) FILTER (support > 0) AS balanced_accuracy, avg(f1) AS macro_f1
FROM per_class GROUP BY model_name, split
"""

CROSS_ENTROPY = f"""
WITH {VALID_SCORES_CTE},
clipped AS (
    SELECT model_name, split, true_class,
           [least(greatest(CAST(p AS DOUBLE), 1e-7), 1 - 1e-7) FOR p IN probs] AS probs
    FROM usable
)
SELECT model_name, split, count(*) AS n, avg(-ln(probs[true_class + 1])) AS categorical_loss,
       avg(-ln(CASE true_class WHEN 1 THEN probs[2] ELSE 1 - probs[2] END)) FILTER (len(probs) = 2)
           AS binary_loss
FROM clipped GROUP BY model_name, split
"""
