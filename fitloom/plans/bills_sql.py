"""DuckDB SQL equivalents of the bill model queries."""

from fitloom.plans.common_sql import words
from fitloom.plans.venues_sql import CLEAN_VENUES_CTE

_SPLIT_CTE = f"""{CLEAN_VENUES_CTE},
classes AS (
    SELECT average_bill, count(*) AS n, sum(count(*)) OVER () AS total,
           (33 * total + 99) // 100 AS wanted, n * wanted // total AS whole
    FROM clean GROUP BY average_bill
),
quotas AS (
    SELECT average_bill, whole + CAST(
        row_number() OVER (ORDER BY n * wanted % total DESC, average_bill)
        <= wanted - sum(whole) OVER () AS INTEGER) AS quota
    FROM classes
),
venues AS (
    SELECT clean.*, rubrics_id || ' q ' || features_id AS key,
           CASE WHEN row_number() OVER (PARTITION BY average_bill ORDER BY md5('42:' || org_id))
                     <= quota THEN 'test' ELSE 'train' END AS split
    FROM clean JOIN quotas USING (average_bill)
)"""

_PREDICTIONS_CTE = f"""{_SPLIT_CTE},
pooled AS (
    SELECT *, CASE WHEN split = 'train' THEN average_bill END AS known,
           CASE WHEN count(known) OVER (PARTITION BY rubrics_id) >= 100
                THEN rubrics_id ELSE 'other' END AS modified_rubrics
    FROM venues
),
commonest AS (
    SELECT known FROM pooled WHERE split = 'train' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
scored AS (
    SELECT org_id, split, average_bill, modified_rubrics, key,
           avg(known) OVER () AS mean, median(known) OVER () AS median,
           (SELECT known FROM commonest) AS mode,
           coalesce(avg(known) OVER (PARTITION BY city), mean) AS city_mean,
           coalesce(median(known) OVER (PARTITION BY modified_rubrics, city), median)
               AS rubric_city_median,
           count(known) OVER (PARTITION BY key) > 0 AS key_is_seen,
           coalesce(median(known) OVER (PARTITION BY key), median) AS key_median
    FROM pooled
),
by_model AS (
    UNPIVOT scored ON mean, median, mode, city_mean, rubric_city_median, key_median
    INTO NAME model VALUE prediction
)"""

MODEL_COMPARISON = f"""
WITH {_PREDICTIONS_CTE},
per_bill AS (
    SELECT model, split, count(*) AS rows, sum((prediction - average_bill) ** 2) AS squares,
           CASE WHEN model NOT LIKE '%mean'
                THEN count(*) FILTER (prediction = average_bill) END AS hits
    FROM by_model WHERE model <> 'median' GROUP BY model, split, average_bill
)
SELECT model, split, CAST(sum(rows) AS BIGINT) AS n, sqrt(sum(squares) / sum(rows)) AS rmse,
       sum(hits) / sum(rows) AS accuracy, avg(hits / rows) AS balanced_accuracy
FROM per_bill GROUP BY model, split
"""

KEY_MEDIAN_SUBMISSION = f"""
WITH {_PREDICTIONS_CTE}
SELECT org_id, row_number() OVER (ORDER BY org_id) AS line_no,
       CASE WHEN key_is_seen THEN key ELSE 'other' END AS modified_features,
       key_median AS prediction
FROM scored WHERE split = 'test'
"""

BASELINE_PREDICTIONS = f"""
WITH {_PREDICTIONS_CTE}
SELECT org_id, split, mean AS mean_prediction, mode AS mode_prediction,
       round_even(median, 0) AS median_prediction, city_mean AS city_mean_prediction
FROM scored
"""

RUBRIC_CITY_PREDICTIONS = f"""
WITH {_PREDICTIONS_CTE}
SELECT org_id, split, modified_rubrics, rubric_city_median AS prediction FROM scored
"""

PER_CLASS_HITS = f"""
WITH {_PREDICTIONS_CTE}
SELECT average_bill, count(*) AS n, count(*) FILTER (rubric_city_median = average_bill) AS hits,
       hits / n AS recall
FROM scored WHERE split = 'test' GROUP BY average_bill
"""

REGRESSION_ERRORS = f"""
WITH {_PREDICTIONS_CTE},
errors AS (
    SELECT model, average_bill, prediction - average_bill AS miss, greatest(miss, 0) AS excess
    FROM by_model WHERE split = 'test' AND model IN ('mean', 'median', 'city_mean')
)
SELECT model, count(*) AS n, avg(miss ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       avg(abs(miss / nullif(average_bill, 0))) AS mape,
       avg(excess ** 2) AS over_mse, avg(excess) AS over_mae
FROM errors GROUP BY model
"""

MULTI_HOT_MATRIX = f"""
WITH {_SPLIT_CTE},
codes AS (
    SELECT org_id, split, 0 AS bag, 'rubric:' || unnest({words("rubrics_id")}) AS col_name
    FROM venues
    UNION SELECT org_id, split, 1, 'feature:' || unnest({words("features_id")}) FROM venues
),
known AS (
    SELECT col_name, 1 + row_number() OVER (ORDER BY bag, col_name) AS col_index
    FROM codes WHERE split = 'train' GROUP BY bag, col_name
),
cells AS (
    SELECT org_id, 0 AS col_index, split, 'city' AS col_name, CAST(city = 'msk' AS DOUBLE) AS value
    FROM venues
    UNION ALL SELECT org_id, 1, split, 'rating', rating FROM venues
    UNION ALL SELECT org_id, col_index, split, col_name, 1 FROM codes JOIN known USING (col_name)
    UNION ALL SELECT org_id, (SELECT 2 + count(*) FROM known), split, 'feature_other', count(*)
    FROM codes ANTI JOIN known USING (col_name) WHERE bag = 1 GROUP BY org_id, split
)
SELECT * REPLACE (CAST(col_index AS INTEGER) AS col_index)
FROM cells WHERE value <> 0 AND NOT isnan(value)
"""

CROSS_VALIDATION = f"""
WITH {CLEAN_VENUES_CTE},
dealt AS (
    SELECT *, (row_number() OVER (PARTITION BY average_bill ORDER BY md5('42:' || org_id)) - 1) % 5
              AS own_fold
    FROM clean
),
pooled AS (
    SELECT *, CASE WHEN own_fold <> fold THEN average_bill END AS known,
           CASE WHEN count(known) OVER (PARTITION BY fold, rubrics_id) >= 100
                THEN rubrics_id END AS frequent
    FROM (SELECT *, CAST(unnest(range(5)) AS INTEGER) AS fold FROM dealt)
),
scored AS (
    SELECT *, coalesce(median(known) OVER (PARTITION BY fold, coalesce(frequent, 'other'), city),
                       median(known) OVER (PARTITION BY fold)) AS prediction
    FROM pooled
),
per_bill AS (
    SELECT fold, count(*) AS rows, sum((prediction - average_bill) ** 2) AS squares,
           count(*) FILTER (prediction = average_bill) AS hits
    FROM scored WHERE own_fold = fold GROUP BY fold, average_bill
),
training AS (
    SELECT fold, count(known) AS n_train, count(DISTINCT frequent) AS n_frequent
    FROM pooled GROUP BY fold
)
SELECT fold, n_train, CAST(sum(rows) AS BIGINT) AS n_held_out, n_frequent,
       sqrt(sum(squares) / sum(rows)) AS rmse, sum(hits) / sum(rows) AS accuracy,
       avg(hits / rows) AS balanced_accuracy
FROM per_bill JOIN training USING (fold) WHERE n_train > 0 GROUP BY fold, n_train, n_frequent
"""
