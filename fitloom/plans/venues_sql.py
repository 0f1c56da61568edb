"""DuckDB SQL implementations of the venue statistics."""

from fitloom.plans.common_sql import words

CLEAN_VENUES_CTE = """
clean AS (
    SELECT org_id, average_bill, rating, coalesce(city, '') AS city,
           coalesce(rubrics_id, '') AS rubrics_id, coalesce(features_id, '') AS features_id
    FROM organisations WHERE isfinite(average_bill) AND average_bill <= 2500
)"""

_VENUE_TYPES_CTE = f"""{CLEAN_VENUES_CTE},
typed AS (
    SELECT DISTINCT org_id, city, average_bill, rubric_name
    FROM (SELECT *, unnest({words("rubrics_id")}) AS rubric_id FROM clean)
    JOIN rubrics USING (rubric_id)
    WHERE rubric_name IS NOT NULL
)"""

CODE_NAMES = f"""
WITH coded AS (
    SELECT org_id, {words("rubrics_id")} AS rubric_codes, {words("features_id")} AS feature_codes,
           (SELECT map(list(rubric_id), list(rubric_name)) FROM rubrics) AS rubric_map,
           (SELECT map(list(feature_id), list(feature_name)) FROM venue_features) AS feature_map
    FROM organisations
)
SELECT org_id, rubric_codes, [rubric_map[code] FOR code IN rubric_codes] AS rubric_names,
       feature_codes, [feature_map[code] FOR code IN feature_codes] AS feature_names
FROM coded
"""

BILL_HISTOGRAM = """
SELECT CASE WHEN isfinite(average_bill) THEN 500 * floor(average_bill / 500) END AS bin_start,
       count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (isfinite(average_bill) AND average_bill <= 2500) AS n_kept
FROM organisations GROUP BY 1
"""

GROUP_MEANS_AND_MEDIANS = f"""
WITH {_VENUE_TYPES_CTE},
members AS (
    SELECT 'all' AS dimension, '' AS group_name, average_bill FROM clean
    UNION ALL SELECT 'city', city, average_bill FROM clean
    UNION ALL SELECT 'rubric', rubric_name, average_bill FROM typed
)
SELECT dimension, group_name, count(*) AS n, avg(average_bill) AS mean_bill,
       median(average_bill) AS median_bill
FROM members GROUP BY ALL
"""

MODE_BY_RUBRICS = f"""
WITH {CLEAN_VENUES_CTE},
counts AS (SELECT rubrics_id, average_bill, count(*) AS n FROM clean GROUP BY ALL)
SELECT rubrics_id, CAST(sum(n) AS BIGINT) AS n,
       first(average_bill ORDER BY n DESC, average_bill) AS mode_bill, max(n) AS mode_count
FROM counts GROUP BY rubrics_id
"""

CAFE_BILL_GAP = f"""
WITH {_VENUE_TYPES_CTE},
cities AS (
    SELECT count(*) FILTER (city = 'msk') AS n_msk,
           avg(average_bill) FILTER (city = 'msk') AS mean_msk,
           count(*) FILTER (city = 'spb') AS n_spb,
           avg(average_bill) FILTER (city = 'spb') AS mean_spb
    FROM typed WHERE rubric_name = 'cafe'
)
SELECT *, CAST(round_even(mean_msk - mean_spb, 0) AS BIGINT) AS gap FROM cities
"""

RATING_CORRELATION = f"""
WITH {CLEAN_VENUES_CTE}
SELECT count(*) AS n, nullif(corr(average_bill, rating), 'nan') AS correlation
FROM clean WHERE isfinite(rating)
"""

RATING_BOX_STATISTICS = f"""
WITH {CLEAN_VENUES_CTE},
boxed AS (
    SELECT average_bill, rating, quantile_cont(rating, 0.25) OVER bill AS q1,
           median(rating) OVER bill AS median, quantile_cont(rating, 0.75) OVER bill AS q3
    FROM clean WHERE isfinite(rating) WINDOW bill AS (PARTITION BY average_bill)
),
fenced AS (
    SELECT *, 1.5 * (q3 - q1) + 1e-9 AS reach, rating BETWEEN q1 - reach AND q3 + reach AS inside
    FROM boxed
)
SELECT average_bill, count(*) AS n, q1, median, q3, min(rating) FILTER (inside) AS whisker_low,
       max(rating) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""
