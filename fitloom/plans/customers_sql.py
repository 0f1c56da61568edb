"""DuckDB SQL equivalents of the customer profiling and preprocessing queries."""

from fitloom.plans.common_sql import parse_number

_FEATURE_COLUMNS = """f_age, f_income, f_balance, f_debt_ratio, f_tenure, f_visits, f_spend, f_grade,
    f_bonus, f_active, f_postcode, f_region, f_segment, f_channel, f_device, f_note"""

_COLUMN_KINDS_CTE = f"""
cells AS (
    SELECT row_no, src, target, column_name, coalesce(cell, 'nan') AS category,
           {parse_number("cell")} AS number, CASE WHEN isfinite(number) THEN number END AS finite
    FROM customer_profiles UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_FEATURE_COLUMNS}))
),
kinds AS (
    SELECT column_name, count(row_no) AS n_rows, count(number) AS n_parsed,
           count(number) - count(finite) AS n_infinite,
           CASE WHEN n_rows > 0 AND 10 * n_parsed >= 9 * n_rows
                THEN 'numeric' ELSE 'categorical' END AS kind,
           median(finite) AS median
    FROM (SELECT unnest(regexp_extract_all('{_FEATURE_COLUMNS}', '[a-z_]+')) AS column_name)
    LEFT JOIN (FROM cells WHERE src = 'train') USING (column_name) GROUP BY column_name
)"""

COLUMN_KINDS = f"WITH {_COLUMN_KINDS_CTE} SELECT * EXCLUDE (median) FROM kinds"

PREPROCESSED_TABLE = f"""
WITH {_COLUMN_KINDS_CTE},
codes AS (
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM cells WHERE src = 'train' GROUP BY column_name, category
),
converted AS (
    SELECT row_no, src, target, column_name,
           if(kind = 'numeric', coalesce(finite, median), coalesce(code, -1)) AS value
    FROM cells JOIN kinds USING (column_name) LEFT JOIN codes USING (column_name, category)
)
SELECT row_no, src, {_FEATURE_COLUMNS}, target
FROM (PIVOT converted ON column_name IN ({_FEATURE_COLUMNS}) USING max(value))
"""

IMPUTED_MONEY = f"""
WITH parsed AS (
    SELECT row_no, src, {parse_number("COLUMNS('^f_(income|balance|debt_ratio)$')")} AS '\\1'
    FROM customer_profiles
),
finite AS (
    SELECT row_no, src, nullif(nullif(COLUMNS('income|balance|debt_ratio'), 'inf'), '-inf') AS '\\0'
    FROM parsed
)
SELECT row_no, src, coalesce(income, median(income) OVER file) AS f_income,
       coalesce(balance, median(balance) OVER file) AS f_balance,
       coalesce(debt_ratio, median(debt_ratio) OVER file) AS f_debt_ratio,
       CAST(3 - list_count([income, balance, debt_ratio]) AS INTEGER) AS n_imputed
FROM finite WINDOW file AS (PARTITION BY src)
"""

CLASS_BALANCE = """
WITH classes AS (
    SELECT target, count(*) AS n FROM customer_profiles
    WHERE src = 'train' AND target IS NOT NULL GROUP BY target
)
SELECT target, n, n / sum(n) OVER () AS share,
       CASE WHEN target = 1 THEN coalesce(sum(n) FILTER (target = 0) OVER (), 0) / n
            ELSE 1 END AS weight
FROM classes
"""

HEAD_ROWS = """
SELECT src, CAST(row_number() OVER (PARTITION BY src ORDER BY row_no) - 1 AS INTEGER) AS position,
       * EXCLUDE (src)
FROM customer_profiles QUALIFY position < 5
"""

ROW_IDS = """
SELECT row_no, customer_id AS id_from_column,
       row_number() OVER (ORDER BY row_no) - 1 AS id_from_position
FROM customer_profiles WHERE src = 'test'
"""
