"""DuckDB SQL equivalents of the passenger ingestion, encoding and baseline queries."""

from fitloom.plans.common_sql import nan_to_null

CSV_ROUND_TRIP = f"""
SELECT passenger_id, nullif(src, '') AS src, survived, pclass, nullif(full_name, '') AS full_name,
       nullif(sex, '') AS sex, {nan_to_null("age")} AS age, sib_sp, parch,
       nullif(ticket, '') AS ticket, {nan_to_null("fare")} AS fare,
       nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
FROM passengers
"""

ORDINAL_CODES = """
WITH cells AS (
    SELECT passenger_id, src, name || '_code' AS name, coalesce(cell, 'nan') AS category
    FROM passengers
    UNPIVOT INCLUDE NULLS (cell FOR name IN (full_name, sex, ticket, cabin, embarked))
),
codes AS (
    SELECT name, category, row_number() OVER (PARTITION BY name ORDER BY category) - 1 AS code
    FROM cells WHERE src = 'train' GROUP BY name, category
),
coded AS (
    SELECT passenger_id, src, name, coalesce(code, -1) AS code
    FROM cells LEFT JOIN codes USING (name, category)
)
PIVOT coded ON name IN (full_name_code, sex_code, ticket_code, cabin_code, embarked_code)
USING max(code)
"""

BASELINE_SUBMISSIONS = """
WITH records AS (
    SELECT row_number() OVER (ORDER BY passenger_id) AS record_no, passenger_id, full_name,
           CAST(sex IS NOT DISTINCT FROM 'female' AS INTEGER) AS survived
    FROM passengers WHERE src = 'test'
)
SELECT unnest(['passenger_id', 'full_name', 'position']) AS id_source, record_no,
       unnest([CAST(passenger_id AS VARCHAR), nullif(full_name, ''),
               CAST(record_no - 1 AS VARCHAR)]) AS submission_id,
       survived
FROM records
"""
