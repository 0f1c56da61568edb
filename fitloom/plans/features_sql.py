"""DuckDB SQL equivalents of the general feature engineering queries."""

from fitloom.plans.common_sql import tokens
from fitloom.plans.features import PROFILED_TABLES, STOP_WORDS


def _missing_profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, cid AS position,
       (SELECT count(*) FROM {table}) AS n_rows, n_missing
FROM (
    UNPIVOT (
        SELECT count(CASE WHEN COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) IN ('FLOAT', 'DOUBLE')
                           AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan' THEN 1 END)
        FROM {table}
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
) JOIN pragma_table_info('{table}') ON name = column_name
"""


MISSING_PROFILE = "UNION ALL".join(map(_missing_profile_sql, PROFILED_TABLES))

DOCUMENT_TOKENS = f"""
SELECT doc_id, tokens, [term FOR term IN tokens IF term NOT IN {STOP_WORDS}] AS content_tokens
FROM (SELECT doc_id, {tokens("text")} AS tokens FROM documents)
"""

DOCUMENT_TFIDF = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS n
    FROM (SELECT doc_id, unnest({tokens("text")}) AS term FROM documents) GROUP BY ALL
),
frequent AS (
    SELECT term, ln((SELECT 1 + count(*) FROM documents) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000
),
vocabulary AS (
    SELECT *, CAST(rank() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index FROM frequent
)
SELECT doc_id, term, term_index,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
FROM counts JOIN vocabulary USING (term)
"""

ALIGNED_BLOCKS = """
SELECT row_id, n_chars, quality, toxic, embedding,
       CAST(list_count([in_documents, in_labels, in_embeddings]) AS INTEGER) AS n_blocks
FROM (SELECT doc_id AS row_id, n_chars, 1 AS in_documents FROM documents)
FULL JOIN (SELECT doc_id AS row_id, quality, toxic, 1 AS in_labels FROM labels) USING (row_id)
FULL JOIN (SELECT vec_id AS row_id, embedding, 1 AS in_embeddings FROM embeddings) USING (row_id)
"""

SPARSE_ROWS = """
WITH cells AS (
    SELECT l_orderkey AS row_id, l_partkey AS col, sum(l_quantity) AS value
    FROM lineitem WHERE l_partkey >= 0 AND isfinite(l_quantity) GROUP BY ALL
)
SELECT row_id, (SELECT max(col) + 1 FROM cells) AS size, list(col ORDER BY col) AS col_indices,
       list(value ORDER BY col) AS cell_values
FROM cells GROUP BY row_id
"""

VECTOR_PAIRS = """
SELECT vec_id, [[embedding[i], embedding[i + half]] FOR i IN range(1, half + 1)] AS pairs
FROM (SELECT *, len(embedding) // 2 AS half FROM embeddings)
"""
