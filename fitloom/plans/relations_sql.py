"""DuckDB SQL equivalents of the feature extraction queries for entity-tagged sentences."""

from fitloom.plans.common_sql import tokens, words

_ENTITY_PAIR_PATTERN = (
    r"(?s)^(.*?)<(e\d+)>([^\n]*?)</e\d+>(.*?)<(e\d+)>([^\n]*?)</e\d+>(.*)$"
)

_PARSED_CTE = rf"""
valid AS (
    SELECT row_no, src,
           CASE WHEN len(regexp_extract_all(text, '<e\d+>')) = 2
                 AND regexp_matches(text, '{_ENTITY_PAIR_PATTERN}') THEN text ELSE '' END AS text
    FROM tagged_sentences
),
parsed AS (
    SELECT *, unnest(regexp_extract(text, '{_ENTITY_PAIR_PATTERN}', [
        'context_before', 'tag1', 'entity1', 'context_between', 'tag2', 'entity2', 'context_after'
    ]))
    FROM valid
)"""

ENTITY_FEATURES = f"""
WITH {_PARSED_CTE},
joined AS (
    SELECT *, lower(concat_ws(' ', context_before, context_between, context_after)) AS around
    FROM parsed
)
SELECT row_no, entity1, entity2, tag1, tag2, context_before, context_between, context_after,
       CAST(length(text) AS INTEGER) AS sentence_length,
       CAST(len({words("text")}) AS INTEGER) AS num_words,
       CAST(regexp_matches(around, 'в|на|к|с|у|из|от|по|за|до') AS INTEGER) AS has_preposition,
       CAST(regexp_matches(around, 'и|а|но|или|да|же|тоже|также') AS INTEGER) AS has_conjunction
FROM joined
"""

FIELD_TFIDF = f"""
WITH {_PARSED_CTE},
fields AS (
    UNPIVOT parsed ON entity1, entity2, context_before, context_between, context_after
    INTO NAME field VALUE content
),
counts AS (
    SELECT row_no, src, field, term, count(*) AS n
    FROM (SELECT row_no, src, field, unnest({tokens("content")}) AS term FROM fields) GROUP BY ALL
),
frequent AS (
    SELECT field, term,
           ln((SELECT 1 + count(*) FROM valid WHERE src = 'train') / (1 + count(*))) + 1 AS idf
    FROM counts WHERE src = 'train' GROUP BY field, term
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY sum(n) DESC, term) <= 500
),
vocabulary AS (
    SELECT *, CAST(rank() OVER (PARTITION BY field ORDER BY term) - 1 AS INTEGER) AS term_index
    FROM frequent
)
SELECT row_no, field, term, term_index,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY row_no, field)) AS weight
FROM counts JOIN vocabulary USING (field, term)
"""

STRATIFIED_SPLIT = """
WITH labelled AS (FROM tagged_sentences WHERE src = 'train' AND label IS NOT NULL),
classes AS (
    SELECT label, count(*) AS n, sum(count(*)) OVER () AS total, (total + 4) // 5 AS wanted,
           n * wanted // total AS whole
    FROM labelled GROUP BY label
),
quotas AS (
    SELECT label, n, whole + CAST(
        row_number() OVER (ORDER BY n * wanted % total DESC, label)
        <= wanted - sum(whole) OVER () AS INTEGER) AS quota
    FROM classes
)
SELECT row_no, label, n AS class_rows, CAST(quota AS BIGINT) AS class_held_out,
       CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5('42:' || row_no)) <= quota
            THEN 'val' ELSE 'train' END AS split
FROM labelled JOIN quotas USING (label)
"""

ONE_HOT_LABELS = """
WITH indexed AS (
    SELECT row_no, label, CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index,
           count(DISTINCT label) OVER () AS n_classes
    FROM tagged_sentences WHERE label IS NOT NULL
)
SELECT row_no, label, class_index,
       [CAST(place = class_index AS INTEGER) FOR place IN range(n_classes)] AS one_hot
FROM indexed
"""

TSV_ROUND_TRIP = """
SELECT row_no, src, nullif(text, '') AS text,
       CASE WHEN src = 'train' THEN nullif(remark, '') END AS remark,
       CASE WHEN src = 'train' THEN nullif(label, '') END AS label
FROM tagged_sentences WHERE src IN ('train', 'test')
"""
