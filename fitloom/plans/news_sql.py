"""DuckDB SQL equivalents of the news cleaning and summary queries."""

from fitloom.plans.common_sql import WHITESPACE_CHARS

_DEDUPLICATED_CTE = """
articles AS (
    SELECT min(row_no) AS row_no, coalesce(title, '') AS title, coalesce(news_url, '') AS news_url,
           coalesce(source_domain, 'unknown') AS source_domain, tweet_num, is_real
    FROM news_articles GROUP BY ALL
),
clean AS (FROM articles WHERE is_real IS NOT NULL)"""


def _with_domain(table: str) -> str:
    return rf"""(
    SELECT *, regexp_replace(coalesce(source_domain, ''), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')
               AS bare,
           CASE WHEN regexp_matches(bare, '^https?://')
                THEN regexp_extract(bare, 'https?://(?:www\.)?([^/:{WHITESPACE_CHARS}]+)', 1) END AS host,
           CASE WHEN bare = '' THEN 'unknown'
                ELSE lower(regexp_extract(coalesce(nullif(host, ''), bare), '^[^:/?#]*'))
           END AS clean_domain
    FROM {table}
)"""


CLEAN_ARTICLES = f"WITH {_DEDUPLICATED_CTE} FROM clean"

DOMAINS = f"SELECT row_no, clean_domain FROM {_with_domain('news_articles')}"

MODEL_INPUTS = f"""
WITH {_DEDUPLICATED_CTE}
SELECT row_no, clean_domain, dense_rank() OVER (ORDER BY clean_domain) - 1 AS domain_code,
       (tweet_num - avg(tweet_num) OVER ()) / coalesce(nullif(stddev_pop(tweet_num) OVER (), 0), 1)
           AS tweet_scaled,
       is_real
FROM {_with_domain("clean")}
"""

CORPUS_SUMMARY = f"""
WITH {_DEDUPLICATED_CTE}
SELECT count(*) AS n_articles, count(*) FILTER (is_real = 0) AS n_fake, avg(is_real) AS real_share,
       count(DISTINCT clean_domain) AS n_domains
FROM {_with_domain("clean")}
"""

TOP_SOURCES = f"""
WITH {_DEDUPLICATED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source_domain) AS INTEGER) AS place,
       source_domain, count(*) AS n
FROM articles GROUP BY source_domain QUALIFY place <= 5
"""
