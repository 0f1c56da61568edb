"""Test exact deduplication against a pure-Python reference on synthetic data."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import substring

from fitloom.llm import queries, queries_sql
from fitloom.llm.exact_dedup import drop_exact_duplicates, exact_groups, sha256
from tests.llm.made_up_texts import assert_extra_columns_preserved, documents
from tests.support import assert_matches_sql, assert_rows_equal, get_sample_dir

LONG_TEXT = "word " * 200_000
TEXTS = ["a b", "a \t\r\n b", " a b", "a\u00a0b", "A b", None, "", " ", "\v\f"]
ROWS = [
    *enumerate([*TEXTS, LONG_TEXT, LONG_TEXT + "x", LONG_TEXT], start=-2),
    *[(100 + i, "hot  text") for i in range(300)],
    (50, "twice"),
    (50, "twice"),
    (50, "same id"),
    (None, "a b"),
    (None, "no id"),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for content, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("digits", [64, 1], ids=["whole digests", "colliding digests"])
def test_exact_groups_match_brute_force(spark, as_if_large, digits):
    def hash_prefix(content):
        return substring(sha256(content), 1, digits)

    expected = [(*row[:-1], row[-1][:digits]) for row in brute_force_dedup(ROWS)]
    assert digits == 64 or len({row[-1] for row in expected}) < len(
        {row[1:3] for row in expected}
    )
    assert_rows_equal(
        exact_groups(documents(spark, ROWS, 5), salts=2, digest=hash_prefix), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(2, "a  b"), (2, "a  b"), (3, "a b"), (1, None), (4, ""), (None, "a b")]
    actual = drop_exact_duplicates(documents(spark, rows)).collect()
    assert_rows_equal(
        [row[:2] for row in actual], [(2, "a  b"), (1, None), (None, "a b")]
    )
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(exact_groups(documents(spark, [])), [])


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    result = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result, data_dir, queries_sql.EXACT_DUPLICATES)
