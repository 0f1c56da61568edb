"""Test column expressions against hand-computed results."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, floor

from fitloom.functions import numbers, scores, text, vectors
from fitloom.operators.cleaning import with_finite_numbers
from fitloom.operators.profiling import column_kinds
from tests.support import get_physical_plan


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_parse_number(spark):
    cases = {
        "1,5": 1.5,
        " 5. ": 5.0,
        "-.5E1": -5.0,
        "+Inf": math.inf,
        "1e999": math.inf,
    }
    cases |= dict.fromkeys(
        [None, "", "nan", "12F", "0x1p3", "1 200", "1,234.5", "1\n", "e5"]
    )
    assert apply_column_function(spark, numbers.parse_number, cases) == list(
        cases.values()
    )


def test_numeric_columns_skip_parsing_and_match_string_columns(spark):
    doubles = [0.1, -0.0, 5e-324, 1.7e308, math.inf, -math.inf, math.nan, None]
    integers = [0, -7, 2**53 + 1, 2**53 + 3, 2**63 - 1, -(2**63), 12, None]
    numeric_df = spark.createDataFrame(zip(doubles, integers), "a double, b long")
    string_df = numeric_df.select(col("a").cast("string"), col("b").cast("string"))
    for transform in (with_finite_numbers, column_kinds):
        direct_df = transform(numeric_df, numeric_df.columns)
        parsed_df = transform(string_df, numeric_df.columns)
        assert "RLIKE" in get_physical_plan(
            parsed_df
        ) and "RLIKE" not in get_physical_plan(direct_df)
        assert direct_df.collect() == parsed_df.collect()


def test_extract_domain(spark):
    cases = {
        None: "unknown",
        " \t\xa0": "unknown",
        "https://www.Example.com:8080/a?b#c": "example.com",
        "http://example.com?x=1": "example.com",
        "www.Example.com/a": "www.example.com",
        "https://WWW.example.com": "www.example.com",
        "https://a.example\xa0b": "a.example",
        "HTTP://example.com": "http",
        "http://": "http",
        "/path": "",
    }
    assert apply_column_function(spark, text.extract_domain, cases) == list(
        cases.values()
    )


def test_words_matches_python_whitespace_split(spark):
    input_text = "".join(f"{chr(code)}x" for code in range(0x3100) if code != 0)
    assert apply_column_function(spark, text.words, [input_text, None]) == [
        input_text.split(),
        [],
    ]


def test_tokens(spark):
    actual = apply_column_function(
        spark, text.tokens, ["A Été_1, b-52s' ВОДА ½¼", None]
    )
    assert actual == [["été_1", "52s", "вода", "½¼"], []]


def test_prediction_ties_resolve_to_lower_class(spark):
    assert apply_column_function(spark, scores.decide, [0.5, 0.500001], "double") == [
        0,
        1,
    ]
    assert apply_column_function(
        spark, scores.argmax, [[0.2, 0.4, 0.4]], "array<double>"
    ) == [1]


def test_hashed_uniform_is_uniformly_distributed(spark):
    uniform_col = numbers.hashed_uniform(-2.0, 2.0, col("id"))
    counts = dict(spark.range(4000).groupBy(floor(uniform_col)).count().collect())
    assert set(counts) == {-2, -1, 0, 1}
    assert all(900 < count < 1100 for count in counts.values())


def test_zip_vectors_raises_on_length_mismatch(spark):
    with pytest.raises(PySparkException, match="differ in length"):
        spark.range(1).select(
            vectors.zip_vectors(array("id"), array("id", "id"))
        ).collect()


def test_sparse_entries_round_trip_through_mllib_vectors(spark):
    entries = [[(1, 0.1), (4, -2.0)], None]
    actual = apply_column_function(
        spark,
        lambda c: vectors.entries_to_vector(c, 5),
        entries,
        vectors.SPARSE_ENTRIES_TYPE,
    )
    assert actual == [Vectors.sparse(5, {1: 0.1, 4: -2.0}), Vectors.sparse(5, {})]
    df = spark.createDataFrame([(actual[0],), (Vectors.dense(3.0, 4.0),)], ["vector"])
    entry_rows = df.select(vectors.vector_to_entries(col("vector"))).collect()
    assert [row[0] for row in entry_rows] == [entries[0], [(0, 3.0), (1, 4.0)]]
