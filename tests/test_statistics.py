"""Check statistics and estimates that have no SQL equivalent against brute-force results."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fitloom.operators import metrics, statistics
from fitloom.operators.cleaning import impute_group_medians
from fitloom.operators.profiling import approximate_category_counts
from fitloom.plans import venues
from tests.support import assert_rows_equal


def rank_sum_test(sample_a, sample_b):
    counts_a = Counter(sample_a)
    counts_b = Counter(sample_b)
    u = sum(
        freq_a * freq_b * ((a > b) + (a == b) / 2)
        for a, freq_a in counts_a.items()
        for b, freq_b in counts_b.items()
    )
    n = len(sample_a) + len(sample_b)
    num_pairs = len(sample_a) * len(sample_b)
    tie_term = sum(t**3 - t for t in (counts_a + counts_b).values())
    stddev = math.sqrt(num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1))))
    p_value = min(
        1.0, math.erfc((abs(u - num_pairs / 2) - 0.5) / stddev / math.sqrt(2))
    )
    return len(sample_a), len(sample_b), u, (u - num_pairs / 2) / stddev, p_value


def test_mann_whitney_p_value_underflows_to_zero(spark):
    separated_df = spark.range(2).withColumn("rows", lit(10**10))
    result = statistics.mann_whitney(
        separated_df, [], "id", col("id") == 1, "rows"
    ).first()
    assert (result.u, result.p_value) == (1e20, 0.0)


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(5).withColumn("other", lit(0.1))
    assert_rows_equal(statistics.correlation(df, "id", "other"), [(5, None)])


def test_classification_metrics_match_hand_computed_values(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], ["label", "score"]
    )
    assert_rows_equal(metrics.roc_auc(scored_df, [], "label", "score"), [(2, 2, 0.875)])
    assert_rows_equal(
        metrics.approximate_roc_auc(scored_df, [], "label", "score", bins=1),
        [(2, 2, 0.875)],
    )
    predictions_df = spark.createDataFrame(
        list(zip("aabc", "abbb")), ["truth", "guess"]
    )
    summary_df = metrics.classification_summary(predictions_df, [], "truth", "guess")
    assert_rows_equal(summary_df, [(4, 0.5, 0.5, 7 / 18)])


def test_imputes_global_median_without_group_keys(spark):
    df = spark.createDataFrame([("1,5",), ("2,5",), ("inf",)], ["a.b"])
    assert_rows_equal(
        impute_group_medians(df, ["a.b"], []), [(1.5, 0), (2.5, 0), (2.0, 1)]
    )


def test_approximate_category_counts_ignore_order_partitioning_and_duplicates(spark):
    base_df = spark.range(30_000, numPartitions=1)
    variants = [
        base_df,
        spark.range(29_999, -1, -1, 1),
        base_df.union(base_df).repartition(3),
    ]
    estimates = {approximate_category_counts(df, ["id"]).first()[-1] for df in variants}
    assert list(estimates) == [pytest.approx(30_000, rel=0.03)]
