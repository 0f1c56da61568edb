"""Tests for stratified splits, shuffling and batching."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from fitloom.operators import sampling
from fitloom.plans.news import news_epoch_batches
from tests.support import get_sample_dir

HOLDOUT_FRACTIONS = {"test": 0.15, "val": 0.1765}


def split_by_sorting(rows, holdouts):
    labels = sorted(
        {label for _, label in rows}, key=lambda label: (label is not None, label)
    )
    strata = [
        sorted(
            (row_id for row_id, row_label in rows if row_label == label),
            key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest(),
        )
        for label in labels
    ]
    splits = {row_id: "train" for row_id, _ in rows}
    for split_name, fraction in holdouts.items():
        quotas = sampling.allocate_holdout(
            [len(stratum) for stratum in strata], fraction
        )
        for stratum, quota in zip(strata, quotas):
            splits |= dict.fromkeys(stratum[:quota], split_name)
            del stratum[:quota]
    return splits


def test_holdout_allocation_matches_known_values():
    assert sampling.allocate_holdout([7, 4], 0.2) == [2, 1]
    assert sampling.allocate_holdout([1, 1, 1], 0.2) == [1, 0, 0]
    assert sampling.holdout_size(100, 0.07) == 7


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 10**12), min_size=1), st.sampled_from([0, 0.1765, 0.33, 1])
)
def test_quotas_sum_to_holdout_size_and_are_proportional(sizes, fraction):
    quotas = sampling.allocate_holdout(sizes, fraction)
    total = sum(sizes)
    assert sum(quotas) == sampling.holdout_size(total, fraction)
    assert all(
        abs(quota * total - n * sum(quotas)) < total for quota, n in zip(quotas, sizes)
    )


@pytest.mark.parametrize(
    ("constant", "value"),
    [("FEW_CLASSES", 128), ("_DIGITS_PER_PASS", 1), ("FEW_CLASSES", 3)],
    ids=["two passes", "more passes", "many classes"],
)
def test_split_holds_out_lowest_hashes_per_class(
    spark, as_if_large, monkeypatch, constant, value
):
    monkeypatch.setattr(sampling, constant, value)
    row_id = col("id")
    label = (
        when(row_id < 4, row_id + 10).when(row_id % 10 < 8, 0).when(row_id % 10 == 8, 1)
    )
    df = spark.range(9000).withColumn("label", label).repartition(3)
    split_df = sampling.stratified_split(df, "label", "id", HOLDOUT_FRACTIONS)
    assert split_df.columns == ["id", "label", "split"]
    actual = dict(split_df.select("id", "split").collect())
    assert actual == split_by_sorting(df.collect(), HOLDOUT_FRACTIONS)
    assert Counter(actual.values()) == {"test": 1350, "val": 1351, "train": 6299}


def test_split_rejects_out_of_range_fractions(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stratified_split(spark.range(3), "id", "id", {"test": 20})


def is_uncorrelated(x, y):
    return abs(np.corrcoef(x, y)[0, 1]) < 4 / np.sqrt(len(x))


def test_training_batches_are_reshuffled_each_epoch(spark):
    batches = (
        news_epoch_batches(spark, get_sample_dir("sf0.001"))
        .toPandas()
        .sort_values("row_no")
    )
    orderings = [np.arange(len(batches) // 3)]
    for _, epoch_pdf in batches.groupby("epoch"):
        assert sorted(epoch_pdf.position) == orderings[0].tolist()
        assert (epoch_pdf.eval_batch == orderings[0] // 32).all()
        assert (epoch_pdf.train_batch == epoch_pdf.position // 32).all()
        assert all(
            is_uncorrelated(epoch_pdf.position, previous) for previous in orderings
        )
        orderings.append(epoch_pdf.position)
    assert len(orderings) == 4
