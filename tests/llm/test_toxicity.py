"""Test the string kernel and the toxicity classifier. All test sentences are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from fitloom.llm import queries
from fitloom.llm.rows import bounded_sample
from fitloom.llm.string_kernel import SubsequenceKernel, fit_kernel_machine
from fitloom.llm.toxicity import ToxicityLearner, ToxicityModel
from tests.llm.made_up_texts import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_sample_dir

INSULTS = ["blockhead", "nitwit", "scoundrel"]
KERNEL = SubsequenceKernel()


def reference_kernel(left, right):
    def extract_features(string):
        padded, weights = f"^{string}$", Counter()
        for indices in combinations(range(len(padded)), KERNEL.length):
            weights[tuple(padded[i] for i in indices)] += KERNEL.decay ** (
                indices[-1] - indices[0]
            )
        return weights

    def dot(x, y):
        return sum(weight * y[subsequence] for subsequence, weight in x.items())

    left_vec = extract_features(left)
    right_vec = extract_features(right)
    return dot(left_vec, right_vec) / math.sqrt(
        dot(left_vec, left_vec) * dot(right_vec, right_vec)
    )


def test_kernel_sums_over_all_shared_subsequences():
    strings = ["a", "cat", "cart", "banana", "ananas", "straße", "aaaaaaa"]
    expected = [
        [reference_kernel(left, right) for right in strings] for left in strings
    ]
    np.testing.assert_allclose(
        KERNEL.similarities(strings, strings), expected, atol=1e-6
    )


def test_kernel_machine_is_exact_when_all_strings_are_landmarks():
    strings = ["cat", "cart", "chat", "dog", "dig", "car"]
    labels = np.array([1, 1, 1, -1, -1, -1])
    coefficients, bias = fit_kernel_machine(
        KERNEL, strings, strings, labels, np.full(6, 5.0)
    )
    margins = KERNEL.project(strings, KERNEL.combine(strings, coefficients)) + bias
    optimal_coefficients = 5.0 * labels * np.maximum(1 - labels * margins, 0)
    np.testing.assert_allclose(coefficients, optimal_coefficients, atol=1e-3)


@pytest.fixture(scope="module")
def sentences(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, 12), 0) for _ in range(300)]
    rows += [
        (f"{generate_text(rng, 5)} {insult} {generate_text(rng, 6)}", 1)
        for insult in INSULTS * 20
    ]
    rows += [
        (None, 1),
        ("", 0),
        ("nitwit", None),
        ("nitwit nitwit", 7),
        *[rows[0]] * 200,
    ]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_handles_obfuscated_insults_and_edge_case_rows(spark, sentences, tmp_path):
    ToxicityLearner().fit(sentences).save(str(tmp_path))
    model = ToxicityModel.load(str(tmp_path))
    rng = random.Random(1)
    toxic = ["NITWIT!!", "ba n i t w i t", "s.c.o.u.n.d.r.e.l", "blocxkhead", "nittwit"]
    toxic += [
        "ba,nitwit",
        generate_text(rng, 100_000) + " nitwit scoundrel nitwit",
        "NITWIT!!",
    ]
    clean = [generate_text(rng, 20), generate_text(rng, 5000), "ba" * 20_000, "k o l u"]
    blank = [None, "", " ?! "]
    df = documents(spark, list(enumerate(toxic + clean + blank)))
    scored_df = model.transform(df.withColumn("toxicity", lit("replaced"))).orderBy(
        "doc_id"
    )
    rows = scored_df.drop("text").collect()
    assert [row.toxicity >= 0.7 for row in rows] == [True] * len(toxic) + [False] * 7
    assert [row.worst_word for row in rows[:3]] == ["nitwit", "nitwit", "scoundrel"]
    assert {(row.toxicity, row.worst_word) for row in rows[-3:]} == {(0, None)}
    assert_extra_columns_preserved(rows)
    assert_rows_equal(model.transform(df.limit(0)), [])


@pytest.mark.parametrize(("n_rows", "share"), [(0, 1 / 2), (8, 1 / 10)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, sentences, n_rows, share
):
    model = ToxicityLearner().fit(sentences.limit(n_rows))
    scored_df = model.transform(documents(spark, [(1, "nitwit")]))
    assert scored_df.first().toxicity == pytest.approx(share)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).select((col("id") % 1000).alias("key"), "id")
    sample = bounded_sample(df, "key", 50, seed=1).collect()
    assert len({row.key for row in sample}) == len(sample) == 50
    assert_rows_equal(bounded_sample(df.repartition(7), "key", 50, seed=1), sample)


def test_query_classifies_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    flag_rate = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        scores_pdf.score.between(0, 1).all()
        and flag_rate[1] > 0.8
        and flag_rate[0] < 0.02
    )
