"""Test near-duplicate detection against brute-force pairwise comparison on synthetic data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fitloom.llm.components import connected_components
from fitloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from fitloom.llm.weighted_sampling import WeightedMinHash
from fitloom.runtime.workspace import checkpoint
from tests.llm.made_up_texts import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_edges(rows):
    counts = {}
    for doc_id, text in rows:
        words = text.lower().split()
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(rows)) / (1 + n))
        for shingle, n in doc_freq.items()
    }

    def sum_tfidf(shingles):
        return sum(count * idf[shingle] for shingle, count in shingles.items())

    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(counts.items(), 2)
        if sum_tfidf(left & right) >= 0.8 * sum_tfidf(left | right)
        or (left & right).total() >= 0.8 * (left | right).total()
    ]


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    minhash = WeightedMinHash(n_bands=100, band_size=5)
    collision_rates = []
    expected = []
    for _ in range(20):
        elements = rng.integers(1 << 63, size=size, dtype=np.uint64)
        left = rng.gamma(1, 5, size) + 0.1
        right = left * rng.choice([0, 0.3, 1, 1, 1, 4], size) + (np.arange(size) == 0)
        samples = [minhash.samples(elements[w > 0], w[w > 0]) for w in (left, right)]
        collision_rates.append(np.mean(samples[0] == samples[1]))
        expected.append(np.minimum(left, right).sum() / np.maximum(left, right).sum())
    np.testing.assert_allclose(collision_rates, expected, atol=0.09)
    assert np.mean(collision_rates) == pytest.approx(np.mean(expected), abs=0.015)


def test_connected_components_on_chain_and_star_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(30)],
        (50, 50),
        (60, -1),
    ] * 2
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame(edges, "first long, second long"), checkpoint
    )
    assert_rows_equal(
        result, [(node, root) for node, root in labels.items() if node != root]
    )


def test_clusters_match_brute_force_connected_components(spark, as_if_large):
    rng = random.Random(1)

    def replace_words(text, n_words):
        words = text.split()
        for i in rng.sample(range(len(words)), n_words):
            words[i] = generate_text(rng, 1) + "x"
        return " ".join(words)

    template = generate_text(rng, 220)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(8):
        edit_chain.append(replace_words(edit_chain[-1], 1))
    # Variants of one template share LSH buckets even though not all are near duplicates.
    variants = [replace_words(template, rng.randint(1, 5)) for _ in range(14)]
    texts = [
        replace_words(variant, rng.randint(0, 2))
        for variant in variants
        for _ in range(4)
    ]
    texts += [
        *edit_chain,
        edit_chain[0].upper(),
        "la " * 50,
        "la " * 55,
        "la " * 99,
        "a b",
        "a b c",
    ]
    texts += [generate_text(rng, 30) for _ in range(20)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    labels = reference_connected_components(dict(rows), brute_force_edges(rows))
    assert 25 < len(set(labels.values())) < len(rows) - 25
    result = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(tile_shingles=4000)
    )
    assert_rows_equal(
        result, [(doc_id, label, doc_id == label) for doc_id, label in labels.items()]
    )


@pytest.mark.parametrize("n_copies", [2, 150])
def test_near_duplicates_form_one_cluster_regardless_of_count(spark, n_copies):
    rng = random.Random(3)
    words = generate_text(rng, 160).split()
    variants = [
        " ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(5, 155)
    ]
    rows = list(
        enumerate(variants[:n_copies] + [generate_text(rng, 30) for _ in range(50)])
    )
    result = near_duplicate_classes(documents(spark, rows)).drop("kept")
    assert_rows_equal(
        result, [(doc_id, 0 if doc_id < n_copies else doc_id) for doc_id, _ in rows]
    )


def test_keeps_one_row_per_cluster(spark):
    long_text = generate_text(random.Random(2), 60_000)
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (5, "twice"),
        (5, "twice"),
        (6, "Twice"),
        (7, "other"),
    ]
    rows += [
        (9, long_text),
        (8, long_text + " more"),
        (10, long_text[:180_000]),
        (None, "other"),
        (None, "other"),
    ]
    actual = drop_near_duplicates(documents(spark, rows)).drop("text").collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [2, 5, 7, 8, 10, None, None]
    )
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])
