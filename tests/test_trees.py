"""Tests for tree ensemble models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, avg, col, explode, lit

from fitloom.functions.scores import sigmoid
from fitloom.functions.vectors import (
    SPARSE_ENTRIES_TYPE,
    vector_to_entries,
    entries_to_vector,
)
from fitloom.models import gradient_trees
from fitloom.models.boosting import (
    BoostedClassifier,
    BoostedClassifierModel,
    MulticlassBooster,
)
from fitloom.operators import metrics
from tests.support import compute_roc_auc, assert_rows_equal


@pytest.fixture(scope="module")
def noisy(spark):
    """Return an imbalanced dataset whose noisy binary label depends on two of three features."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=["a", "b", "c"])
    pdf["label"] = (pdf.a + abs(pdf.b) + rng.normal(size=600) > 2).astype(int)
    pdf["id"], pdf["is_val"] = pdf.index, pdf.index % 4 == 0
    return spark.createDataFrame(pdf).checkpoint()


def make_classifier(**params):
    return BoostedClassifier(["a", "b", "c"], "label", "is_val", "id", **params)


def test_each_tree_takes_newton_step_on_current_residuals(noisy):
    model = make_classifier(max_rounds=12, row_share=1.0).fit(
        noisy.withColumn("is_val", lit(False))
    )
    scored_df = noisy.withColumn("features", array_to_vector(array("a", "b", "c")))
    for tree_index, tree in enumerate(model.trees.trees):
        scored_df = tree.transform(scored_df).withColumnRenamed(
            "prediction", f"step_{tree_index}"
        )
    pdf = model.transform(scored_df.drop("features")).toPandas()
    steps = pdf.filter(like="step_").values
    np.testing.assert_allclose(
        pdf.probability, 1 / (1 + np.exp(-0.01 * steps.sum(axis=1)))
    )
    sample_weights = np.where(
        pdf.label == 1, (1 - pdf.label).sum() / pdf.label.sum(), 1
    )
    assert steps.shape[1] == 12 and not model.val_auc
    for step, margin in zip(steps.T, 0.01 * (steps.cumsum(axis=1) - steps).T):
        p = 1 / (1 + np.exp(-margin))
        for leaf_value in np.unique(step):
            leaf_weights = sample_weights * (step == leaf_value)
            assert leaf_value == pytest.approx(
                sum(leaf_weights * (pdf.label - p)) / sum(leaf_weights * p * (1 - p))
            )


def test_early_stopping_keeps_best_round(spark, noisy, tmp_path):
    model = make_classifier(rate=0.1, patience=7).fit(noisy)
    curve = model.curve(spark).toPandas().sort_values("round_no")
    best_round = int(np.argmax(curve.val_auc)) + 1
    assert curve.round_no.tolist() == list(range(1, best_round + 8))
    assert (
        curve[curve.is_best].round_no.tolist()
        == [best_round]
        == [model.trees.getNumTrees]
    )

    val_pdf = model.transform(noisy.where("is_val")).toPandas()
    assert curve.val_auc.max() > 0.7
    expected_auc = compute_roc_auc(val_pdf.label, val_pdf.probability)
    assert curve.val_auc.max() == pytest.approx(expected_auc)
    model.save(str(tmp_path))
    assert_rows_equal(
        BoostedClassifierModel.load(str(tmp_path)).transform(noisy),
        model.transform(noisy),
    )


def test_flat_scoring_matches_mllib_on_unbalanced_trees_and_special_values(
    noisy, monkeypatch
):
    model = make_classifier(max_rounds=3).fit(noisy.withColumn("is_val", lit(False)))
    test_values = array("a", *map(lit, (np.nan, np.inf, -np.inf, 0.0)))
    df = noisy.withColumn("a", explode(test_values))
    df = df.withColumn("features", array_to_vector(array("a", "b", "c")))
    expected = (
        model.trees.transform(df).select("id", sigmoid(col("prediction"))).collect()
    )
    monkeypatch.setattr(model.trees, "transform", None)
    assert_rows_equal(model.transform(df).select("id", "probability"), expected)


def test_packed_auc_is_exact_across_blocks_ranges_and_ties(spark, monkeypatch):
    monkeypatch.setattr(metrics, "SCORES_PER_RANGE", 40)
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=300, dtype=np.int32)
    model_scores = [rng.normal(labels), rng.normal(labels).round(), np.zeros(300)]
    rows = [
        (model_index, labels[block].tobytes(), scores[block].tobytes())
        for block in np.split(np.arange(300), [100, 101])
        for model_index, scores in enumerate(model_scores)
    ]
    blocks_df = spark.createDataFrame(rows, "model int, labels binary, scores binary")
    expected = [compute_roc_auc(labels, scores) for scores in model_scores]
    assert metrics.packed_roc_auc(blocks_df, 3, 300) == expected


def test_boosting_round_runs_about_one_stage_per_tree_level(spark, noisy):
    sc = spark.sparkContext
    classifier = make_classifier(max_rounds=25)
    sc.setLocalProperty("spark.jobGroup.id", "counted boosting")
    try:
        assert len(classifier.fit(noisy).val_auc) == 25
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("counted boosting"))
    assert 25 < sum(len(job.stageIds) for job in jobs) < 25 * (classifier.depth + 2)


def test_boosting_is_independent_of_row_order_and_aggregation_strategy(
    noisy, monkeypatch
):
    expected_curve = make_classifier(max_rounds=3).fit(noisy).val_auc
    monkeypatch.setattr(gradient_trees, "_BYTES_TO_COLLECT", 0)
    assert (
        make_classifier(max_rounds=3).fit(noisy.orderBy("c")).val_auc == expected_curve
    )


def test_boosting_on_single_class_predicts_probability_one_half(spark, noisy):
    model = make_classifier().fit(noisy.where("label = 0"))
    assert model.curve(spark).isEmpty()
    assert_rows_equal(
        model.transform(noisy).select("probability", "prediction").distinct(),
        [(0.5, 0)],
    )


@pytest.fixture(scope="module")
def sparse_rows(spark):
    """Return a sparse dataset in which a single feature identifies each non-blank class.

    A third of the rows are all zeros (labeled "blank"), and one class is rare.
    """
    rng = np.random.default_rng(2)
    rows = []
    for row_id in range(3000):
        class_index = int(rng.integers(3))
        feature_indices = [
            class_index,
            *sorted(rng.choice(range(3, 40), 3, replace=False).tolist()),
        ]
        entries = [
            (feature_index, rng.random() + 0.1) for feature_index in feature_indices
        ]
        rows.append(
            (row_id, entries, "abc"[class_index])
            if row_id % 3
            else (row_id, [], "blank")
        )
    rows[::250] = [(row_id, [(40, 1.0)], "rare") for row_id in range(0, 3000, 250)]
    df = spark.createDataFrame(
        rows, f"id long, cells {SPARSE_ENTRIES_TYPE}, label string"
    )
    return df.select(
        "id", entries_to_vector(col("cells"), 41).alias("x"), "label"
    ).checkpoint()


def accuracy(predictions_df):
    return predictions_df.agg(
        avg((col("label") == col("prediction")).cast("int"))
    ).first()[0]


def test_multiclass_boosting_learns_rare_class_from_single_feature(sparse_rows):
    model = MulticlassBooster("x", "label", "id", rounds=2).fit(
        sparse_rows.where("id < 2000")
    )
    holdout_df = model.transform(sparse_rows.where("id >= 2000"))
    assert (
        accuracy(holdout_df) > 0.95
        and accuracy(holdout_df.where("label = 'rare'")) == 1
    )


def test_multiclass_boosting_handles_high_dimensional_sparse_vectors(sparse_rows):
    # As dense vectors, these rows would take 400 MB each.
    wide_df = sparse_rows.withColumn(
        "x", entries_to_vector(vector_to_entries(col("x")), 100_000_000)
    )
    model = MulticlassBooster("x", "label", "id", rounds=2).fit(wide_df)
    assert accuracy(model.transform(wide_df)) > 0.95
