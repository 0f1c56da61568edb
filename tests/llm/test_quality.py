"""Test the label model and the quality classifier. All test texts are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fitloom.llm.quality import LabelModel, QualityLearner, QualityModel
from fitloom.llm.text_signals import TextSignals
from fitloom.sources.tables import read_table
from tests.llm.made_up_texts import assert_extra_columns_preserved, documents
from tests.support import assert_rows_equal, get_sample_dir


def test_text_signals_match_hand_computed_values():
    signals = TextSignals(pa.array(["So so so so so | NO!!", "", "Ends here."]))
    expected = {
        "mean_word_length": [15 / 7, 0, 4.5],
        "symbol_share": [3 / 15, 0, 1 / 9],
        "capital_share": [3 / 12, 0, 1 / 8],
        "letterless_share": [1 / 7, 1, 0],
        "plain_share": [5 / 7, 0, 1],
        "sentence_end_share": [1 / 7, 0, 1 / 2],
        "stutter_share": [3 / 7, 0, 0],
        "repeated_phrase_share": [1 / 7, 0, 0],
        "top_word_share": [4 / 7, 1, 1 / 2],
    }
    assert signals.n_words.tolist() == [7, 0, 2]
    for name, values in expected.items():
        assert getattr(signals, name)().tolist() == pytest.approx(values), name


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.8, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.7, 0.9])
    y_true = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((40_000, 5)) < np.where(
        y_true == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, y_true, -y_true) * (rng.random((40_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.02)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == (y_true[:, 0] == 1))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (y_true[:, 0] == 1))
        > majority_vote_accuracy
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return read_table(spark, get_sample_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality"))
    QualityLearner(max_rows=500).fit(corpus).save(path)
    return QualityModel.load(path)


def test_scores_agree_with_held_out_labels(corpus, model):
    scored_pdf = (
        model.transform(corpus)
        .select("doc_id", col("quality").alias("score"))
        .toPandas()
    )
    labelled_pdf = scored_pdf.merge(
        pd.read_parquet(f"{get_sample_dir('sf0.01')}/labels.parquet")
    )
    pass_rate = (labelled_pdf.score >= 0.5).groupby(labelled_pdf.quality).mean()
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.05


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Twice."),
        (4, "Twice."),
        (None, "spam " * 300_000),
    ]
    df = documents(spark, rows).withColumn("quality", lit("replaced"))
    scored_rows = model.transform(df).drop("text").orderBy("doc_id").collect()
    spam_score, *blank_scores, first_score, duplicate_score = [
        row.quality for row in scored_rows
    ]
    assert (
        spam_score < 0.5
        and blank_scores == [0, 0, 0]
        and first_score == duplicate_score > 0
    )
    assert_extra_columns_preserved(scored_rows)
    assert_rows_equal(model.transform(df.limit(0)), [])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "")]], ids=["no rows", "no words"]
)
def test_empty_training_data_gives_neutral_score(spark, rows):
    model = QualityLearner().fit(documents(spark, rows))
    assert model.transform(documents(spark, [(1, "Some text.")])).first().quality == 0.5
