"""Weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document. Expectation-maximisation uses their
agreement to estimate each function's accuracy on good and bad documents (Dawid and Skene, 1979),
which converts a document's votes into the probability that it is good. These probabilities serve
as soft labels for a logistic regression on hashed features, which generalises to documents that no
labelling function covers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from fitloom.functions.arrow import to_lists, to_matrix
from fitloom.functions.vectors import SPARSE_ENTRIES_TYPE, entries_to_vector
from fitloom.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    sigmoid,
    text_or_empty,
)
from fitloom.llm.rows import bounded_sample, with_fields
from fitloom.llm.text_signals import TextSignals
from fitloom.models.base import FittedModel, Learner
from fitloom.runtime.workspace import temporary_tables

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern to the driver, up to 3 ** len(labellers) rows.
MAX_LABELLING_FUNCTIONS = 12


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold heuristic on one ``TextSignals`` metric.

    Votes ``GOOD`` if the value is within ``good`` and ``BAD`` if it is outside ``tolerable``.
    Abstains in between, or if the text has fewer than ``min_words`` words.
    """

    signal: str
    good: Sequence[float]
    tolerable: Sequence[float]
    min_words: int = 20

    def vote(self, signals: TextSignals) -> np.ndarray:
        """Return the vote for each text in a batch."""
        values = getattr(signals, self.signal)()
        is_good = (self.good[0] <= values) & (values <= self.good[1])
        is_bad = (values < self.tolerable[0]) | (self.tolerable[1] < values)
        is_short = signals.n_words < self.min_words
        return np.select([is_short, is_good, is_bad], [ABSTAIN, GOOD, BAD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_share", good=(0, 0.08), tolerable=(0, 0.14)),
    LabellingFunction("capital_share", good=(0, 0.15), tolerable=(0, 0.5), min_words=3),
    LabellingFunction(
        "letterless_share", good=(0, 0.08), tolerable=(0, 0.25), min_words=1
    ),
    LabellingFunction("plain_share", good=(0.85, 1), tolerable=(0.7, 1), min_words=3),
    LabellingFunction(
        "mean_word_length", good=(3.5, 8), tolerable=(3, 12), min_words=5
    ),
    LabellingFunction("function_word_share", good=(0.15, 0.6), tolerable=(0.08, 0.8)),
    LabellingFunction(
        "sentence_end_share", good=(0.02, 0.25), tolerable=(0.01, 0.5), min_words=50
    ),
    LabellingFunction(
        "stutter_share", good=(0, 0.05), tolerable=(0, 0.2), min_words=10
    ),
    LabellingFunction("repeated_phrase_share", good=(0, 0.15), tolerable=(0, 0.45)),
    LabellingFunction(
        "top_word_share", good=(0, 0.12), tolerable=(0, 0.25), min_words=30
    ),
    LabellingFunction("vocabulary_growth", good=(0.82, 1), tolerable=(0.72, 1)),
)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The prior of the good class and each labeller's per-class accuracy, excluding abstentions."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit the model from vote patterns and the document count of each pattern.

        Accuracies are smoothed with pseudo-counts of three correct votes and one incorrect vote
        per class. This identifies which class is the good one, and keeps the estimates stable
        when the corpus contains only one class.
        """
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        # Bad documents fail only some checks, so a majority vote would be a poor initialisation.
        p_good = 1 / (1 + 8.0 ** (voted_bad.sum(axis=1) - 1.5))
        for _ in range(max_iterations):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                float((good_counts.sum() + 1) / (counts.sum() + 2)),
                (good_counts @ voted_good + 3)
                / (good_counts @ (voted_good | voted_bad) + 4),
                (bad_counts @ voted_bad + 3)
                / (bad_counts @ (voted_good | voted_bad) + 4),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        good_accuracy = self.accuracy_on_good
        bad_accuracy = self.accuracy_on_bad
        log_odds = (
            math.log(self.prior / (1 - self.prior))
            + (votes == GOOD) @ np.log(good_accuracy / (1 - bad_accuracy))
            + (votes == BAD) @ np.log((1 - good_accuracy) / bad_accuracy)
        )
        return sigmoid(log_odds)


def _compute_votes(
    signals: TextSignals, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.column_stack([labeller.vote(signals) for labeller in labellers]).astype(
        np.int8
    )


def _vote_batch(labellers: Sequence[LabellingFunction], texts: pa.Array) -> pa.Array:
    return to_lists(_compute_votes(TextSignals(texts), labellers))


def _featurize_and_label_batch(
    labellers: Sequence[LabellingFunction],
    label_model: LabelModel,
    bits: int,
    texts: pa.Array,
) -> pa.Array:
    signals = TextSignals(texts)
    row_ids, indices, values = signals.hashed_features(bits)
    sparse_entries = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_ids)).astype(np.int32),
        pa.StructArray.from_arrays(
            [indices.astype(np.int32), values], ["index", "value"]
        ),
    )
    posterior = label_model.posterior(_compute_votes(signals, labellers))
    soft_labels = pa.array(
        np.clip(posterior, 1e-6, 1 - 1e-6), mask=signals.n_words == 0
    )
    return pa.StructArray.from_arrays([sparse_entries, soft_labels], ["cells", "good"])


def _score_batch(weights: np.ndarray, intercept: float, texts: pa.Array) -> pa.Array:
    signals = TextSignals(texts)
    row_ids, indices, values = signals.hashed_features(len(weights).bit_length() - 1)
    margins = np.bincount(row_ids, weights[indices] * values) + intercept
    return pa.array(sigmoid(margins) * (signals.n_words > 0))


@dataclass(eq=False)
class QualityModel(FittedModel):
    """Linear model on hashed features that adds ``quality``, the probability of good prose.

    Null or blank text scores 0. Each row is scored independently on its full text, so duplicate
    rows are preserved and empty input yields empty output.
    """

    label_model: LabelModel
    weights: np.ndarray
    intercept: float
    text: str = "text"

    def _transform(self, documents: DataFrame) -> DataFrame:
        score_fn = partial(_score_batch, self.weights, self.intercept)
        return documents.withColumn(
            "quality", map_text_batches(documents, self.text, score_fn, "double")
        )


@dataclass(eq=False)
class QualityLearner(Learner):
    """Fits a ``QualityModel`` on unlabelled documents.

    Labeller accuracies are estimated from the votes on all documents. The classifier has
    ``2 ** feature_bits`` weights and is trained on a seeded sample of at most ``max_rows`` distinct
    non-blank texts. If there are none, the model scores every non-blank text 0.5.
    """

    text: str = "text"
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
    max_rows: int = 20_000
    feature_bits: int = 16
    regularisation: float = 1e-6
    max_iterations: int = 60
    seed: int = 42

    def _fit(self, documents: DataFrame) -> QualityModel:
        if not 0 < len(self.labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
            )
        texts = documents.select(text_or_empty(self.text).alias("text"))
        label_model = self._label_model(texts)
        with temporary_tables(documents.sparkSession, "quality") as store:
            sample = bounded_sample(texts, "text", self.max_rows, self.seed)
            examples = store(self._examples(sample, label_model))
            if examples.isEmpty():
                return QualityModel(
                    label_model, np.zeros(1 << self.feature_bits), 0.0, self.text
                )
            classifier = self._scorer(examples)
        return QualityModel(
            label_model,
            classifier.coefficients.toArray(),
            classifier.intercept,
            self.text,
        )

    def _label_model(self, texts: DataFrame) -> LabelModel:
        vote_fn = partial(_vote_batch, self.labellers)
        votes = texts.select(
            map_text_batches(texts, "text", vote_fn, "array<tinyint>").alias("votes")
        )
        pattern_counts = votes.groupBy("votes").count().toArrow()
        vote_matrix = to_matrix(pattern_counts["votes"], len(self.labellers))
        return LabelModel.fit(vote_matrix, pattern_counts["count"].to_numpy())

    def _examples(self, sample: DataFrame, label_model: LabelModel) -> DataFrame:
        """Return the sparse features and soft label of each non-blank text."""
        featurize_fn = partial(
            _featurize_and_label_batch, self.labellers, label_model, self.feature_bits
        )
        example_struct = map_text_batches(
            sample,
            "text",
            featurize_fn,
            f"struct<cells:{SPARSE_ENTRIES_TYPE},good:double>",
        )
        return with_fields(sample, example_struct).select("cells", "good").dropna()

    def _scorer(self, examples: DataFrame) -> LogisticRegressionModel:
        """Fit the classifier, expanding each soft label to a probability-weighted row per class."""
        featurized = examples.select(
            entries_to_vector(col("cells"), 1 << self.feature_bits).alias("features"),
            "good",
        )
        weighted_labels = posexplode(array(1 - col("good"), col("good"))).alias(
            "label", "weight"
        )
        return LogisticRegression(
            weightCol="weight",
            regParam=self.regularisation,
            maxIter=self.max_iterations,
            standardization=False,
        ).fit(featurized.select("features", weighted_labels))
