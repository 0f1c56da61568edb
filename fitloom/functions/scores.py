"""Compute predictions and losses from class probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    exp,
    forall,
    get,
    lit,
    log,
    size,
    when,
)

from fitloom.functions.numbers import clip, is_finite

# Probabilities are clipped this far from 0 and 1 to avoid log(0).
PROBABILITY_FLOOR = 1e-7


def all_finite(scores: Column) -> Column:
    """Return whether an array is non-empty and contains only finite values."""
    return coalesce((size(scores) > 0) & forall(scores, is_finite), lit(False))


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the first maximum score."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def decide(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def _clip_probability(probability: Column) -> Column:
    return clip(probability.cast("double"), PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)


def categorical_log_loss(probabilities: Column, true_class: Column) -> Column:
    """Return the negative log probability of the true class."""
    return -log(_clip_probability(get(probabilities, true_class)))


def binary_log_loss(probability: Column, label: Column) -> Column:
    """Return the log loss for a positive-class probability and a 0/1 label."""
    positive_prob = _clip_probability(probability)
    return -log(when(label == 1, positive_prob).otherwise(1 - positive_prob))
