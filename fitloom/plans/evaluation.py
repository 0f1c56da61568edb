"""Evaluation of multiple classifiers from a table of their raw class probabilities.

Rows with the same ``score_id`` are duplicates and are counted once. Each row is first projected
to the scalars that a metric needs, so the probability arrays are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, col, count, get, size, when

from fitloom.functions.scores import all_finite, argmax, decide
from fitloom.operators import metrics
from fitloom.sources.tables import read_table

GROUP_KEYS = ("model_name", "split")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``model_scores`` table."""
    return read_table(spark, data_dir, "model_scores")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose probabilities are all finite and whose true class is a valid index."""
    is_valid_class = (col("true_class") >= 0) & (col("true_class") < size("probs"))
    return scores.where(is_valid_class & all_finite(col("probs")))


def deduplicate_scores(scores: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``score_id``, the group keys and the given columns, then drop duplicate rows."""
    return scores.select("score_id", *GROUP_KEYS, *columns).distinct()


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predicted = argmax(col("probs")).alias("predicted_class")
    return deduplicate_scores(
        filter_valid_scores(read_scores(spark, data_dir)), "true_class", predicted
    )


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    binary_scores = filter_valid_scores(read_scores(spark, data_dir)).where(
        size("probs") == 2
    )
    return deduplicate_scores(
        binary_scores, "true_class", get("probs", 1).alias("score")
    )


def scores_to_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's most likely class and, if binary, its label at a 0.5 threshold."""
    scores = read_scores(spark, data_dir)
    probs = col("probs")
    predictions = scores.withColumn("probs", when(all_finite(probs), probs)).select(
        "score_id",
        argmax(probs).alias("predicted_class"),
        array_max(probs).alias("top_prob"),
        when(size(probs) == 2, decide(get(probs, 1))).alias("is_positive"),
    )
    return predictions.distinct()


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary model and split."""
    return metrics.roc_auc(
        _read_binary_scores(spark, data_dir), GROUP_KEYS, "true_class", "score"
    )


def model_approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per binary model and split to within 0.005, without sorting the scores."""
    scores = _read_binary_scores(spark, data_dir)
    auc_df = metrics.approximate_roc_auc(scores, GROUP_KEYS, "true_class", "score")
    return auc_df.withColumnRenamed("auc", "approx_auc")


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and split, including zero-count cells."""
    predictions = _read_predictions(spark, data_dir)
    return metrics.confusion_matrix(
        predictions, GROUP_KEYS, "true_class", "predicted_class"
    )


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, with support, by model and split."""
    predictions = _read_predictions(spark, data_dir)
    return metrics.classification_report(
        predictions, GROUP_KEYS, "true_class", "predicted_class"
    )


def model_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro F1 for each model and split."""
    predictions = _read_predictions(spark, data_dir)
    return metrics.classification_summary(
        predictions, GROUP_KEYS, "true_class", "predicted_class"
    )


def model_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute categorical and binary log loss for each model and split."""
    losses = metrics.log_losses(col("probs"), col("true_class"))
    losses_df = deduplicate_scores(
        filter_valid_scores(read_scores(spark, data_dir)).withColumns(losses), *losses
    )
    mean_losses = [avg(name).alias(name) for name in losses]
    return losses_df.groupBy(*GROUP_KEYS).agg(count("*").alias("n"), *mean_losses)
