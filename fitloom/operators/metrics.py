"""Classification and regression metrics, computed for any number of models at once.

``keys`` are the grouping columns that identify an evaluation, such as model and split.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fitloom.functions.numbers import clip
from fitloom.functions.scores import binary_log_loss, categorical_log_loss
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import OrderedGroups, running_sum
from fitloom.operators.statistics import (
    rank_sums,
    two_sample_counts,
    value_counts,
    row_weight,
)
from fitloom.runtime.workspace import checkpoint, checkpoint_with_metrics

MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"
ACCURACY_METRICS = ("accuracy", "balanced_accuracy")
SCORES_PER_RANGE = 250_000

_RANGES_PER_TASK = 16


def _n_pos_neg_pairs() -> Column:
    return col("n_pos").cast("double") * col("n_neg")


def roc_auc(
    frame: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc`` for each group.

    Tied pairs count as 0.5. The AUC is null if either class is absent.
    """
    counts = two_sample_counts(frame, keys, col(score), col(label) == 1)
    sums = rank_sums(counts, keys, max_group_size)
    sums = sums.withColumnsRenamed({"n_a": "n_pos", "n_b": "n_neg"})
    return sums.select(
        *keys, "n_pos", "n_neg", try_divide("u", _n_pos_neg_pairs()).alias("auc")
    )


def packed_roc_auc(blocks: DataFrame, n_models: int, n_rows: int) -> list[float | None]:
    """Compute the exact :func:`roc_auc` of many models on the same rows without exploding scores.

    ``blocks`` has one row per block and ``model``, with packed int32 ``labels`` and float64
    ``scores``. Each block is pre-aggregated to counts per score, which are then shuffled in
    score ranges of bounded size.
    """
    n_ranges = max(math.ceil(n_rows / SCORES_PER_RANGE), 1)
    quantile_levels = np.arange(1, n_ranges) / n_ranges
    blocks_rdd = blocks.rdd
    quantiles = blocks_rdd.map(
        lambda block: (
            block.model,
            np.quantile(np.frombuffer(block.scores), quantile_levels),
        )
    )
    range_bounds = dict(quantiles.take(n_models)) if n_ranges > 1 else {}

    def split_by_score_range(block: Row) -> Iterator[tuple]:
        is_positive = np.frombuffer(block.labels, np.int32) == 1
        counts_by_class = []
        for mask in (is_positive, ~is_positive):
            score_counts = np.array(
                np.unique(np.frombuffer(block.scores)[mask], return_counts=True)
            )
            split_indices = np.searchsorted(
                score_counts[0], range_bounds.get(block.model, [])
            )
            counts_by_class.append(
                [part.copy() for part in np.hsplit(score_counts, split_indices)]
            )
        return (
            ((block.model, range_id), pair)
            for range_id, pair in enumerate(zip(*counts_by_class))
        )

    def compute_range_stats(pairs: Iterable[tuple]) -> tuple[float, float, float]:
        (pos_scores, n_pos), (neg_scores, n_neg) = map(np.hstack, zip(*pairs))
        order = neg_scores.argsort()
        neg_scores, cumulative_neg = neg_scores[order], np.append(
            0, n_neg[order].cumsum()
        )
        doubled_ranks = sum(
            cumulative_neg[neg_scores.searchsorted(pos_scores, side)]
            for side in ("left", "right")
        )
        return n_pos.sum(), cumulative_neg[-1], (n_pos * doubled_ranks).sum() / 2

    n_tasks = max(
        blocks_rdd.getNumPartitions(), n_models * n_ranges // _RANGES_PER_TASK
    )
    range_stats = (
        blocks_rdd.flatMap(split_by_score_range)
        .groupByKey(n_tasks)
        .mapValues(compute_range_stats)
    )
    totals = np.zeros((n_models, 3))
    for (model, _), (n_pos, n_neg, u_stat) in sorted(range_stats.collect()):
        totals[model] += n_pos, n_neg, u_stat + n_pos * totals[model, 1]
    range_stats.cleanShuffleDependencies()
    return [
        u_stat / (pos * neg) if pos and neg else None
        for pos, neg, u_stat in totals.tolist()
    ]


def approximate_roc_auc(
    frame: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``tolerance`` using a single-pass histogram per group.

    Error comes only from pairs within a bin that holds differing scores, and is at most 0.5 per
    pair. Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    pos_count = col("_positive")
    neg_count = col("_negative")
    scored = frame.dropna(subset=[label, score])
    binned = scored.groupBy(
        *keys, floor(clip(col(score), 0.0, 1.0) * bins).alias("_bin")
    ).agg(
        count_if(col(label) == 1).alias("_positive"),
        count_if(col(label) != 1).alias("_negative"),
        (F.min(score) < F.max(score)).cast("double").alias("_mixed"),
    )
    cumulative = OrderedGroups.of(binned, keys, ["_bin"], bins + 1).scan(
        _lower=running_sum(neg_count)
    )
    sums = cumulative.rows.groupBy(*keys).agg(
        F.sum(pos_count).alias("n_pos"),
        F.sum(neg_count).alias("n_neg"),
        F.sum(pos_count * (col("_lower") + neg_count / 2)).alias("_wins"),
        F.sum(col("_mixed") * pos_count * neg_count / 2).alias("_doubt"),
    )
    exceeds_tolerance = col("_doubt") > tolerance * _n_pos_neg_pairs()
    estimates, metrics = checkpoint_with_metrics(
        sums, any_crowded=F.max(exceeds_tolerance)
    )
    if metrics["any_crowded"] and not keys:
        return roc_auc(scored, keys, label, score)
    auc = try_divide("_wins", _n_pos_neg_pairs()).alias("auc")
    accepted_estimates = estimates.where(~exceeds_tolerance).select(
        *keys, "n_pos", "n_neg", auc
    )
    if not metrics["any_crowded"]:
        return accepted_estimates
    fallback_groups = Lookup.measure(
        estimates.where(exceeds_tolerance).select(*keys, "_doubt"), keys
    )
    fallback_rows = fallback_groups.attach(scored).where(col("_doubt").isNotNull())
    return accepted_estimates.unionByName(roc_auc(fallback_rows, keys, label, score))


def confusion_matrix(
    frame: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Return the count ``n`` of every (label, prediction) pair per group, including zero counts.

    Rows are aggregated first, then missing cells are filled from each group's small set of classes.
    """
    counts = checkpoint(value_counts(frame, [*keys, label, prediction]))
    classes = array_union(collect_set(label), collect_set(prediction))
    zero_counts = (
        counts.groupBy(*keys)
        .agg(classes.alias("_classes"))
        .withColumn(label, explode("_classes"))
        .select(*keys, label, explode("_classes"), lit(0))
    )
    return value_counts(
        counts.union(zero_counts), [*keys, label, prediction], weight="n"
    )


def _per_class_metrics(
    frame: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute support, true positives, precision, recall and F1 per true or predicted class."""
    counts = value_counts(frame, [*keys, label, prediction])
    exploded = counts.select(
        "*", posexplode(array(label, prediction)).alias("_role", "_class")
    )
    is_label = col("_role") == 0

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    support = count_where(is_label)
    n_predicted = count_where(~is_label)
    true_positives = count_where(is_label & (col(label) == col(prediction)))
    return (
        exploded.where(col("_class").isNotNull())
        .groupBy(*keys, "_class")
        .agg(
            support.alias("support"),
            true_positives.alias("hits"),
            safe_divide(true_positives, n_predicted).alias("precision"),
            safe_divide(true_positives, support).alias("recall"),
            safe_divide(2 * true_positives, support + n_predicted).alias("f1"),
        )
    )


def classification_report(
    frame: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages.

    ``entry`` names the class or average. Undefined per-class metrics (0/0) are reported as 0.
    """

    def build_report_row(kind: int, entry: Column, weight: Column) -> Column:
        return struct(
            lit(kind).alias("_kind"), entry.alias("entry"), weight.alias("_weight")
        )

    unit_weight = lit(1).cast("long")
    report_rows = array(
        build_report_row(0, col("_class").cast("string"), unit_weight),
        build_report_row(1, lit(MACRO_AVERAGE), unit_weight),
        build_report_row(2, lit(WEIGHTED_AVERAGE), col("support")),
    )
    averages = [
        try_divide(F.sum(col(metric) * col("_weight")), F.sum("_weight")).alias(metric)
        for metric in ("precision", "recall", "f1")
    ]
    return (
        _per_class_metrics(frame, keys, label, prediction)
        .select("*", inline(report_rows))
        .groupBy(*keys, "_kind", "entry")
        .agg(*averages, F.sum("support").alias("support"))
        .drop("_kind")
    )


def classification_summary(
    frame: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``balanced_accuracy`` (over true classes) and ``macro_f1``."""
    return (
        _per_class_metrics(frame, keys, label, prediction)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("n"),
            try_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
            avg(when(col("support") > 0, col("recall"))).alias("balanced_accuracy"),
            avg("f1").alias("macro_f1"),
        )
    )


def per_class_recall(
    frame: DataFrame,
    keys: Sequence[str],
    label: str,
    prediction: str,
    weight: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the row count ``n``, true positives (``hits``) and ``recall`` per true class."""
    n = F.sum(row_weight(weight))
    true_positives = F.sum(
        when(col(label) == col(prediction), row_weight(weight)).otherwise(0)
    )
    return frame.groupBy(*keys, label).agg(
        n.alias("n"),
        true_positives.alias("hits"),
        (true_positives / n).alias("recall"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def numeric_class_summary(
    frame: DataFrame,
    keys: Sequence[str],
    label: str,
    prediction: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``accuracy`` and ``balanced_accuracy`` for numeric class labels."""
    error = col(prediction) - col(label)
    sum_squared_error = F.sum(row_weight(weight) * error * error)
    class_metrics = per_class_recall(
        frame, keys, label, prediction, weight, _squares=sum_squared_error
    )
    return class_metrics.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        sqrt(F.sum("_squares") / F.sum("n")).alias("rmse"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        avg("recall").alias("balanced_accuracy"),
    )


def regression_errors(
    frame: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute MSE, RMSE, MAE and MAPE, plus ``over_`` variants that only penalize overprediction.

    ``mape`` is a fraction and excludes rows whose true value is 0.
    """
    error = col(prediction) - col(label)
    overprediction = when(error < 0, 0.0).otherwise(error)
    return frame.groupBy(*keys).agg(
        count("*").alias("n"),
        avg(error * error).alias("mse"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(F.abs(try_divide(error, col(label)))).alias("mape"),
        avg(overprediction * overprediction).alias("over_mse"),
        avg(overprediction).alias("over_mae"),
    )


def log_losses(probs: Column, label: Column) -> dict[str, Column]:
    """Return per-row ``categorical_loss`` and ``binary_loss`` (null unless there are two classes)."""
    return {
        "categorical_loss": categorical_log_loss(probs, label),
        "binary_loss": when(size(probs) == 2, binary_log_loss(get(probs, 1), label)),
    }
