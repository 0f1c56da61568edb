"""Gradient-boosted classifiers trained with Spark aggregations and stored as MLlib models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    lit,
    xxhash64,
    zeroifnull,
)

from fitloom.functions.columns import named
from fitloom.functions.scores import decide, sigmoid
from fitloom.functions.vectors import cell, vector_to_entries
from fitloom.models.base import FittedModel, Learner, count_by_class
from fitloom.models.binning import Bins, cached_blocks
from fitloom.models.gradient_trees import (
    TreeParams,
    Margins,
    as_ensemble,
    ensemble_margin,
)
from fitloom.models.trees import with_highest_class, with_raw_scores
from fitloom.operators.metrics import packed_roc_auc
from fitloom.operators.sampling import SEED
from fitloom.runtime.threads import run_concurrently
from fitloom.runtime.workspace import checkpoint_with_metrics

_ROUNDS_PER_VALIDATION = 50
_MIN_HESSIAN = 1e-6


def _numeric_features(features: Sequence[str]) -> list[Column]:
    return [zeroifnull(named(name).cast("double")) for name in features]


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*_numeric_features(features)))


@dataclass(eq=False)
class BoostedClassifier(Learner):
    """Binary Newton boosting with balanced classes and early stopping on exact validation AUC.

    Each round fits one tree to the gradients of the current ensemble, on a new row subsample.
    Rows are binned once and cached. Rounds that must run regardless of their AUC are validated in
    one batch, each using its own staged margins.

    Rows where the boolean column ``validation`` is true are held out from training and only
    scored. Null features are treated as 0.
    """

    features: Sequence[str]
    label: str
    validation: str
    row_id: str
    max_rounds: int = 2000
    rate: float = 0.01
    depth: int = 6
    row_share: float = 0.8
    column_share: float = 0.8
    patience: int = 50
    seed: int = SEED

    def _fit(self, df: DataFrame) -> "BoostedClassifierModel":
        is_val, label = col("is_val"), col("label")
        entries = [
            cell(lit(i), value)
            for i, value in enumerate(_numeric_features(self.features))
        ]
        examples, metrics = checkpoint_with_metrics(
            df.select(
                xxhash64(named(self.row_id)).alias("key"),
                named(self.label).cast("int").alias("label"),
                array(*entries).alias("cells"),
                named(self.validation).alias("is_val"),
            ),
            n_val=count_if(is_val),
            positives=count_if(~is_val & (label == 1)),
            negatives=count_if(~is_val & (label == 0)),
        )
        if not metrics["positives"] or not metrics["negatives"]:
            return BoostedClassifierModel(self.features, None, [], metrics["n_val"])
        train_df = examples.where(~is_val & label.isin(0, 1))
        return self._boost(
            train_df, examples.where(is_val & label.isNotNull()), **metrics
        )

    def _boost(
        self,
        train_df: DataFrame,
        val_df: DataFrame,
        n_val: int,
        positives: int,
        negatives: int,
    ) -> "BoostedClassifierModel":
        spark = train_df.sparkSession
        n_rows = positives + negatives
        params = TreeParams(
            positive=1,
            positive_weight=negatives / positives,
            depth=self.depth,
            least_curvature=_MIN_HESSIAN,
            # A minimum Hessian sum keeps a leaf's Newton step from exploding.
            min_leaf_curvature=1.0,
            row_share=self.row_share,
            column_share=self.column_share,
        )
        bins = Bins.learn(train_df, n_rows)
        rng = np.random.default_rng(self.seed)
        trees, auc_history, best_round = [], [], 0
        with (
            cached_blocks(train_df, bins, n_rows) as blocks,
            cached_blocks(val_df, bins, n_val) as val_blocks,
            Margins(spark, blocks, bins, n_rows) as margins,
            Margins(spark, val_blocks, bins, n_val) as val_margins,
        ):
            while remaining := min(self.max_rounds, best_round + self.patience) - len(
                auc_history
            ):
                for _ in range(min(remaining, _ROUNDS_PER_VALIDATION)):
                    trees.append(margins.grow(params, rng))
                    margins.advance(trees[-1:], self.rate)
                batch = trees[len(auc_history) :]
                for auc in packed_roc_auc(
                    val_margins.staged(batch, self.rate), len(batch), n_val
                ):
                    auc_history.append(auc)
                    if auc is not None and (
                        not best_round or auc > auc_history[best_round - 1]
                    ):
                        best_round = len(auc_history)
                val_margins.advance(batch, self.rate)
        model = None
        if best_trees := trees[: best_round or None]:
            model_class = "regression.GBTRegressionModel"
            weights = [self.rate] * len(best_trees)
            model = GBTRegressionModel(
                as_ensemble(spark, model_class, bins, best_trees, weights)
            )
        return BoostedClassifierModel(
            self.features, model, auc_history if best_round else [], n_val
        )


@dataclass(eq=False)
class BoostedClassifierModel(FittedModel):
    """Adds the ``probability`` of class 1 and the 0/1 ``prediction``.

    ``trees`` is truncated at the best round, while ``val_auc`` covers every round trained.
    ``trees`` is None if the training set lacks either class, and ``val_auc`` is empty if the
    validation set does.
    """

    features: Sequence[str]
    trees: GBTRegressionModel | None
    val_auc: Sequence[float]
    n_val: int

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = lit(0.0)
        if self.trees is not None:
            margin = ensemble_margin(
                df.sparkSession, self.trees, _feature_vector(self.features)
            )
        scored_df = df.withColumn("probability", sigmoid(margin))
        return scored_df.withColumn("prediction", decide(col("probability")))

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return ``n_val``, ``val_auc`` and ``is_best`` for each 1-based ``round_no``."""
        rounds = np.arange(1, len(self.val_auc) + 1, dtype=np.int32)
        columns = {
            "round_no": rounds,
            "n_val": np.full(len(rounds), self.n_val),
            "val_auc": np.array(self.val_auc, float),
            "is_best": rounds == (self.trees.getNumTrees if self.val_auc else 0),
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(eq=False)
class MulticlassBooster(Learner):
    """One-vs-rest gradient boosting on all features in the vector column ``features``.

    Each booster gives positives and negatives equal total weight to target balanced accuracy.
    Training uses all labelled rows, and its cost scales with the number of stored entries. As in
    MLlib's ``GBTClassifier``, the first tree fits the labels and later trees fit the gradients
    with learning rate ``rate``.
    """

    features: str
    label: str
    row_id: str
    rounds: int = 8
    rate: float = 0.5
    depth: int = 4
    min_leaf_rows: int = 5
    seed: int = SEED

    def _fit(self, df: DataFrame) -> "MulticlassBoosterModel":
        spark = df.sparkSession
        class_counts = count_by_class(df, self.label)
        n_rows = sum(class_counts.values())
        if len(class_counts) < 2:
            return MulticlassBoosterModel(self.features, list(class_counts), [])
        examples = df.dropna(subset=self.label).select(
            xxhash64(named(self.row_id)).alias("key"),
            (array_position(lit(list(class_counts)), col(self.label)) - 1).alias(
                "label"
            ),
            vector_to_entries(col(self.features)).alias("cells"),
        )
        bins = Bins.learn(examples, n_rows, self.min_leaf_rows)
        # MLlib's margins are half the log odds.
        weights = [0.5, *[self.rate] * (self.rounds - 1)]

        def fit_one_vs_rest(
            class_index: int, class_count: int
        ) -> GBTClassificationModel:
            params = TreeParams(
                positive=class_index,
                positive_weight=n_rows / class_count - 1,
                depth=self.depth,
                least_curvature=0.25,
                min_leaf_rows=self.min_leaf_rows,
            )
            trees, rng = [], np.random.default_rng(self.seed)
            with Margins(spark, blocks, bins, n_rows) as margins:
                for weight in weights:
                    trees.append(margins.grow(params, rng))
                    margins.advance(trees[-1:], 2 * weight)
            model_class = "classification.GBTClassificationModel"
            return GBTClassificationModel(
                as_ensemble(spark, model_class, bins, trees, weights)
            )

        with cached_blocks(examples, bins, n_rows) as blocks:
            fit_fns = [
                partial(fit_one_vs_rest, *args)
                for args in enumerate(class_counts.values())
            ]
            boosters = run_concurrently(spark, fit_fns)
        return MulticlassBoosterModel(self.features, list(class_counts), boosters)


@dataclass(eq=False)
class MulticlassBoosterModel(FittedModel):
    """Adds the ``prediction``: the class whose booster has the highest margin."""

    features: str
    classes: Sequence[Any]
    boosters: Sequence[GBTClassificationModel]

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.boosters:
            return df.withColumn("prediction", lit(next(iter(self.classes), None)))
        scored_df, raw_scores = with_raw_scores(df, self.features, self.boosters)
        margins = array(*[scores[1] for scores in raw_scores])
        return with_highest_class(scored_df, margins, self.classes, df.columns)
