"""Histogram-based gradient boosting using Spark aggregations over cached blocks of binned rows.

Each tree level runs as one shuffle-free job that sums gradients per node and bin. Only these sums
are collected to the driver. They are fixed-point integers, so results do not depend on
partitioning or task completion order.
"""

import base64
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.models.binning import Bins, cache_level, tree_tasks

_GRADIENT, _CURVATURE, _ROWS = range(3)
_NODE_FIELDS = 6
_STEPS_PER_CHECKPOINT = 20
# Above this size, per-task histograms are merged on the executors before being collected.
_BYTES_TO_COLLECT = 32 << 20
# A response larger than Py4J's 8 KB buffer waits about 40 ms for a delayed TCP ACK.
_SUMS_PER_CALL = 750


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for trees that separate the label ``positive`` from the rest under log loss.

    Rows are subsampled per tree and columns per node. Each row's Hessian (curvature) is floored at
    ``least_curvature``; a floor of 1/4 makes all Hessians equal, which gives plain gradient steps.
    """

    positive: int
    positive_weight: float
    depth: int
    least_curvature: float
    min_leaf_curvature: float = 0.0
    min_leaf_rows: int = 1
    row_share: float = 1.0
    column_share: float = 1.0


@dataclass(frozen=True)
class Tree:
    """Nodes in the ``TreeTasks`` layout, with per-node gradient sum, Hessian sum and row count."""

    nodes: np.ndarray
    sums: np.ndarray

    @property
    def values(self) -> np.ndarray:
        """Each node's Newton step, rounded so that floating-point error does not break ties."""
        gradient = self.sums[:, _GRADIENT]
        hessian = self.sums[:, _CURVATURE]
        return np.round(gradient / np.where(hessian > 0, hessian, 1), 12)


class Margins:
    """Context manager that caches each row's margin: the summed output of the trees so far."""

    def __init__(
        self, spark: SparkSession, blocks: JavaObject, bins: Bins, n_rows: int
    ) -> None:
        self._spark = spark
        self._blocks = blocks
        self._bins = bins
        self._tasks = tree_tasks(spark)
        self._level = cache_level(spark)
        self._n_tasks = blocks.getNumPartitions()
        # Balanced class weights total at most 2 * n_rows, so the fixed-point sums cannot overflow.
        self._unit = 2.0 ** (61 - n_rows.bit_length())
        self._paired = blocks.zip(blocks.map(self._tasks.evenOdds()))
        self._cached: list[JavaObject] = []
        self._steps = 0

    def __enter__(self) -> "Margins":
        return self

    def __exit__(self, *_: object) -> None:
        for margins in self._cached:
            margins.unpersist(False)

    def advance(self, trees: Sequence[Tree], rate: float) -> None:
        """Add ``trees`` to the margins. The next job computes the update from the cached ones."""
        margins = self._paired.map(
            self._tasks.advance(*_serialize_trees(trees, rate))
        ).persist(self._level)
        self._cached.append(margins)
        self._steps += 1
        if self._steps % _STEPS_PER_CHECKPOINT == 0:
            margins.checkpoint()
            margins.count()
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist(False)
        self._paired = self._blocks.zip(margins)

    def staged(self, trees: Sequence[Tree], rate: float) -> DataFrame:
        """Return packed ``labels`` and staged ``scores`` per block, with one ``model`` per tree."""
        scores_rdd = self._paired.flatMap(
            self._tasks.staged(*_serialize_trees(trees, rate))
        )
        struct_type = getattr(self._spark._jvm, "org.apache.spark.sql.types.StructType")
        schema = struct_type.fromDDL("model int, labels binary, scores binary")
        return DataFrame(
            self._spark._jsparkSession.createDataFrame(scores_rdd, schema), self._spark
        )

    def grow(self, params: TreeParams, rng: np.random.Generator) -> Tree:
        """Fit one tree to the gradients at the current margins."""
        bins = self._bins
        seed = int(rng.integers(1 << 62))
        nodes = np.zeros((1, _NODE_FIELDS), np.int32)
        level = np.arange(1)
        hist, sums = self._histograms(params, seed, nodes, level)
        min_hessian = min(
            params.min_leaf_curvature * self._unit, sums[0, _CURVATURE] / 4
        )
        for remaining_depth in reversed(range(params.depth)):
            splits, split_bins, left = _find_best_splits(
                bins, hist, sums[level], params, min_hessian, rng
            )
            if not len(splits):
                break
            parents = level[splits]
            column = bins.column[split_bins]
            children = len(nodes) + np.arange(2 * len(parents)).reshape(-1, 2)
            col_bins = bins.edges[column], bins.edges[column + 1], bins.zeros[column]
            nodes[parents] = np.column_stack(
                [children[:, 0] - parents, column, *col_bins, split_bins]
            )
            nodes = np.vstack(
                [nodes, np.zeros((children.size, _NODE_FIELDS), np.int32)]
            )
            sums = np.vstack(
                [sums, np.hstack([left, sums[parents] - left]).reshape(-1, 3)]
            )
            if remaining_depth:
                # Histogram subtraction: the larger child is the parent minus the smaller child.
                size_order = sums[children, _ROWS].argsort(axis=1, stable=True)
                smaller, larger = np.take_along_axis(children, size_order, axis=1).T
                smaller_hist, _ = self._histograms(params, seed, nodes, smaller)
                level = np.concatenate([smaller, larger])
                hist = np.concatenate([smaller_hist, hist[splits] - smaller_hist])
        return Tree(nodes, sums / [self._unit, self._unit, 1])

    def _histograms(
        self, params: TreeParams, seed: int, nodes: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bin sums and the totals of the sampled rows in each of ``leaves``."""
        bins, n_bins = self._bins, len(self._bins.column)
        leaf_indices = np.full(len(nodes), -1, np.int32)
        leaf_indices[leaves] = np.arange(len(leaves))
        weights = self._unit, self._unit * params.positive_weight
        settings = np.array([params.row_share, *weights, params.least_curvature])
        partition_fn = self._tasks.histograms(
            nodes.tobytes(),
            leaf_indices.tobytes(),
            n_bins,
            seed,
            params.positive,
            settings.tobytes(),
        )
        if self._n_tasks * len(leaves) * n_bins * 3 * 8 > _BYTES_TO_COLLECT:
            total = self._paired.mapPartitions(partition_fn).treeReduce(
                self._tasks.add()
            )
        else:
            total = self._tasks.total(self._paired, partition_fn)
        offsets = range(0, len(leaves) * (n_bins + 1) * 3, _SUMS_PER_CALL)
        chunks = (
            self._tasks.encode(total, offset, _SUMS_PER_CALL) for offset in offsets
        )
        flat = np.frombuffer(b"".join(map(base64.b64decode, chunks)), np.int64)
        hist, sums = np.split(flat.reshape(len(leaves), -1, 3).copy(), [n_bins], axis=1)
        # Missing sparse entries are implicit zeros, so add them to each column's zero bin.
        hist[:, bins.zeros] += sums - np.add.reduceat(hist, bins.edges[:-1], axis=1)
        return hist, sums[:, 0]


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    hessian = sums[..., _CURVATURE]
    return sums[..., _GRADIENT].astype(float) ** 2 / np.where(hessian > 0, hessian, 1)


def _find_best_splits(
    bins: Bins,
    hist: np.ndarray,
    sums: np.ndarray,
    params: TreeParams,
    min_hessian: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with positive split gain, and the last bin and sums of each left child."""
    # Subtracting the total from each column's last bin resets the running sum for the next column.
    left = hist.copy()
    left[:, bins.edges[1:] - 1] -= sums[:, None]
    left = left.cumsum(axis=1)
    right = sums[:, None] - left
    min_sums = np.minimum(left, right)
    n_columns = len(bins.features)
    column_mask = np.arange(n_columns) < max(
        math.ceil(params.column_share * n_columns), 1
    )
    valid = rng.permuted(np.tile(column_mask, (len(sums), 1)), axis=1)[:, bins.column]
    valid &= (min_sums[..., _ROWS] >= params.min_leaf_rows) & (
        min_sums[..., _CURVATURE] >= min_hessian
    )
    split_scores = np.where(valid, _loss_reduction(left) + _loss_reduction(right), 0)
    splits = np.flatnonzero(
        split_scores.max(axis=1) > _loss_reduction(sums) * (1 + 1e-12)
    )
    split_bins = split_scores[splits].argmax(axis=1)
    return splits, split_bins, left[splits, split_bins]


def _serialize_trees(trees: Sequence[Tree], rate: float) -> tuple[bytes, bytes, bytes]:
    nodes = np.concatenate([tree.nodes for tree in trees])
    steps = rate * np.concatenate([tree.values for tree in trees])
    roots = np.cumsum([0, *[len(tree.nodes) for tree in trees[:-1]]], dtype=np.int32)
    return nodes.tobytes(), steps.tobytes(), roots.tobytes()


def as_ensemble(
    spark: SparkSession,
    kind: str,
    bins: Bins,
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> JavaObject:
    """Build an MLlib ensemble through Py4J, since its constructor is not exposed in Python."""
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    tasks = tree_tasks(spark)
    tree_class = getattr(
        jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
    )
    java_trees = new_array(tree_class, len(trees))
    java_weights = new_array(jvm.double, len(trees))
    uid = f"trees_{uuid.uuid4().hex}"
    n_features = int(bins.features[-1]) + 1
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        child_offsets, column, *_, split_bin = tree.nodes.T
        score = _loss_reduction(tree.sums)
        gain = np.zeros(len(child_offsets))
        inner = np.flatnonzero(child_offsets)
        left = inner + child_offsets[inner]
        gain[inner] = (score[left] + score[left + 1] - score[inner]) / tree.sums[
            inner, _CURVATURE
        ]
        split_fields = child_offsets, bins.features[column], bins.upper[split_bin]
        node_data = np.column_stack(
            [*split_fields, tree.values, gain, tree.sums[:, _CURVATURE:]]
        )
        java_trees[i] = tasks.asModel(f"{uid}_{i}", node_data.tobytes(), n_features)
        java_weights[i] = float(weight)
    return getattr(jvm, f"org.apache.spark.ml.{kind}")(uid, java_trees, java_weights)


def ensemble_margin(
    spark: SparkSession, model: GBTRegressionModel, vectors: Column
) -> Column:
    """Predict margins from flat arrays, as the model's linked nodes do not fit in the CPU cache."""
    return Column(
        tree_tasks(spark).predict(spark.sparkContext._jsc, model._java_obj, vectors._jc)
    )
