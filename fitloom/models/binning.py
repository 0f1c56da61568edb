"""Feature binning, with binned examples packed into cached blocks for repeated boosting passes.

Each example has a hashed ``key``, an integer ``label`` and its sparse feature entries in ``cells``.
Only stored entries are kept, so the size of an example does not depend on the number of features.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, when

from fitloom.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    running_count,
    running_sum,
)
from fitloom.runtime.shipping import ship_java_class, ship_package

QUANTILES = 32

_ROWS_PER_BLOCK = 10_000
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Bins:
    """Histogram bins for ``features``, indexed consecutively across all features.

    For each bin, ``column`` is its feature's index in ``features`` and ``upper`` is its inclusive
    upper bound.
    """

    features: np.ndarray
    column: np.ndarray
    upper: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, n_rows: int, min_leaf_rows: int = 1) -> "Bins":
        """Bin each feature by the exact quantiles of its non-zero values, with a bin for zero.

        Low-cardinality features get one bin per value. Features with fewer than ``min_leaf_rows``
        non-zero rows cannot split any node, so they get no bins.
        """
        value, count = col("value"), col("count")
        entries = examples.select(inline("cells")).where(
            (value != 0) & (F.abs(value) < math.inf)
        )
        counts = entries.groupBy("index", "value").count()
        ranked = OrderedGroups.of(counts, ["index"], ["value"], n_rows).scan(
            rank=running_count(),
            n_values=running_count(WindowFrame.WHOLE),
            lower=running_sum(count),
            total=running_sum(count, WindowFrame.WHOLE),
        )
        quantile = floor(QUANTILES * (col("lower") + count / 2) / col("total"))
        bucket = when(col("n_values") <= QUANTILES, col("rank")).otherwise(quantile)
        splittable_df = ranked.rows.where(col("total") >= min_leaf_rows)
        range_aggs = F.min(value).alias("low"), F.max(value).alias("high")
        ranges = (
            splittable_df.groupBy("index", bucket, value > 0).agg(*range_aggs).toArrow()
        )

        features = np.union1d([0], ranges["index"])
        column = np.searchsorted(features, np.append(ranges["index"], features))
        low, high = (
            np.append(ranges[bound], np.zeros(len(features)))
            for bound in ("low", "high")
        )
        order = np.lexsort((low, column))
        midpoints = high[order] / 2 + np.roll(low[order], -1) / 2
        is_last = np.diff(column[order], append=len(features)) > 0
        return cls(features, column[order], np.where(is_last, np.inf, midpoints))

    @cached_property
    def edges(self) -> np.ndarray:
        """The index of each column's first bin, followed by the total number of bins."""
        return np.searchsorted(self.column, np.arange(len(self.features) + 1))

    @cached_property
    def zeros(self) -> np.ndarray:
        """The index of the bin containing zero, for each column."""
        return self.locate(np.arange(len(self.features)), np.zeros(len(self.features)))

    def locate(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each (column, value) pair. NaN sorts as the highest value."""
        # Complex numbers sort lexicographically, so they serve as (column, value) search keys.
        bounds = np.column_stack([self.column, self.upper]).view(complex).ravel()
        search_keys = (
            np.column_stack([columns, np.fmin(values, np.inf)]).view(complex).ravel()
        )
        return np.searchsorted(bounds, search_keys)

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Bin a batch of examples and serialize it as a single row of packed arrays."""
        index, value = (
            field.to_numpy() for field in pc.list_flatten(batch["cells"]).flatten()
        )
        has_bins = np.isin(index, self.features)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(batch["cells"]).to_numpy())
        )
        bins = self.locate(
            np.searchsorted(self.features, index[has_bins]), value[has_bins]
        )
        arrays = {
            "keys": batch["key"].to_numpy(),
            "labels": batch["label"].to_numpy().astype(np.int32),
            "offsets": np.append(0, np.cumsum(has_bins))[offsets].astype(np.int32),
            "bins": bins.astype(np.int32),
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def tree_tasks(spark: SparkSession) -> JavaObject:
    """Return the JVM ``TreeTasks`` functions that operate on blocks."""
    return ship_java_class(spark, resources.files(__package__) / "TreeTasks.java")


def cache_level(spark: SparkSession) -> JavaObject:
    """Return the JVM storage level that keeps arrays deserialized in memory and spills to disk."""
    return spark.sparkContext._getJavaStorageLevel(StorageLevel.MEMORY_AND_DISK_DESER)


@contextmanager
def cached_blocks(examples: DataFrame, bins: Bins, n_rows: int) -> Iterator[JavaObject]:
    """Yield the examples as a cached JVM RDD of blocks.

    The RDD is checkpointed to truncate the lineage that would otherwise be sent with every task.
    """
    spark = examples.sparkSession
    ship_package(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                yield bins.pack(batch.slice(start, _ROWS_PER_BLOCK))

    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    df = examples.repartition(
        max(2, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK)), "key"
    )
    packed_df = df.mapInArrow(
        pack, "keys binary, labels binary, offsets binary, bins binary"
    )
    blocks = (
        packed_df._jdf.javaRDD()
        .map(tree_tasks(spark).unpack())
        .persist(cache_level(spark))
    )
    try:
        blocks.checkpoint()
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist(False)
