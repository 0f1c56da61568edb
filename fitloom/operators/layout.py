"""Reshaping and partitioning helpers that leave data values unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so Spark runs no tasks for it."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_parallelism(df: DataFrame, min_splits_per_core: int = 2) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    Scans that already meet ``min_splits_per_core`` are unchanged, so large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if df.rdd.getNumPartitions() < min_splits_per_core * cores
        else df
    )


def filter_to_key_range(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Keep the stored rows whose non-null ``key`` is between the batch's minimum and maximum.

    The bounds are pushed down to the scan, so a table sorted by the key skips most of its files.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return stored_df.where(col(key).between(lit(min_key), lit(max_key)))


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so later filters reuse computed columns instead of recomputing."""
    return df.select(inline(array(struct("*"))))


def unpivot(
    df: DataFrame,
    values: Mapping[str, Column],
    var_col: str,
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, name and value per input row and entry of ``values``."""
    entries = [
        struct(lit(name).alias(var_col), expr.alias(value_col))
        for name, expr in values.items()
    ]
    return df.select(*id_cols, inline(array(*entries)))


def partition_by_task(df: DataFrame, task_col: str, n_tasks: int) -> DataFrame:
    """Assign tasks to partitions round-robin by the zero-based integer column ``task_col``.

    Hash partitioning would cause skew, putting several heavy tasks in one partition and leaving
    others empty. A later ``groupBy(task_col)`` needs no further shuffle.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    return df.repartitionById(min(n_tasks, max_partitions), col(task_col))
