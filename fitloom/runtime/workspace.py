"""Scratch space and checkpoints on storage shared by all executors.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fitloom.runtime import filesystem
from fitloom.runtime.session import unless_chosen

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OBSERVATION_WAIT_SECONDS = 30

Store = Callable[[DataFrame], DataFrame]

# Shuffle files are not read again once a table is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fitloom-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage, setting it if needed.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _local_temp_folder().name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reread(frame: DataFrame, path: str) -> DataFrame:
    with unless_chosen(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_table(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` as a Parquet table on shared storage and read it back.

    Unlike a checkpoint, the table is compressed, has a known size and supports column pruning.
    """
    return _write_and_reread(frame, scratch_folder(frame.sparkSession, prefix))


@contextmanager
def temporary_tables(spark: SparkSession, prefix: str) -> Iterator[Store]:
    """Yield a function like ``store_table`` whose tables are deleted on exit."""
    with filesystem.temporary_folder(spark, shared_folder(spark), prefix) as temp_dir:
        yield lambda frame: _write_and_reread(frame, f"{temp_dir}/{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute aggregate metrics over it in the same pass.

    Spark delivers observed metrics through a listener event, which a busy application may drop.
    If they do not arrive before the timeout, they are computed from the checkpoint instead.
    """
    observation, observed = Observation(), {}
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    checkpointed = checkpoint(frame.observe(observation, *agg_exprs))
    metrics_thread = threading.Thread(
        target=lambda: observed.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_WAIT_SECONDS)
    return checkpointed, observed or checkpointed.agg(*agg_exprs).first().asDict()
