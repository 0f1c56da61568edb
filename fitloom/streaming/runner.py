"""Helpers for incremental jobs that process the files added since their last run.

A *job* takes a stream and a job directory. It processes the available data, stops, and returns its
output table. Offsets and state are checkpointed in the job directory, and writes are idempotent per
micro-batch, so a job can be scheduled as often as needed and restarted after any failure.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.runtime import filesystem
from fitloom.runtime.session import unless_chosen
from fitloom.sources.folders import (
    PATH_SCHEMA,
    list_files,
    repartition_paths,
    with_content,
)

# By default Spark skips files a week older than the newest one; raise maxFileAge to include them.
_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` as a stream, including subdirectories."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **_SOURCE_OPTIONS
    )
    return reader.schema(schema).parquet(input_dir)


def read_file_stream(
    spark: SparkSession, root: str, subdirs: Sequence[str], manifest_dir: str
) -> DataFrame:
    """Stream the files in ``subdirs`` of ``root`` as rows of relative ``path`` and ``content``.

    Spark's file source ignores empty files and names that start with a dot or an underscore.
    Each call therefore runs a batch file listing and appends the new paths to a Parquet manifest
    in ``manifest_dir``, which is the streaming source. Files must be complete when they appear.
    """
    paths_df = list_files(spark, root, subdirs)
    if filesystem.exists(spark, manifest_dir):
        paths_df = paths_df.join(
            spark.read.schema(PATH_SCHEMA).parquet(manifest_dir), "path", "anti"
        )
    repartition_paths(paths_df).write.mode("append").parquet(manifest_dir)
    return with_content(read_parquet_stream(spark, manifest_dir, PATH_SCHEMA), root)


def process_available(
    stream_df: DataFrame, job_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data, passing each batch's new or updated rows to ``write_batch``.

    Unless overridden in the session config, state is stored in RocksDB, so it can exceed executor
    memory, with one partition per core.
    """
    spark = stream_df.sparkSession
    n_cores = str(spark.sparkContext.defaultParallelism)
    with unless_chosen(
        spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": n_cores}
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{job_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
