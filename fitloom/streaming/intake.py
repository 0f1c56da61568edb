"""Streaming image ingestion. Images that fail to decode are quarantined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, zeroifnull
from pyspark.sql.types import StructType

from fitloom.operators.images import decode
from fitloom.plans.pictures import CLASSES
from fitloom.sources.pictures import class_pictures
from fitloom.sources.versions import AppendTable, VersionedFolder
from fitloom.streaming.runner import process_available, read_file_stream

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_SCHEMA = (
    "path string, height int, width int, content binary, status string, label string"
)


def ingestion_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of ingested images, partitioned by ``status`` and ``label``."""
    versions = VersionedFolder(spark, f"{output_dir}/pictures")
    return AppendTable(versions, StructType.fromDDL(_SCHEMA), ("status", "label"))


def ingest_images(
    files: DataFrame, output_dir: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Ingest each new image in ``classes`` exactly once and return cumulative counts per class."""
    validated = decode(class_pictures(files, classes)).select(
        "*",
        "picture.height",
        "picture.width",
        when(isnull("picture"), QUARANTINED).otherwise(ACCEPTED).alias("status"),
    )
    table = ingestion_table(files.sparkSession, output_dir)
    process_available(validated.select(*table.schema.names), output_dir, table.append)
    return (
        table.read()
        .groupBy("label")
        .agg(
            count("*").alias("n_pictures"),
            count_if(col("status") == ACCEPTED).alias("n_readable"),
            zeroifnull(F.sum(col("height").cast("long") * col("width"))).alias(
                "n_pixels"
            ),
        )
    )


def ingest_class_folders(
    spark: SparkSession, root: str, output_dir: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Ingest the images added to the class directories under ``root`` since the last run."""
    files = read_file_stream(spark, root, classes, f"{output_dir}/arrivals")
    return ingest_images(files, output_dir, classes)
