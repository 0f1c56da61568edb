"""Read whole files from directories into a DataFrame of relative ``path`` and binary ``content``.

Listing and reading are distributed across executors. Spark's built-in file source would skip empty
files and names starting with a dot or an underscore, which many cameras produce.
"""

import os
import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fitloom.runtime import filesystem
from fitloom.runtime.shipping import ship_package
from fitloom.runtime.workspace import checkpoint_with_metrics

PATH_SCHEMA = "path string"
FILE_SCHEMA = f"{PATH_SCHEMA}, content binary"

ENTRIES_PER_PAGE = 10_000
_FILES_PER_TASK = 1000
_FILES_PER_BATCH = 16


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-qualified URI to a PyArrow file system and path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", root)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root))


def _iter_entries(root: str, subdir: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_file)`` for each file or directory in ``subdir``.

    Local file systems are listed lazily. PyArrow returns a remote listing all at once.
    """
    arrow_fs, base_path = _resolve_filesystem(root)
    dir_path = f"{base_path}/{subdir}"
    if not isinstance(arrow_fs, fs.LocalFileSystem):
        entries = arrow_fs.get_file_info(
            fs.FileSelector(dir_path, allow_not_found=True)
        )
        yield from ((entry.base_name, entry.is_file) for entry in entries)
    elif os.path.isdir(dir_path):
        with os.scandir(dir_path) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir(follow_symlinks=False):
                    yield entry.name, entry.is_file()


def list_files(
    spark: SparkSession,
    root: str,
    subdirs: Sequence[str] = ("",),
    recursive: bool = False,
) -> DataFrame:
    """List the relative ``path`` of each file in ``root`` or in the given subdirectories.

    With ``recursive``, traverse breadth-first, listing each level's directories in parallel.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"No folder at {root}")
    root, page_size = filesystem.qualify_path(spark, root), ENTRIES_PER_PAGE

    def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subdir in (
            subdir for batch in batches for subdir in batch["path"].to_pylist()
        ):
            entries = _iter_entries(root, subdir)
            while page := list(islice(entries, page_size)):
                paths = [posixpath.join(subdir, name) for name, _ in page]
                yield pa.record_batch(
                    {"path": paths, "is_file": [is_file for _, is_file in page]}
                )

    ship_package(spark)
    pending = spark.createDataFrame(pa.table({"path": list(subdirs)}))
    n_folders = len(subdirs)
    files_by_level = []
    while n_folders:
        n_tasks = min(n_folders, 4 * spark.sparkContext.defaultParallelism)
        listing = pending.repartition(n_tasks).mapInArrow(
            list_pages, "path string, is_file boolean"
        )
        level, metrics = checkpoint_with_metrics(
            listing, n_folders=count_if(~col("is_file"))
        )
        files_by_level.append(level.where("is_file").select("path"))
        pending = level.where("NOT is_file")
        n_folders = metrics["n_folders"] if recursive else 0
    return reduce(DataFrame.union, files_by_level)


def repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths for reading, based on the file count and the default parallelism."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(max(parallelism, paths.count() // _FILES_PER_TASK), "path")


def with_content(paths: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` of the file at each ``path`` under ``root``. Also works on streams."""
    root = filesystem.qualify_path(paths.sparkSession, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = _resolve_filesystem(root)
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = []
                for path in chunk["path"].to_pylist():
                    with arrow_fs.open_input_file(f"{base_path}/{path}") as file:
                        contents.append(file.read())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    ship_package(paths.sparkSession)
    return paths.mapInArrow(read_files, FILE_SCHEMA)


def read_folders(
    spark: SparkSession, root: str, subdirs: Sequence[str] = ("",)
) -> DataFrame:
    """Read the files in ``root`` or in the given subdirectories, non-recursively."""
    return with_content(repartition_paths(list_files(spark, root, subdirs)), root)
