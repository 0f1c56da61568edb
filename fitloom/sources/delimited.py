"""CSV and TSV readers and writers.

Files are UTF-8 with a header. Fields containing the separator, a quote or a line break are
quoted, embedded quotes are doubled, backslashes are literal and empty fields are null.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from fitloom.functions.columns import named, nan_to_null
from fitloom.operators.ordering import top_n_per_group, with_rank
from fitloom.runtime import filesystem
from fitloom.runtime.workspace import shared_folder

COMMA = ","
TAB = "\t"
PREVIEW_ROWS = 5

_FILE_ORDER_COLUMNS = ("_file", "_block", "_line")


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = COMMA,
    schema: StructType | str | None = None,
    infer_types: bool = True,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read a delimited file or a directory of files, each with its own header.

    If ``schema`` is given, the headers must match it. Otherwise types are inferred in an extra
    pass, or all columns are read as strings if ``infer_types`` is false. Multiline files are not
    splittable, so disable ``line_breaks_in_fields`` for very large files that do not need it.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=separator,
        header=True,
        escape='"',
        multiLine=line_breaks_in_fields,
        inferSchema=infer_types and schema is None,
        enforceSchema=schema is None,
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = COMMA, header: bool = True
) -> None:
    """Write one file per partition to the new directory ``path``. NaN is written as null."""
    output = df.select(*[nan_to_null(df, name).alias(name) for name in df.columns])
    output.write.csv(
        path,
        sep=separator,
        header=header,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_sorted_csv(
    df: DataFrame,
    sort_col: str,
    columns: Sequence[str],
    path: str,
    header: bool = True,
    single_file: bool = False,
) -> str:
    """Write CSV sorted by ``sort_col`` in ascending order and return the output path.

    By default the output is the new directory ``path``, whose part files must be read in name
    order. With ``single_file`` it is ``<path>.csv``, which overwrites any existing file and gets a
    single header, if requested, even when there are no rows. The executors still sort and format
    the rows; the driver only concatenates the part files as a byte stream.
    """
    spark = df.sparkSession
    ordered = df.orderBy(named(sort_col)).select(*map(named, columns))
    if not single_file:
        write_delimited(ordered, path, header=header)
        return path
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerows(
        [columns] if header else []
    )
    with filesystem.temporary_folder(spark, shared_folder(spark), "csv") as temp_dir:
        write_delimited(ordered, f"{temp_dir}/rows", header=False)
        names = filesystem.list_names(spark, f"{temp_dir}/rows")
        names = [name for name in names if name.startswith("part-")]
        part_paths = [
            f"{temp_dir}/rows/{name}" for name in sorted(names, key=_part_number)
        ]
        filesystem.concat_files(
            spark, header_buffer.getvalue().encode(), part_paths, f"{path}.csv"
        )
    return f"{path}.csv"


def _part_number(name: str) -> int:
    return int(name.split("-")[1])


def _with_file_order(df: DataFrame) -> DataFrame:
    order_exprs = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return df.withColumns(dict(zip(_FILE_ORDER_COLUMNS, order_exprs)))


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add zero-based row numbers in file order to a DataFrame read directly from files.

    If the column ``name`` already exists, cast it to long instead.
    """
    if name in df.columns:
        return df.withColumn(name, named(name).cast("long"))
    return with_rank(_with_file_order(df), _FILE_ORDER_COLUMNS, name).drop(
        *_FILE_ORDER_COLUMNS
    )


def preview(spark: SparkSession, path: str, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` CSV rows in file order, as strings, with their ``position``."""
    df = read_delimited(spark, path, infer_types=False)
    first_rows = top_n_per_group(
        _with_file_order(df), _FILE_ORDER_COLUMNS, n_rows, "position"
    )
    return first_rows.select("position", *map(named, df.columns))


def resolve_paths(
    spark: SparkSession, names: Sequence[str], locations: Sequence[str]
) -> list[str]:
    """Return the paths of ``names`` in the first location that contains all of them."""
    for location in locations:
        paths = [f"{location}/{name}" for name in names]
        if all(filesystem.exists(spark, path) for path in paths):
            return paths
    raise FileNotFoundError(
        f"No location has all of {', '.join(names)}. Looked in: {', '.join(locations)}"
    )
