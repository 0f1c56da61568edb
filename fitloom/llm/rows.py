"""Helpers to preserve input columns across operators and to filter, deduplicate and sample rows."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, xxhash64

from fitloom.functions.columns import named
from fitloom.operators.sampling import sample_at_most

ROW = "row"

_MAX_SAMPLE_PARTITIONS = 64


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in the ``row`` struct to avoid name clashes, and add ``temp_cols``."""
    columns = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(struct("*").alias(ROW), *columns)


def unpack_columns(df: DataFrame, output_cols: Sequence[str] = ()) -> DataFrame:
    """Restore the packed columns and append ``output_cols``, which replace any of the same name."""
    replaced = {name.lower() for name in output_cols}
    original_cols = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[col(ROW)[name].alias(name) for name in original_cols], *output_cols
    )


def apply_preserving_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply a transform that needs only ``input_cols``, and return exactly the original columns.

    The other columns are temporarily renamed so that the transform cannot overwrite them.
    """
    names = [
        name if name in input_cols else f"carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*names)).select(*names).toDF(*df.columns)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct only once."""
    temp_col = f"record_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct_col)
    fields = {
        name: col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def first_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row per key. Spark applies this limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")


def filter_kept_documents(
    documents: DataFrame, dedup_results: DataFrame, text: str, doc_id: str
) -> DataFrame:
    """Return one row per ``doc_id`` flagged as ``kept``, plus all rows with a null ID."""
    packed = pack_columns(documents, doc_id=named(doc_id), order=xxhash64(named(text)))
    unique_by_id = first_per_key(
        packed.where(isnotnull("doc_id")), "doc_id", col("order")
    )
    retained = unique_by_id.join(dedup_results.where("kept"), "doc_id", "semi")
    return unpack_columns(retained.unionByName(packed.where(isnull("doc_id"))))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return a seeded sample of at most ``max_rows`` rows, keeping only the maximum row per key."""
    sampled = pack_columns(
        sample_at_most(df, key, max_rows, seed), hash=xxhash64(named(key))
    )
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _MAX_SAMPLE_PARTITIONS
    )
    return unpack_columns(first_per_key(sampled, "hash", col(ROW).desc())).repartition(
        n_partitions
    )
