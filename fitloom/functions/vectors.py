"""Operations on dense and sparse vectors stored in array columns.

A sparse row is an array of *entries*, ``array<struct<index:int, value:double>>``, sorted by index.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    from_json,
    lit,
    raise_error,
    sequence,
    sqrt,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

SPARSE_ENTRIES_TYPE = "array<struct<index:int,value:double>>"


def zip_vectors(first: Column, second: Column) -> Column:
    """Zip two length-n vectors into an n-by-2 matrix. Raise an error if their lengths differ."""
    length_mismatch = array_size(first) != array_size(second)
    pairs = zip_with(first, second, lambda left, right: array(left, right))
    return when(
        length_mismatch, raise_error("Vectors to zip differ in length")
    ).otherwise(pairs)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an integer array of length ``size``."""
    zero = lit(0)
    return concat(
        array_repeat(zero, index), array(lit(1)), array_repeat(zero, size - 1 - index)
    )


def cell(index: Column, value: Column) -> Column:
    """Build a single ``(index, value)`` entry of a sparse row."""
    return struct(index.cast("int").alias("index"), value.cast("double").alias("value"))


def numbers_to_entries(columns: Sequence[Column]) -> Column:
    """Build a sparse row with one index per input column, omitting zeros and nulls."""
    entries = array(*[cell(lit(index), column) for index, column in enumerate(columns)])
    return F.filter(entries, lambda entry: entry["value"] != 0)


def vector_to_entries(vector: Column) -> Column:
    """Extract the stored entries of a sparse or dense MLlib vector."""
    vector_struct = unwrap_udt(vector)
    indices = coalesce(
        vector_struct["indices"], sequence(lit(0), F.size(vector_struct["values"]) - 1)
    )
    return arrays_zip(indices, vector_struct["values"]).cast(SPARSE_ENTRIES_TYPE)


def entries_to_vector(entries: Column, size: int) -> Column:
    """Convert entries to a sparse MLlib vector. A null array produces the zero vector.

    Spark cannot cast to ``VectorUDT``, but its JSON parser can build one without leaving the JVM.
    """
    entries = coalesce(entries, array().cast(SPARSE_ENTRIES_TYPE))
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), wrapper_schema)[
        "vector"
    ]


def scale_entries(entries: Column, factors: Column) -> Column:
    """Multiply each entry of a sparse row by the factor at its index."""
    return transform(
        entries,
        lambda entry: cell(entry["index"], entry["value"] * factors[entry["index"]]),
    )


def l2_normalize(entries: Column) -> Column:
    """Scale a sparse row to unit L2 norm. Assumes the row has no explicit zeros."""

    def divide_by_norm(sum_squares: Column) -> Column:
        return transform(
            entries,
            lambda entry: cell(entry["index"], entry["value"] / sqrt(sum_squares)),
        )

    return aggregate(
        entries["value"], lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
    )


def concat_entries(blocks: Sequence[tuple[Column, int]]) -> Column:
    """Concatenate sparse rows horizontally. Each block is an ``(entries, width)`` pair."""

    def shift_indices(entries: Column, offset: int) -> Column:
        return transform(
            entries, lambda entry: cell(entry["index"] + offset, entry["value"])
        )

    shifted_blocks, offset = [], 0
    for entries, width in blocks:
        shifted_blocks.append(shift_indices(entries, offset))
        offset += width
    return concat(*shifted_blocks)
