"""Data cleaning: deduplication, imputation, outlier filtering and row id assignment."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from fitloom.functions.columns import named
from fitloom.functions.numbers import as_number, finite_or_null
from fitloom.operators.layout import unpivot
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import with_rank
from fitloom.operators.statistics import medians


def drop_duplicate_rows(frame: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, keeping the lowest id. Supports streaming."""
    dedup_cols = [named(name) for name in frame.columns if name != id_col]
    deduplicated_df = frame.groupBy(*dedup_cols).agg(F.min(id_col).alias(id_col))
    return deduplicated_df.select(*map(named, frame.columns))


def within_cap(target: Column, cap: float) -> Column:
    """Check that ``target`` is finite and at most ``cap``, in a form that allows pushdown."""
    return (target > -math.inf) & (target <= cap)


def find_first_existing_column(
    frame: DataFrame, candidates: Sequence[str]
) -> str | None:
    """Return the first candidate that is a column of ``frame``, or None."""
    return next((name for name in candidates if name in frame.columns), None)


def with_row_id(
    frame: DataFrame, candidates: Sequence[str], order_by: str, id_col: str
) -> DataFrame:
    """Add a row id from the first existing candidate column, or else the rank by ``order_by``."""
    column = find_first_existing_column(frame, candidates)
    return (
        frame.withColumn(id_col, named(column))
        if column
        else with_rank(frame, [order_by], id_col)
    )


def with_finite_numbers(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the columns as numbers, replacing unparseable and non-finite values with null."""
    parsed_df = frame.withColumns({name: as_number(frame, name) for name in columns})
    return parsed_df.withColumns(
        {name: finite_or_null(named(name)) for name in columns}
    )


def column_medians(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` per group and ``column_name``, for all columns in one pass."""
    long_df = unpivot(
        frame, {name: named(name) for name in columns}, "column_name", "_value", keys
    )
    return medians(long_df, [*keys, "column_name"], "_value").select(
        *keys, "column_name", "median"
    )


def impute_group_medians(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Parse the columns and impute missing, unparseable or non-finite values with group medians.

    ``n_imputed`` counts these values in each row.
    """
    parsed_df = with_finite_numbers(frame, columns)
    map_agg = map_from_entries(collect_list(struct("column_name", "median")))
    medians_df = (
        column_medians(parsed_df, columns, keys)
        .groupBy(*keys)
        .agg(map_agg.alias("_medians"))
    )
    imputed_cols = {
        name: coalesce(named(name), try_element_at(col("_medians"), lit(name)))
        for name in columns
    }
    null_count = sum(named(name).isNull().cast("int") for name in columns)
    if keys:
        joined_df = Lookup.store(medians_df, keys).attach(parsed_df)
    else:
        joined_df = parsed_df.withColumn("_medians", medians_df.scalar())
    return joined_df.withColumns({**imputed_cols, "n_imputed": null_count}).drop(
        "_medians"
    )
