"""Helpers for referencing columns whose names and types come from user-supplied files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a floating-point column. Other types are returned unchanged."""
    column = named(name)
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return when(~isnan(column), column)
    return column
