"""Numeric parsing, validation and deterministic random number generation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    java_method,
    lit,
    replace,
    shiftrightunsigned,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegralType

from fitloom.functions.columns import named, nan_to_null

# An unsigned ASCII decimal: "5", "5.", ".5", "5.5e-3".
UNSIGNED_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

_NUMBER = rf"\A[+-]?(?:{UNSIGNED_DECIMAL}|(?i:inf|infinity))\z"
_MANTISSA_BITS = 53


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def parse_number(cell: Column) -> Column:
    """Parse a value as a double, accepting decimal commas. Return null if it is not numeric.

    Infinities are accepted. The regex rejects inputs that a plain cast would allow, such as
    ``12F``, ``0x1p3`` and ``nan``.
    """
    text = trim(replace(cell.cast("string"), lit(","), lit(".")))
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a column with :func:`parse_number`, or by a direct cast for integers and doubles."""
    if isinstance(df.schema[name].dataType, (IntegralType, DoubleType)):
        return nan_to_null(df, name).cast("double")
    return parse_number(named(name))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_to_multiple(value: Column, step: float) -> Column:
    """Return ``step * floor(value / step)`` as a double, avoiding integer overflow."""
    quotient = value / step
    is_already_integral = F.abs(quotient) >= float(2**_MANTISSA_BITS)
    return (
        when(is_already_integral, quotient).otherwise(floor(quotient).cast("double"))
        * step
    )


def hashed_uniform(low: float, high: float, *key_cols: Column) -> Column:
    """Return a deterministic uniform value in ``[low, high)`` by hashing ``key_cols``.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    bits = shiftrightunsigned(xxhash64(*key_cols), 64 - _MANTISSA_BITS)
    return low + (high - low) * (bits / float(2**_MANTISSA_BITS))


def normal_two_sided_tail(z_score: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z_score``."""
    erfc = java_method(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), z_score / math.sqrt(2)
    )
    return when(z_score.isNotNull(), erfc.cast("double"))
