"""Data profiling for raw tables before modeling. Each profile is computed in a single pass."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fitloom.functions.columns import named, nan_to_null
from fitloom.functions.numbers import as_number, finite_or_null, is_finite, parse_number
from fitloom.operators.layout import unpivot
from fitloom.operators.statistics import value_counts, with_proportion
from fitloom.runtime.workspace import checkpoint

NUMERIC = "numeric"
CATEGORICAL = "categorical"
# A column is numeric if at least this fraction of its rows, including nulls, parse as numbers.
NUMERIC_RATIO_THRESHOLD = Fraction(9, 10)
# Placeholder category for missing values.
MISSING_CATEGORY = "nan"


def to_category_string(frame: DataFrame, col_name: str) -> Column:
    """Cast a column of any type to string, replacing missing values with ``MISSING_CATEGORY``."""
    return coalesce(nan_to_null(frame, col_name).cast("string"), lit(MISSING_CATEGORY))


def _aggregate_per_column(
    frame: DataFrame, aggs_by_column: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row of aggregates per column, even for empty input (unlike ``groupBy``)."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *[aggs[metric].alias(metric) for metric in aggs]
        )
        for name, aggs in aggs_by_column.items()
    ]
    return frame.agg(array(*column_stats).alias("_columns")).select(inline("_columns"))


def _is_numeric(n_parsed: Column, n_rows: Column) -> Column:
    return (n_rows > 0) & (
        n_parsed * NUMERIC_RATIO_THRESHOLD.denominator
        >= n_rows * NUMERIC_RATIO_THRESHOLD.numerator
    )


def profile_missing_values(frame: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``n_rows`` and ``n_missing`` (null or NaN count)."""
    aggs_by_column = {
        name: {
            "position": lit(position),
            "n_rows": count("*"),
            "n_missing": count("*") - count(nan_to_null(frame, name)),
        }
        for position, name in enumerate(frame.columns)
    }
    return _aggregate_per_column(frame, aggs_by_column)


def column_kinds(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each column's ``kind`` and count its values that parse as numbers or are infinite."""
    parsed = frame.select(*[as_number(frame, name).alias(name) for name in columns])
    aggs_by_column = {
        name: {
            "n_rows": count("*"),
            "n_parsed": count(named(name)),
            "n_infinite": count(named(name)) - count_if(is_finite(named(name))),
        }
        for name in columns
    }
    kind = when(_is_numeric(col("n_parsed"), col("n_rows")), NUMERIC).otherwise(
        CATEGORICAL
    )
    return _aggregate_per_column(parsed, aggs_by_column).withColumn("kind", kind)


def approximate_medians(
    frame: DataFrame, columns: Sequence[str], relative_error: float = 1e-4
) -> DataFrame:
    """Compute ``n_finite`` and ``approx_median`` per numeric column using a bounded-size sketch."""
    string_cols = {name: named(name).cast("string") for name in columns}
    unpivoted = unpivot(frame, string_cols, "column_name", "_cell")
    unpivoted = unpivoted.withColumn("_number", parse_number(col("_cell")))
    finite_value = finite_or_null(col("_number"))
    summary = unpivoted.groupBy("column_name").agg(
        _is_numeric(count("_number"), count("*")).alias("_numeric"),
        count(finite_value).alias("n_finite"),
        approx_percentile(finite_value, 0.5, round(1 / relative_error)).alias(
            "approx_median"
        ),
    )
    return summary.where(col("_numeric") & (col("n_finite") > 0)).drop("_numeric")


def approximate_category_counts(
    frame: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    lg_config_k: int = 14,
) -> DataFrame:
    """Compute ``n_rows`` and the cardinality ``approx_categories`` per group and column.

    Uses a HyperLogLog sketch, which has a standard error of 0.8% at the default size.
    """
    string_cols = {name: to_category_string(frame, name) for name in columns}
    unpivoted = unpivot(frame, string_cols, "column_name", "_category", keys)
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("_category"), lg_config_k)
    # The self-union makes the estimate use only the registers, so it is independent of row order.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return unpivoted.groupBy(*keys, "column_name").agg(
        count("*").alias("n_rows"), estimate.alias("approx_categories")
    )


def class_distribution(frame: DataFrame, label: str) -> DataFrame:
    """Return the count ``n`` and proportion ``share`` of each non-null label."""
    return with_proportion(
        checkpoint(value_counts(frame.where(col(label).isNotNull()), [label]))
    )


def class_balance(frame: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` to :func:`class_distribution`: negatives / positives for label 1, else 1."""
    distribution = class_distribution(frame, label)
    n_neg = distribution.where(col(label) == 0).agg(zeroifnull(F.sum("n"))).scalar()
    return distribution.withColumn(
        "weight", when(col(label) == 1, n_neg / col("n")).otherwise(1.0)
    )
