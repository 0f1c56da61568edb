"""Feature encoders for categorical, multi-valued and numeric columns.

Vocabularies are stored as DataFrames, so a column may have as many categories as rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
    zeroifnull,
)

from fitloom.functions.columns import named, nan_to_null
from fitloom.functions.numbers import finite_or_null
from fitloom.functions.text import null_to_empty, words
from fitloom.models.base import FittedModel, Learner
from fitloom.operators.layout import unpivot
from fitloom.operators.lookup import Lookup, join_lookups, estimate_row_bytes
from fitloom.operators.ordering import with_rank
from fitloom.operators.profiling import to_category_string
from fitloom.operators.statistics import value_counts
from fitloom.runtime.workspace import checkpoint_with_metrics

UNSEEN_CODE = -1
OTHER = "other"


@dataclass(eq=False)
class ConstantImputer(FittedModel):
    """Fills missing values with a per-column constant."""

    fillers: dict[str, str | float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.fillna(self.fillers)


@dataclass(eq=False)
class CompositeKey(FittedModel):
    """Concatenates string columns into a composite key, treating nulls as empty strings."""

    columns: Sequence[str]
    separator: str
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        parts = [null_to_empty(col(name)) for name in self.columns]
        return df.withColumn(self.output, concat_ws(self.separator, *parts))


@dataclass(eq=False)
class OrdinalEncoder(Learner):
    """Learns zero-based ordinal codes for each column's categories, in code point order."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> "OrdinalEncoderModel":
        string_cols = {name: to_category_string(df, name) for name in self.columns}
        categories = unpivot(df, string_cols, "column_name", "category").distinct()
        codes = with_rank(categories, ["category"], "code", ["column_name"])
        predicates = [col("column_name") == name for name in self.columns]
        row_bytes = estimate_row_bytes(["category", "code"])
        codes, metrics = checkpoint_with_metrics(
            codes,
            counts=array(*map(count_if, predicates)),
            sizes=array(
                *[zeroifnull(F.sum(when(cond, row_bytes))) for cond in predicates]
            ),
        )
        counts, sizes = (
            dict(zip(self.columns, metrics[name])) for name in ("counts", "sizes")
        )
        return OrdinalEncoderModel(codes, counts, sizes)


@dataclass(eq=False)
class OrdinalEncoderModel(FittedModel):
    """Replaces each fitted column with its ordinal code, using -1 for unseen categories."""

    codes: DataFrame
    n_categories: dict[str, int]
    n_bytes: dict[str, int]

    def _transform(self, df: DataFrame) -> DataFrame:
        join_keys, lookups, encoded_cols = {}, [], {}
        for i, (name, n_bytes) in enumerate(self.n_bytes.items()):
            key_col, code_col = f"_category_{i}", f"_code_{i}"
            mapping_df = self.codes.where(col("column_name") == name).select(
                "category", "code"
            )
            join_keys[key_col] = to_category_string(df, name)
            lookups.append(
                Lookup(mapping_df.toDF(key_col, code_col), [key_col], n_bytes)
            )
            encoded_cols[name] = coalesce(code_col, lit(UNSEEN_CODE))
        joined_df = join_lookups(df.withColumns(join_keys), lookups)
        return joined_df.withColumns(encoded_cols).select(*map(named, df.columns))


@dataclass(eq=False)
class Standardiser(Learner):
    """Learns the mean and the population standard deviation of a column's finite values."""

    column: str
    output: str

    def _fit(self, df: DataFrame) -> "StandardiserModel":
        value = finite_or_null(col(self.column).cast("double"))
        mean, stddev = df.agg(avg(value), stddev_pop(value)).first()
        return StandardiserModel(self.column, self.output, mean or 0.0, stddev or 0.0)


@dataclass(eq=False)
class StandardiserModel(FittedModel):
    """Adds the standardised column, or 0 if the fitted variance is zero. Nulls are preserved."""

    column: str
    output: str
    mean: float
    deviation: float

    def _transform(self, df: DataFrame) -> DataFrame:
        value = col(self.column).cast("double")
        if not self.deviation:
            return df.withColumn(self.output, when(value.isNotNull(), 0.0))
        return df.withColumn(self.output, (value - self.mean) / self.deviation)


@dataclass(eq=False)
class RareCategoryGrouper(Learner):
    """Learns which categories of a string column occur in at least ``min_count`` rows."""

    column: str
    output: str
    min_count: int
    weight: str | None = None

    def _fit(self, df: DataFrame) -> "RareValuePoolerModel":
        counts = value_counts(df, [self.column], self.weight)
        frequent_df = counts.where(col("n") >= self.min_count).toDF(
            self.column, "_count"
        )
        return RareValuePoolerModel(
            self.output, Lookup.store(frequent_df, [self.column])
        )


@dataclass(eq=False)
class RareValuePoolerModel(FittedModel):
    """Adds a column that keeps frequent categories and maps the rest to ``other``."""

    output: str
    frequent: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        (column,) = self.frequent.keys
        category = when(col("_count").isNotNull(), col(column)).otherwise(OTHER)
        return self.frequent.attach(df).withColumn(self.output, category).drop("_count")


def _bag_entries(bags: Mapping[str, str]) -> Column:
    """Return an array of ``(bag, col_name)`` structs, one per distinct code in each bag."""

    def build_entries(bag_index: int, prefix: str, column: str) -> Column:
        def build_entry(code: Column) -> Column:
            name = concat(lit(f"{prefix}:"), code)
            return struct(lit(bag_index).alias("bag"), name.alias("col_name"))

        return transform(array_distinct(words(col(column))), build_entry)

    return concat(
        *[build_entries(bag_index, *bag) for bag_index, bag in enumerate(bags.items())]
    )


@dataclass(eq=False)
class MultiHotEncoder(Learner):
    """Learns the column layout of a sparse feature matrix.

    The columns are, in order:

    1. The numeric columns in ``numbers``.
    2. For each ``prefix: column`` in ``bags``, a 0/1 indicator ``<prefix>:<code>`` per
       whitespace-separated code, in code point order.
    3. For each prefix in ``count_unseen``, ``<prefix>_other``: the row's count of unseen codes.
    """

    numbers: Sequence[str]
    bags: dict[str, str]
    count_unseen: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> "MultiHotEncoderModel":
        codes = df.select(inline(_bag_entries(self.bags))).distinct()
        index = (col("_rank") + len(self.numbers)).cast("int").alias("col_index")
        vocabulary, metrics = checkpoint_with_metrics(
            with_rank(codes, ["bag", "col_name"], "_rank").select("col_name", index),
            n=count("*"),
            n_bytes=zeroifnull(F.sum(estimate_row_bytes(["col_name", "col_index"]))),
        )
        lookup = Lookup(vocabulary, ["col_name"], metrics["n_bytes"])
        return MultiHotEncoderModel(
            self.numbers, self.bags, self.count_unseen, lookup, metrics["n"]
        )


@dataclass(eq=False)
class MultiHotEncoderModel(FittedModel):
    """Replaces the encoded columns with one ``col_index, col_name, value`` row per non-zero entry.

    The remaining columns are repeated for each entry and must uniquely identify the input row.
    """

    numbers: Sequence[str]
    bags: dict[str, str]
    count_unseen: Sequence[str]
    code_columns: Lookup
    n_codes: int

    @property
    def width(self) -> int:
        """The number of matrix columns."""
        return len(self.numbers) + self.n_codes + len(self.count_unseen)

    def _transform(self, df: DataFrame) -> DataFrame:
        id_cols = [
            name
            for name in df.columns
            if name not in (*self.numbers, *self.bags.values())
        ]

        def unpivot_nonzero(
            wide_df: DataFrame, offset: int, values: dict[str, Column]
        ) -> DataFrame:
            entries = [
                struct(lit(index), lit(name), value.cast("double").alias("value"))
                for index, (name, value) in enumerate(values.items(), offset)
            ]
            return wide_df.select(*id_cols, inline(array(*entries))).where(
                col("value") != 0
            )

        def get_bag_count(prefix: str) -> Column:
            return when(col("bag") == list(self.bags).index(prefix), col("count"))

        codes = self.code_columns.attach(
            df.select(*id_cols, inline(_bag_entries(self.bags)))
        )
        matched_df = codes.where(isnotnull("col_index"))
        matrix = matched_df.select(
            *id_cols, "col_index", "col_name", lit(1.0).alias("value")
        )
        if self.numbers:
            numeric_cols = {name: nan_to_null(df, name) for name in self.numbers}
            matrix = matrix.union(unpivot_nonzero(df, 0, numeric_cols))
        if self.count_unseen:
            unseen_df = (
                codes.where(isnull("col_index")).groupBy(*id_cols, "bag").count()
            )
            counts = {
                f"{prefix}_{OTHER}": get_bag_count(prefix)
                for prefix in self.count_unseen
            }
            matrix = matrix.union(
                unpivot_nonzero(unseen_df, len(self.numbers) + self.n_codes, counts)
            )
        return matrix
