"""Automatic conversion of an untyped table into numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from fitloom.functions.columns import named
from fitloom.models.base import FittedModel, Learner
from fitloom.models.encoders import OrdinalEncoder, OrdinalEncoderModel
from fitloom.operators.cleaning import column_medians, with_finite_numbers
from fitloom.operators.profiling import NUMERIC, column_kinds
from fitloom.runtime.threads import run_concurrently


@dataclass(eq=False)
class AutoPreprocessor(Learner):
    """Infers column types, then learns medians for numeric columns and ordinal codes for the rest.

    Fitting takes three passes over the data, regardless of the number of columns.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> "AutoPreprocessorModel":
        kinds = dict(
            column_kinds(df, self.columns).select("column_name", "kind").collect()
        )
        numeric_cols = [name for name in self.columns if kinds[name] == NUMERIC]
        categorical_cols = [name for name in self.columns if kinds[name] != NUMERIC]

        def compute_medians() -> dict[str, float | None]:
            parsed_df = with_finite_numbers(df, numeric_cols)
            medians = (
                dict(column_medians(parsed_df, numeric_cols).collect())
                if numeric_cols
                else {}
            )
            return {name: medians.get(name) for name in numeric_cols}

        def fit_encoder() -> OrdinalEncoderModel | None:
            return (
                OrdinalEncoder(categorical_cols).fit(df) if categorical_cols else None
            )

        return AutoPreprocessorModel(
            *run_concurrently(df.sparkSession, [compute_medians, fit_encoder])
        )


@dataclass(eq=False)
class AutoPreprocessorModel(FittedModel):
    """Converts each fitted column to a double.

    In numeric columns, unparseable, missing and infinite values are imputed with the median.
    Categorical columns are ordinal-encoded.
    """

    medians: dict[str, float | None]
    encoder: OrdinalEncoderModel | None

    def _transform(self, df: DataFrame) -> DataFrame:
        df = with_finite_numbers(df, list(self.medians)).withColumns(
            {
                name: coalesce(named(name), lit(median))
                for name, median in self.medians.items()
            }
        )
        if self.encoder is None:
            return df
        double_cols = {
            name: named(name).cast("double") for name in self.encoder.n_categories
        }
        return self.encoder.transform(df).withColumns(double_cols)
