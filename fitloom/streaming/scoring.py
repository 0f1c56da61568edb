"""Streaming inference with a saved model. Incoming rows never update the model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from fitloom.operators.layout import empty_dataframe, ensure_parallelism
from fitloom.plans import bills, customers, tabular, venues
from fitloom.runtime.workspace import checkpoint
from fitloom.sources.versions import AppendTable, VersionedFolder
from fitloom.streaming.runner import process_available

VENUE_SCHEMA = "org_id long, city string, rubrics_id string"
BILL_COLUMNS = ("org_id", "modified_rubrics", "prediction")
CUSTOMER_COLUMNS = ("row_no", "src", "customer_id", "probability", "prediction")


@dataclass(frozen=True)
class ScoringJob:
    """Scores a stream with the model at ``model_path`` and appends ``columns`` to a table."""

    model_path: str
    columns: Sequence[str]

    def __call__(self, df: DataFrame, job_dir: str) -> DataFrame:
        spark = df.sparkSession
        model = PipelineModel.load(self.model_path)
        schema = (
            model.transform(empty_dataframe(spark, df.schema))
            .select(*self.columns)
            .schema
        )
        table = AppendTable(VersionedFolder(spark, f"{job_dir}/predictions"), schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(model.transform(ensure_parallelism(batch_df)), batch_id)

        process_available(df, job_dir, write_batch)
        return table.read()


def build_bill_scoring_job(train_df: DataFrame, model_path: str) -> ScoringJob:
    """Fit and save a type-and-city median model, and return a job that predicts bills with it."""
    counts_df = checkpoint(venues.bill_counts(venues.clean_venues(train_df)))
    bills.rubric_city_median().fit(counts_df).save(model_path)
    return ScoringJob(model_path, BILL_COLUMNS)


def build_customer_scoring_job(train_df: DataFrame, model_path: str) -> ScoringJob:
    """Fit and save preprocessing and boosted trees, and return a job that scores raw rows."""
    labelled = tabular.split_labelled(train_df, customers.TASK)
    tabular.fit_classifier(labelled, customers.TASK).save(model_path)
    return ScoringJob(model_path, CUSTOMER_COLUMNS)
