"""Passenger pipelines: CSV ingestion, categorical encoding and survival prediction."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.models.encoders import OrdinalEncoder
from fitloom.operators.cleaning import find_first_existing_column
from fitloom.operators.sampling import SPLIT
from fitloom.plans import tabular
from fitloom.plans.outputs import JobResult, write_reports
from fitloom.runtime.threads import run_concurrently
from fitloom.runtime.workspace import scratch_folder
from fitloom.sources.delimited import (
    preview,
    read_delimited,
    with_row_numbers,
    write_delimited,
)
from fitloom.sources.tables import read_table

TASK = tabular.TabularTask(
    row_id="passenger_id",
    label="survived",
    id_candidates=("PassengerId", "passenger_id"),
    header=("PassengerId", "survived"),
    naming_features=("Name", "full_name"),
)
TEXT_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")


def _resolve_task_row_id(
    spark: SparkSession, test_path: str, task: tabular.TabularTask
) -> tabular.TabularTask:
    """Resolve ``row_id``, the output sort key, to the test file's ID column or else ``row_no``."""
    id_col = find_first_existing_column(
        read_delimited(spark, test_path, infer_types=False), task.id_candidates
    )
    return replace(task, row_id=id_col or "row_no")


def classify_passenger_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    task: tabular.TabularTask = TASK,
) -> JobResult:
    """Run the survival classification job on train and test CSV files with header rows."""
    task = _resolve_task_row_id(spark, test_path, task)
    return tabular.classify_table(
        *tabular.read_task_files(spark, train_path, test_path, task), output_dir
    )


def write_baseline_submission(
    test_df: DataFrame, task: tabular.TabularTask, path: str
) -> JobResult:
    """Predict survival for female passengers only and write a single file, ``<path>.csv``.

    The returned rows are read back from that file with a zero-based ``record_no``. Reruns
    overwrite the file, so reports are written to a scratch directory.
    """
    spark, task = test_df.sparkSession, replace(task, single_file=True)
    is_female = col("sex").eqNullSafe("female").cast("int")
    csv_path = task.submit(
        task.with_submitted_id(test_df).withColumn("prediction", is_female), path
    )
    reports = write_reports(
        spark,
        scratch_folder(spark, "baseline"),
        test_head=lambda: task.head(test_df),
        submission_head=lambda: preview(spark, csv_path),
    )
    records = with_row_numbers(
        read_delimited(spark, csv_path, infer_types=False), "record_no"
    )
    return JobResult(records, reports)


def write_baseline_submission_from_csv(
    spark: SparkSession,
    test_path: str,
    output_dir: str,
    task: tabular.TabularTask = TASK,
) -> JobResult:
    """Write ``<output>/submission.csv`` for a CSV file of passengers."""
    task = _resolve_task_row_id(spark, test_path, task)
    return write_baseline_submission(
        task.read(spark, test_path), task, f"{output_dir}/submission"
    )


def passenger_submission_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and union three single-file submissions, keyed by ID, name and row position."""
    test_df = tabular.split_by_source(read_table(spark, data_dir, "passengers"))[1]
    test_df, task = test_df.withColumn("row_no", col("passenger_id")), replace(
        TASK, row_id="row_no"
    )
    output_dir = scratch_folder(spark, "submissions")
    id_sources = ["passenger_id", "full_name", "position"]

    def build_submission(id_source: str) -> DataFrame:
        cols_to_drop = id_sources[: id_sources.index(id_source)]
        return write_baseline_submission(
            test_df.drop(*cols_to_drop), task, f"{output_dir}/{id_source}"
        ).rows.select(
            lit(id_source).alias("id_source"),
            (col("record_no") + 1).alias("record_no"),
            col("PassengerId").alias("submission_id"),
            col("survived").cast("int"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(build_submission, s) for s in id_sources]),
    )


def passenger_survival_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the survival probability of all labelled and test passengers."""
    train_df, test_df = tabular.split_by_source(
        read_table(spark, data_dir, "passengers")
    )
    result = tabular.classify_table(
        train_df, test_df, TASK, scratch_folder(spark, "passengers")
    )
    return result.rows.select("passenger_id", SPLIT, "probability", "prediction")


def passenger_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode text columns using the sorted training categories; unseen values map to -1."""
    passengers = read_table(spark, data_dir, "passengers")
    text_df = passengers.select("passenger_id", "src", *TEXT_COLUMNS)
    encoded_df = (
        OrdinalEncoder(TEXT_COLUMNS)
        .fit(tabular.split_by_source(text_df)[0])
        .transform(text_df)
    )
    return encoded_df.withColumnsRenamed(
        {name: f"{name}_code" for name in TEXT_COLUMNS}
    )


def passenger_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passengers table to CSV and read it back with its declared schema."""
    passengers = read_table(spark, data_dir, "passengers")
    csv_dir = scratch_folder(spark, "passengers-csv")
    write_delimited(passengers, csv_dir)
    return read_delimited(spark, csv_dir, schema=passengers.schema)
