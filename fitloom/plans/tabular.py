"""Tabular binary classification: preprocessing, boosting, validation and submission output."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fitloom.functions.columns import named
from fitloom.functions.numbers import parse_number
from fitloom.models.boosting import BoostedClassifier
from fitloom.models.preprocessing import AutoPreprocessor
from fitloom.operators.cleaning import find_first_existing_column, with_row_id
from fitloom.operators.layout import ensure_parallelism
from fitloom.operators.metrics import roc_auc
from fitloom.operators.profiling import class_distribution
from fitloom.operators.sampling import SPLIT, TEST, TRAIN, VALIDATION, stratified_split
from fitloom.plans.outputs import JobResult, write_reports
from fitloom.runtime.workspace import checkpoint
from fitloom.sources import delimited

VALIDATION_FRACTION = 0.2


@dataclass(frozen=True)
class TabularTask:
    """Column roles and settings for a tabular task. Every column without a role is a feature.

    ``row_id`` is a unique key used to sort the submission. The submission ID is the first column
    from ``id_candidates``, then ``naming_features``, that exists in the test data, falling back to
    the row position. ``header`` names the two submission columns, and ``single_file`` writes the
    submission as one file. Disabling ``line_breaks_in_fields`` makes input files splittable across
    Spark tasks. ``boosting`` overrides the classifier's hyperparameters.
    """

    row_id: str
    label: str
    id_candidates: Sequence[str]
    header: tuple[str, str]
    naming_features: Sequence[str] = ()
    ignored: Sequence[str] = ("src",)
    single_file: bool = False
    line_breaks_in_fields: bool = True
    boosting: dict = field(default_factory=dict)

    def features(self, df: DataFrame) -> list[str]:
        """Return the names of the feature columns in ``df``."""
        excluded_cols = {
            self.row_id,
            self.label,
            SPLIT,
            *self.id_candidates,
            *self.ignored,
        }
        return [name for name in df.columns if name not in excluded_cols]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read CSV files as strings, numbering rows in file order if ``row_id`` is missing."""
        csv_df = delimited.read_delimited(
            spark,
            path,
            infer_types=False,
            line_breaks_in_fields=self.line_breaks_in_fields,
        )
        return delimited.with_row_numbers(csv_df, self.row_id)

    def with_submitted_id(self, test_df: DataFrame) -> DataFrame:
        """Add the ``_id`` column that identifies each test row in the submission."""
        return with_row_id(
            test_df, [*self.id_candidates, *self.naming_features], self.row_id, "_id"
        )

    def head(self, test_df: DataFrame) -> DataFrame:
        """Return the first few test rows ordered by ``row_id``, with all columns."""
        other_cols = [named(name) for name in test_df.columns if name != self.row_id]
        preview_df = test_df.orderBy(named(self.row_id)).limit(delimited.PREVIEW_ROWS)
        return preview_df.select(named(self.row_id), *other_cols)

    def submit(self, predictions: DataFrame, path: str) -> str:
        """Write ``_id`` and ``prediction`` to CSV, sorted by ``row_id``, and return the path."""
        submission_df = predictions.select(named(self.row_id), "_id", "prediction")
        submission_df = submission_df.toDF("_order", *self.header)
        return delimited.write_sorted_csv(
            submission_df, "_order", self.header, path, single_file=self.single_file
        )


def split_by_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined table into train and test DataFrames by its ``src`` column."""
    return df.where(col("src") == TRAIN), df.where(col("src") == TEST)


def read_task_files(
    spark: SparkSession, train_path: str, test_path: str, task: TabularTask
) -> tuple[DataFrame, DataFrame, TabularTask]:
    """Read the train and test CSV files as strings, adding row numbers if there is no ID column.

    The label column is parsed as a number, and its name may be capitalised.
    """
    train_df = task.read(spark, train_path)
    test_df = task.read(spark, test_path)
    label_col = find_first_existing_column(
        train_df, [task.label, task.label.capitalize()]
    )
    if label_col is None:
        raise ValueError(f"{train_path} has no column '{task.label}'")
    return (
        train_df.withColumn(label_col, parse_number(named(label_col))),
        test_df,
        replace(task, label=label_col),
    )


def split_labelled(train_df: DataFrame, task: TabularTask) -> DataFrame:
    """Keep the rows labelled 0 or 1 and assign a stratified 20% to the validation split."""
    labelled_df = train_df.where(named(task.label).isin(0, 1))
    labelled_df = checkpoint(
        ensure_parallelism(
            labelled_df.withColumn(task.label, named(task.label).cast("int"))
        )
    )
    return stratified_split(
        labelled_df, task.label, task.row_id, {VALIDATION: VALIDATION_FRACTION}
    )


def fit_classifier(labelled_df: DataFrame, task: TabularTask) -> PipelineModel:
    """Fit the preprocessor and booster on the ``train`` split, with early stopping on ``val``."""
    feature_cols = task.features(labelled_df)
    preprocessor = AutoPreprocessor(feature_cols).fit(
        labelled_df.where(col(SPLIT) == TRAIN)
    )
    encoded_df = preprocessor.transform(labelled_df).withColumn(
        "_is_val", col(SPLIT) == VALIDATION
    )
    booster = BoostedClassifier(
        feature_cols, task.label, "_is_val", task.row_id, **task.boosting
    )
    return PipelineModel([preprocessor, booster.fit(encoded_df)])


def classify_table(
    train_df: DataFrame, test_df: DataFrame, task: TabularTask, output_dir: str
) -> JobResult:
    """Fit a classifier on ``train_df`` and score both the labelled and the test rows.

    Test predictions are written to ``<output_dir>/submission``.
    """
    spark = train_df.sparkSession
    feature_cols = task.features(train_df)
    if missing_cols := [name for name in feature_cols if name not in test_df.columns]:
        raise ValueError(f"The rows to score lack the feature columns {missing_cols}")
    labelled_df = split_labelled(train_df, task)
    model = fit_classifier(labelled_df, task)

    unlabelled_df = task.with_submitted_id(ensure_parallelism(test_df.drop(task.label)))
    combined_df = labelled_df.unionByName(
        unlabelled_df.withColumn(SPLIT, lit(TEST)), True
    )
    scored_df = checkpoint(model.transform(combined_df).drop(*feature_cols))

    def summarise_shape(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("table"),
            count("*").alias("n_rows"),
            lit(len(df.drop(*task.ignored).columns)).alias("n_columns"),
            lit(len(feature_cols)).alias("n_features"),
        )

    def write_and_preview_submission() -> DataFrame:
        path = task.submit(
            scored_df.where(col(SPLIT) == TEST), f"{output_dir}/submission"
        )
        return delimited.preview(spark, path)

    validation_df = scored_df.where(col(SPLIT) == VALIDATION)
    reports = write_reports(
        spark,
        output_dir,
        shapes=lambda: summarise_shape(TRAIN, train_df).union(
            summarise_shape(TEST, test_df.drop(task.label))
        ),
        label_shares=lambda: class_distribution(scored_df, task.label),
        validation_auc=lambda: roc_auc(validation_df, [], task.label, "probability"),
        test_head=lambda: task.head(test_df.drop(task.label, *task.ignored)),
        submission_head=write_and_preview_submission,
    )
    return JobResult(scored_df.drop("_id"), reports, model)
