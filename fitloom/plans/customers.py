"""Profiling, preprocessing and classification of an untyped customer export."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.preprocessing import AutoPreprocessor, AutoPreprocessorModel
from fitloom.operators import profiling
from fitloom.operators.cleaning import impute_group_medians, with_row_id
from fitloom.operators.layout import ensure_parallelism
from fitloom.operators.ordering import top_n_per_group
from fitloom.operators.sampling import SPLIT
from fitloom.plans import tabular
from fitloom.plans.outputs import JobResult
from fitloom.runtime.workspace import scratch_folder
from fitloom.sources.tables import read_table

TASK = tabular.TabularTask(
    row_id="row_no",
    label="target",
    id_candidates=("id", "customer", "customer_id"),
    header=("customer", "target"),
)
MONEY_COLUMNS = ("f_income", "f_balance", "f_debt_ratio")
PREVIEW_ROWS = 5


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``customer_profiles`` table, which contains both the training and test rows."""
    return read_table(spark, data_dir, "customer_profiles")


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.split_by_source(read_customers(spark, data_dir))[0]


def classify_customer_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    task: tabular.TabularTask = TASK,
) -> JobResult:
    """Classify customers from train and test CSVs with headers and arbitrary feature columns."""
    return tabular.classify_table(
        *tabular.read_task_files(spark, train_path, test_path, task), output
    )


def customer_target_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target probability for all labelled and test customers."""
    train_df, test_df = tabular.split_by_source(read_customers(spark, data_dir))
    result = tabular.classify_table(
        train_df, test_df, TASK, scratch_folder(spark, "customers")
    )
    return result.rows.select(
        "row_no", "customer_id", SPLIT, "probability", "prediction"
    )


def customer_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation AUC per boosting round and save the model truncated to its best round."""
    labelled_df = tabular.split_labelled(_read_training_rows(spark, data_dir), TASK)
    model = tabular.fit_classifier(labelled_df, TASK)
    model.save(scratch_folder(spark, "customer-model"))
    return model.stages[-1].curve(spark)


def customer_auto_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the features of all customers to numeric values.

    Column types, medians and category codes are fitted on the training set, saved and reloaded.
    """
    customers = ensure_parallelism(read_customers(spark, data_dir))
    feature_cols = TASK.features(customers)
    model_path = scratch_folder(spark, "customer-preprocessing")
    AutoPreprocessor(feature_cols).fit(tabular.split_by_source(customers)[0]).save(
        model_path
    )
    encoded_df = AutoPreprocessorModel.load(model_path).transform(customers)
    return encoded_df.select("row_no", "src", *feature_cols, "target")


def customer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each training feature is numeric or categorical, with supporting counts."""
    train_df = ensure_parallelism(_read_training_rows(spark, data_dir))
    return profiling.column_kinds(train_df, TASK.features(train_df))


def customer_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monetary columns and impute malformed, missing and infinite values.

    Each is replaced with the column's median within the same source file.
    """
    monetary_df = read_customers(spark, data_dir).select(
        "row_no", "src", *MONEY_COLUMNS
    )
    return impute_group_medians(monetary_df, MONEY_COLUMNS, ["src"])


def customer_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric training column in a single pass."""
    train_df = ensure_parallelism(_read_training_rows(spark, data_dir))
    return profiling.approximate_medians(train_df, TASK.features(train_df))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature column's cardinality per source file, for sizing encoders."""
    customers = read_customers(spark, data_dir)
    return profiling.approximate_category_counts(
        customers, TASK.features(customers), ["src"]
    )


def customer_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training class counts and the weight that balances positives against negatives."""
    return profiling.class_balance(_read_training_rows(spark, data_dir), "target")


def customer_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each source file."""
    customers = read_customers(spark, data_dir)
    preview_df = top_n_per_group(
        customers, ["row_no"], PREVIEW_ROWS, "position", ["src"]
    )
    return preview_df.select("src", "position", *customers.drop("src").columns)


def customer_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's submission ID from both the ID column and the positional fallback."""
    _, test_df = tabular.split_by_source(read_customers(spark, data_dir))
    test_df = test_df.drop(*TASK.features(test_df))
    test_df = with_row_id(test_df, ["id", "customer_id"], "row_no", "id_from_column")
    test_df = with_row_id(test_df, ["id"], "row_no", "id_from_position")
    return test_df.select("row_no", "id_from_column", "id_from_position")
