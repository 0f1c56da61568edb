"""Models that predict a venue's average bill, from constant baselines to boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bround,
    col,
    count,
    explode,
    isnotnull,
    lit,
    rint,
    size,
    when,
    zeroifnull,
)

from fitloom.functions.numbers import finite_or_null
from fitloom.functions.text import words
from fitloom.functions.vectors import vector_to_entries
from fitloom.models.base import FittedModel
from fitloom.models.baselines import GroupStatistic
from fitloom.models.boosting import MulticlassBooster
from fitloom.models.encoders import (
    OTHER,
    CompositeKey,
    ConstantImputer,
    MultiHotEncoder,
    RareCategoryGrouper,
)
from fitloom.operators import metrics
from fitloom.operators.layout import ensure_parallelism, unpivot
from fitloom.operators.ordering import with_rank
from fitloom.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    assign_stratified_folds,
    stratified_split,
)
from fitloom.operators.statistics import value_counts
from fitloom.plans.outputs import JobResult, write_reports
from fitloom.plans.venues import BILL, CITIES, FILL_VALUES, bill_counts, clean_venues
from fitloom.runtime.threads import run_concurrently
from fitloom.runtime.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_folder,
)
from fitloom.sources.delimited import write_sorted_csv
from fitloom.sources.tables import read_table

TEST_FRACTION = 0.33
# Rubric (venue type) combinations with fewer training rows than this are grouped as rare.
MIN_RUBRIC_ROWS = 100
KEY_SEPARATOR = " q "
COMPARED_MODELS = ("mean", "mode", "city_mean", "rubric_city_median", "key_median")
# These models predict continuous values, so exact-match accuracy is not meaningful for them.
REGRESSORS = ("mean", "city_mean")
N_FOLDS = 5
MULTI_HOT_COLUMNS = {"rubric": "rubrics_id", "feature": "features_id"}
# The boosted model uses one feature per code, so columns with more distinct codes are rejected.
MAX_CODES = 250_000


def split_venues(venues: DataFrame) -> DataFrame:
    """Clean the venues and hold out a third as the test set, stratified by bill."""
    return stratified_split(clean_venues(venues), BILL, "org_id", {TEST: TEST_FRACTION})


def _read_split_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_venues(read_table(spark, data_dir, "organisations"))


def _filter_split(venues: DataFrame, split: str) -> DataFrame:
    return venues.where(col(SPLIT) == split)


def rubric_city_median(output: str = "prediction") -> Pipeline:
    """Build a pipeline that predicts the median bill per rubric combination and city.

    Rare combinations are grouped together. Fit it on pre-aggregated bill counts.
    """
    return Pipeline(
        stages=[
            ConstantImputer(FILL_VALUES),
            RareCategoryGrouper(
                "rubrics_id", "modified_rubrics", MIN_RUBRIC_ROWS, weight="n"
            ),
            GroupStatistic(
                BILL, "median", ["modified_rubrics", "city"], output, weight="n"
            ),
        ]
    )


def key_median(output: str = "prediction") -> Pipeline:
    """Build a pipeline that predicts the median bill per composite key of rubrics and features."""
    return Pipeline(
        stages=[
            CompositeKey(["rubrics_id", "features_id"], KEY_SEPARATOR, "key"),
            GroupStatistic(BILL, "median", ["key"], output, seen_flag="is_seen"),
        ]
    )


def fit_bill_models(
    train_df: DataFrame, model_names: Sequence[str] = COMPARED_MODELS
) -> PipelineModel:
    """Fit the named models concurrently into a pipeline that adds a prediction column for each."""
    count_estimators = {
        "mean": GroupStatistic(BILL, "mean", output="mean", weight="n"),
        "mode": GroupStatistic(BILL, "mode", output="mode", weight="n"),
        "median": GroupStatistic(BILL, "median", output="median", weight="n"),
        "city_mean": GroupStatistic(BILL, "mean", ["city"], "city_mean", weight="n"),
        "rubric_city_median": rubric_city_median("rubric_city_median"),
    }
    counts = checkpoint(bill_counts(train_df))
    fit_fns = {
        name: partial(estimator.fit, counts)
        for name, estimator in count_estimators.items()
    }
    fit_fns["key_median"] = partial(key_median("key_median").fit, train_df)
    models = run_concurrently(
        train_df.sparkSession, [fit_fns[name] for name in model_names]
    )
    return PipelineModel([ConstantImputer(FILL_VALUES), *models])


def _fit_and_predict(venues: DataFrame, model_names: Sequence[str]) -> DataFrame:
    return fit_bill_models(_filter_split(venues, TRAIN), model_names).transform(venues)


def _unpivot_predictions(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    prediction_cols = {name: col(name) for name in model_names}
    unpivoted_df = unpivot(
        scored_df, prediction_cols, "model", "prediction", [SPLIT, BILL]
    )
    return unpivoted_df.where(isnotnull("prediction"))


def _is_first_city() -> Column:
    return (col("city") == CITIES[0]).cast("int")


@dataclass(eq=False)
class VenueVectors(FittedModel):
    """Transformer that adds a sparse ``features`` vector to each venue.

    The vector holds the city indicator, rating, unseen feature count and multi-hot encoded codes.
    """

    vocabularies: dict[str, Sequence[str]]

    @classmethod
    def learn(cls, venues: DataFrame) -> "VenueVectors":
        """Fit a vocabulary of distinct codes for each multi-hot column."""

        def collect_vocabulary(column: str) -> list[str]:
            codes_df = venues.select(explode(words(col(column)))).distinct()
            codes = sorted(code for (code,) in codes_df.limit(MAX_CODES + 1).collect())
            if len(codes) > MAX_CODES:
                raise ValueError(
                    f"'{column}' has more than {MAX_CODES} different codes"
                )
            return codes

        return cls(
            {
                column: collect_vocabulary(column)
                for column in MULTI_HOT_COLUMNS.values()
            }
        )

    def _transform(self, venues: DataFrame) -> DataFrame:
        df, vector_cols, n_unseen = venues, [], {}
        for column, vocabulary in self.vocabularies.items():
            df = df.withColumn(f"_{column}", array_distinct(words(col(column))))
            n_unseen[column] = size(f"_{column}")
            if vocabulary:
                vector_cols.append(f"_{column}_flags")
                vectorizer = CountVectorizerModel.from_vocabulary(
                    vocabulary, f"_{column}", vector_cols[-1]
                )
                df = vectorizer.transform(df)
                n_unseen[column] -= size(vector_to_entries(col(vector_cols[-1])))
        numeric_cols = {
            "_city": zeroifnull(_is_first_city()),
            "_rating": zeroifnull(finite_or_null(col("rating"))),
            "_unseen": n_unseen[MULTI_HOT_COLUMNS["feature"]],
        }
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *vector_cols], outputCol="features"
        )
        # Overwrite the metadata to keep thousands of feature names out of the schema.
        features = col("features").alias("features", metadata={"sparse": True})
        return assembler.transform(df.withColumns(numeric_cols)).select(
            *venues.columns, features
        )


def compare_models(venues: DataFrame, output: str) -> JobResult:
    """Fit five increasingly granular models and evaluate both splits to reveal overfitting."""
    projected_df = split_venues(venues).select(
        SPLIT, BILL, "city", *MULTI_HOT_COLUMNS.values()
    )
    split_df, observed = checkpoint_with_metrics(projected_df, n_kept=count("*"))
    model = fit_bill_models(_filter_split(split_df, TRAIN))
    predictions = _unpivot_predictions(model.transform(split_df), COMPARED_MODELS)
    summary = metrics.numeric_class_summary(
        predictions, ["model", SPLIT], BILL, "prediction"
    )
    is_classifier = ~col("model").isin(*REGRESSORS)
    accuracy_cols = {
        name: when(is_classifier, col(name)) for name in metrics.ACCURACY_METRICS
    }
    n_kept = lit(observed["n_kept"]).cast("long")
    reports = write_reports(
        venues.sparkSession,
        output,
        cleaning=lambda: venues.agg(count("*").alias("n_raw"), n_kept.alias("n_kept")),
        comparison=lambda: summary.withColumns(accuracy_cols),
    )
    return JobResult(reports["comparison"], reports, model)


def cross_validate(venues: DataFrame, output: str, n_folds: int = N_FOLDS) -> JobResult:
    """Run stratified k-fold cross-validation of the rubric-city median model.

    The input is aggregated to counts once, so the folds do not rescan it. A fold is reported only
    if both its validation set and its training set are non-empty.
    """
    spark = venues.sparkSession
    columns = ["rubrics_id", "city", BILL]
    cleaned_df = clean_venues(venues).select("org_id", *columns)
    folds_df = assign_stratified_folds(cleaned_df, BILL, "org_id", n_folds)
    counts, observed = checkpoint_with_metrics(
        value_counts(folds_df, ["fold", *columns]), n=F.sum("n")
    )

    def score_fold(fold: int) -> DataFrame:
        model = rubric_city_median().fit(counts.where(col("fold") != fold))
        _, grouper, _ = model.stages
        n_frequent = lit(grouper.frequent.table.count()).cast("long")
        scored_df = model.transform(counts.where(col("fold") == fold))
        return scored_df.withColumn("n_frequent", n_frequent)

    scored_folds = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(n_folds)]
    )
    summary = metrics.numeric_class_summary(
        reduce(DataFrame.union, scored_folds),
        ["fold", "n_frequent"],
        BILL,
        "prediction",
        weight="n",
    )
    metric_names = ["rmse", *metrics.ACCURACY_METRICS]
    sizes = ((observed["n"] or 0) - col("n")).alias("n_train"), col("n").alias(
        "n_held_out"
    )
    fold_metrics = summary.select("fold", *sizes, "n_frequent", *metric_names)
    fold_metrics = checkpoint(fold_metrics.where(col("n_train") > 0))
    mean_metrics = fold_metrics.agg(
        *[avg(name).alias(f"mean_{name}") for name in metric_names]
    )
    reports = write_reports(
        spark, output, folds=lambda: fold_metrics, means=lambda: mean_metrics
    )
    return JobResult(fold_metrics, reports)


def submit_key_medians(
    venues: DataFrame, output: str, single_file: bool = False
) -> JobResult:
    """Predict test bills with the composite-key median model and write one prediction per line."""
    split_df = split_venues(venues)
    model = key_median().fit(_filter_split(split_df, TRAIN))
    known_key = (
        when(col("is_seen"), col("key")).otherwise(OTHER).alias("modified_features")
    )
    scored_df = model.transform(split_df).select(
        "org_id", SPLIT, BILL, known_key, "prediction"
    )
    scored_df = checkpoint(scored_df)
    test_df = _filter_split(scored_df, TEST)
    path = f"{output}/submission"
    write_sorted_csv(
        test_df, "org_id", ["prediction"], path, header=False, single_file=single_file
    )
    reports = write_reports(
        venues.sparkSession,
        output,
        quality=lambda: metrics.numeric_class_summary(
            scored_df, [SPLIT], BILL, "prediction"
        ),
    )
    ranked_df = with_rank(test_df, ["org_id"], "rank")
    line_no = (col("rank") + 1).alias("line_no")
    submission_df = ranked_df.select(
        "org_id", line_no, "modified_features", "prediction"
    )
    return JobResult(submission_df, reports, model)


def boost_bills(venues: DataFrame, output: str) -> JobResult:
    """Train multiclass boosted trees on sparse venue features, with the bill as the label."""
    split_df = checkpoint(ensure_parallelism(split_venues(venues)))
    vectorizer = VenueVectors.learn(_filter_split(split_df, TRAIN))
    examples = checkpoint(
        vectorizer.transform(split_df).select("org_id", SPLIT, BILL, "features")
    )
    booster = MulticlassBooster("features", BILL, "org_id").fit(
        _filter_split(examples, TRAIN)
    )
    prediction = col("prediction").cast("double")
    scored_df = checkpoint(
        booster.transform(examples).select("org_id", SPLIT, BILL, prediction)
    )

    def build_quality_report() -> DataFrame:
        summary = metrics.numeric_class_summary(
            _filter_split(scored_df, TEST), [SPLIT], BILL, "prediction"
        )
        return summary.select(
            SPLIT, bround("balanced_accuracy", 2).alias("balanced_accuracy")
        )

    reports = write_reports(venues.sparkSession, output, quality=build_quality_report)
    return JobResult(scored_df, reports, PipelineModel([vectorizer, booster]))


def bill_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE, accuracy and balanced accuracy of five bill models on both splits."""
    venues = read_table(spark, data_dir, "organisations")
    return compare_models(venues, scratch_folder(spark, "bill-comparison")).rows


def bill_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rubric-city model's RMSE and accuracy metrics on each of five stratified folds."""
    venues = read_table(spark, data_dir, "organisations")
    return cross_validate(venues, scratch_folder(spark, "bill-folds")).rows


def bill_key_median_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test venue's submission line number, composite key and predicted bill."""
    venues = read_table(spark, data_dir, "organisations")
    return submit_key_medians(venues, scratch_folder(spark, "bill-submission")).rows


def bill_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each venue's bill with multiclass boosted trees."""
    venues = read_table(spark, data_dir, "organisations")
    return boost_bills(venues, scratch_folder(spark, "bill-boosting")).rows


def bill_multi_hot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero feature matrix entries: city, rating, known codes, unseen feature count."""
    split_df = ensure_parallelism(_read_split_venues(spark, data_dir))
    inputs = split_df.select(
        "org_id",
        SPLIT,
        _is_first_city().alias("city"),
        "rating",
        *MULTI_HOT_COLUMNS.values(),
    )
    encoder = MultiHotEncoder(["city", "rating"], MULTI_HOT_COLUMNS, ["feature"]).fit(
        _filter_split(inputs, TRAIN)
    )
    entries = encoder.transform(inputs)
    return entries.select("org_id", "col_index", SPLIT, "col_name", "value")


def bill_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each venue's bill using the training mean, mode, rounded median and city mean."""
    scored_df = _fit_and_predict(
        _read_split_venues(spark, data_dir), ["mean", "mode", "median", "city_mean"]
    )
    return scored_df.select(
        "org_id",
        SPLIT,
        col("mean").alias("mean_prediction"),
        col("mode").alias("mode_prediction"),
        rint("median").alias("median_prediction"),
        col("city_mean").alias("city_mean_prediction"),
    )


def bill_rubric_city_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each venue's bill as the training median for its rubric group and city."""
    scored_df = _fit_and_predict(
        _read_split_venues(spark, data_dir), ["rubric_city_median"]
    )
    prediction = col("rubric_city_median").alias("prediction")
    return scored_df.select("org_id", SPLIT, "modified_rubrics", prediction)


def bill_per_class_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rubric-city model's per-class recall on the test split."""
    scored_df = _fit_and_predict(
        _read_split_venues(spark, data_dir), ["rubric_city_median"]
    )
    return metrics.per_class_recall(
        _filter_split(scored_df, TEST), [], BILL, "rubric_city_median"
    )


def bill_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six test-set error metrics for the mean, median and city-mean models."""
    model_names = ["mean", "median", "city_mean"]
    test_df = _filter_split(
        _fit_and_predict(_read_split_venues(spark, data_dir), model_names), TEST
    )
    return metrics.regression_errors(
        _unpivot_predictions(test_df, model_names), ["model"], BILL, "prediction"
    )
