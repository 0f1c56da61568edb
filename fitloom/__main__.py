"""CLI entry point: ``python -m fitloom <job> ...`` runs an end-to-end job on input files."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.backbones import PatchBackbone
from fitloom.models.frozen import TokenSumEncoder
from fitloom.operators.statistics import value_counts
from fitloom.plans import (
    bills,
    birds,
    customers,
    news,
    passengers,
    point_problems,
    relations,
)
from fitloom.plans.outputs import JobResult
from fitloom.plans.pictures import CLASSES, split_and_store
from fitloom.plans.tabular import TabularTask
from fitloom.plans.venues import read_venues_csv
from fitloom.runtime.session import build_session
from fitloom.sources.folders import read_folders
from fitloom.sources.pictures import read_by_split, read_picture_tree
from fitloom.sources.point_sets import read_problem_files
from fitloom.sources.versions import VersionedFolder
from fitloom.streaming import intake, monitoring
from fitloom.streaming.refit import IncrementalBillModel
from fitloom.streaming.runner import read_parquet_stream
from fitloom.streaming.scoring import ScoringJob

Args = argparse.Namespace

MAX_DISPLAY_ROWS = 40
BILL_JOBS = {
    "compare": bills.compare_models,
    "cross-validate": bills.cross_validate,
    "submit": bills.submit_key_medians,
    "boost": bills.boost_bills,
}
MONITORED_TABLES = {
    "clean-news": (monitoring.ARTICLE_SCHEMA, monitoring.update_clean_news),
    "daily-accuracy": (monitoring.SCORE_SCHEMA, monitoring.update_daily_accuracy),
    "best-epochs": (monitoring.LOG_SCHEMA, monitoring.update_best_epochs),
}


def _with_file_options(task: TabularTask, args: Args) -> TabularTask:
    return replace(
        task, single_file=args.single_file, line_breaks_in_fields=args.line_breaks
    )


def _write_predictions(df: DataFrame, output_dir: str) -> JobResult:
    df.write.parquet(f"{output_dir}/predictions")
    saved_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{output_dir}/predictions"
    )
    return JobResult(saved_df, {"predictions": value_counts(saved_df, ["prediction"])})


def _run_customers(spark: SparkSession, args: Args) -> JobResult:
    """Classify an untyped customer table and write the submission."""
    task = _with_file_options(customers.TASK, args)
    return customers.classify_customer_files(
        spark, args.train, args.test, args.output, task
    )


def _run_passengers(spark: SparkSession, args: Args) -> JobResult:
    """Predict passenger survival and write the submission."""
    task = _with_file_options(passengers.TASK, args)
    return passengers.classify_passenger_files(
        spark, args.train, args.test, args.output, task
    )


def _run_passenger_baseline(spark: SparkSession, args: Args) -> JobResult:
    """Write or overwrite a single baseline submission file predicting that only women survive."""
    task = replace(passengers.TASK, line_breaks_in_fields=args.line_breaks)
    return passengers.write_baseline_submission_from_csv(
        spark, args.test, args.output, task
    )


def _run_relations(spark: SparkSession, args: Args) -> JobResult:
    """Classify the relation in each tagged sentence."""
    file_names = (args.labelled, args.unlabelled)
    datasets = relations.read_sentence_files(
        spark, args.locations, file_names, args.line_breaks
    )
    job = relations.validate_and_refit if args.validate else relations.label_sentences
    forest = replace(relations.FOREST, max_rows=args.max_training_rows)
    return job(*datasets, args.output, args.single_file, forest)


def _train_news_classifier(spark: SparkSession, args: Args) -> JobResult:
    """Train the real-or-fake news classifier."""
    encoder = TokenSumEncoder.load(spark.read.parquet(args.weights))
    articles = news.read_news_csv(spark, args.articles, args.line_breaks)
    return news.train_credibility(articles, encoder, args.output)


def _classify_news(spark: SparkSession, args: Args) -> JobResult:
    """Classify raw articles as real or fake with a saved model."""
    articles = news.read_news_csv(spark, args.articles, args.line_breaks)
    return _write_predictions(news.score_articles(articles, args.model), args.output)


def _classify_images(spark: SparkSession, args: Args) -> JobResult:
    """Classify every image in a directory tree with a saved model."""
    images = read_picture_tree(spark, args.pictures)
    return _write_predictions(birds.label_pictures(images, args.model), args.output)


def _train_bird_classifier(spark: SparkSession, args: Args) -> JobResult:
    """Train an image classifier on a pretrained backbone."""
    backbone = PatchBackbone.load(spark.read.parquet(args.weights))
    if args.later_layers:
        backbone = backbone.deepened(spark.read.parquet(args.later_layers))
    if args.already_split:
        split_df = read_by_split(spark, args.pictures, CLASSES)
    else:
        split_df = split_and_store(
            read_folders(spark, args.pictures, CLASSES), args.output
        ).rows
    if args.recipe == "fine-tune":
        return birds.fine_tune(split_df, backbone, args.output)
    recipe = birds.TWO_STAGE if args.recipe == "two-stage" else birds.SINGLE_STAGE
    return birds.train_on_split(split_df, backbone, args.output, recipe)


def _run_bills(spark: SparkSession, args: Args) -> JobResult:
    """Model the average bill of venues."""
    venues = read_venues_csv(spark, args.venues, args.line_breaks)
    options = {"single_file": args.single_file} if args.task == "submit" else {}
    return BILL_JOBS[args.task](venues, args.output, **options)


def _run_margins(spark: SparkSession, args: Args) -> JobResult:
    """Find the maximum-margin separating line for each point-set problem."""
    if args.table:
        problems = spark.read.parquet(args.problems)
    else:
        problems = read_problem_files(spark, args.problems)
    return point_problems.solve_problems(problems, args.rule, args.output)


def _update_monitored_table(spark: SparkSession, args: Args) -> JobResult:
    """Incrementally update a table from new files. Reuse the output directory across runs."""
    if args.table == "pictures":
        table = intake.ingest_class_folders(spark, args.inbox, args.output)
    else:
        schema, update_table = MONITORED_TABLES[args.table]
        table = update_table(
            read_parquet_stream(spark, args.inbox, schema), args.output
        )
    return JobResult(table, {args.table: table})


def _score_new_rows(spark: SparkSession, args: Args) -> JobResult:
    """Score new rows with a saved model. Reuse the output directory across runs."""
    stream_df = read_parquet_stream(spark, args.inbox, args.schema)
    predictions = ScoringJob(args.model, args.columns.split(","))(
        stream_df, args.output
    )
    return JobResult(predictions, {"predictions": predictions})


def _refit_bill_model(spark: SparkSession, args: Args) -> JobResult:
    """Merge a batch of venues into a saved bill model. Reuse the output directory across runs."""
    model = IncrementalBillModel(VersionedFolder(spark, args.output))
    model.deliver(read_venues_csv(spark, args.venues, args.line_breaks))
    medians = model.medians()
    return JobResult(medians, {"medians": medians})


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run one whole job on files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no field holds a line break, so several tasks may share one large file",
    )
    submission_options = argparse.ArgumentParser(add_help=False, parents=[csv_options])
    submission_options.add_argument(
        "--single-file", action="store_true", help="write predictions as one CSV"
    )

    def add_job(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **inputs: str
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        for option, help_text in {**inputs, "output": "folder for the results"}.items():
            job.add_argument(f"--{option}", required=True, help=help_text)
        job.set_defaults(run=handler)
        return job

    weights_help = "Parquet table of pretrained layers"
    model_help = "saved pipeline model"
    add_job(
        "customers",
        _run_customers,
        submission_options,
        train="labelled CSV",
        test="CSV to score",
    )
    add_job(
        "passengers",
        _run_passengers,
        submission_options,
        train="labelled CSV",
        test="CSV to score",
    )
    add_job(
        "passenger-baseline", _run_passenger_baseline, csv_options, test="CSV to score"
    )
    add_job(
        "news",
        _train_news_classifier,
        csv_options,
        articles="news CSV",
        weights=weights_help,
    )
    add_job(
        "judge-news",
        _classify_news,
        csv_options,
        articles="news CSV; needs no labels",
        model=model_help,
    )
    add_job(
        "label-pictures", _classify_images, pictures="any folder tree", model=model_help
    )

    job = add_job("relations", _run_relations, submission_options)
    job.add_argument(
        "--locations", nargs="+", required=True, help="folders to try, in order"
    )
    job.add_argument(
        "--labelled", default=relations.LABELLED_FILE, help="name of the labelled TSV"
    )
    job.add_argument(
        "--unlabelled", default=relations.UNLABELLED_FILE, help="name of the other"
    )
    job.add_argument(
        "--validate", action="store_true", help="validate on a hold-out, then refit"
    )
    job.add_argument(
        "--max-training-rows",
        type=int,
        default=relations.FOREST.max_rows,
        help="a forest learns from a sample of at most this many labelled sentences",
    )

    job = add_job(
        "birds",
        _train_bird_classifier,
        pictures="folder with one folder per class",
        weights=weights_help,
    )
    recipes = ["two-stage", "single-stage", "fine-tune"]
    job.add_argument("--recipe", choices=recipes, default=recipes[0])
    job.add_argument(
        "--later-layers", help="Parquet table of further layers; fine-tuning needs it"
    )
    job.add_argument(
        "--already-split", action="store_true", help="pictures lie by split and label"
    )

    job = add_job("bills", _run_bills, submission_options, venues="organisations CSV")
    job.add_argument("--task", choices=BILL_JOBS, default="compare")

    job = add_job(
        "margins", _run_margins, problems="folder with one text file per problem"
    )
    job.add_argument(
        "--table", action="store_true", help="read Parquet rows of problem_id, body"
    )
    job.add_argument("--rule", choices=point_problems.SOLVERS, default="strict")

    inbox_help = "folder in which files arrive"
    job = add_job("watch", _update_monitored_table, inbox=inbox_help)
    job.add_argument("--table", choices=[*MONITORED_TABLES, "pictures"], required=True)

    job = add_job("score", _score_new_rows, inbox=inbox_help, model=model_help)
    job.add_argument(
        "--schema", required=True, help="of the arriving Parquet files, as DDL"
    )
    job.add_argument(
        "--columns", required=True, help="comma-separated columns to store"
    )

    add_job("refit", _refit_bill_model, csv_options, venues="organisations CSV")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, save its model to ``<output>/model`` and show the first rows of each report."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result.model is not None:
        result.model.save(f"{args.output}/model")
    for name, report in result.reports.items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=False)


if __name__ == "__main__":
    main()
