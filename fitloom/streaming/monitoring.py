"""Stateful streaming jobs that keep tables correct under late and duplicate records.

They use no watermark, so late records are never dropped and state grows with the distinct keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    floor,
    unix_micros,
)

from fitloom.functions.scores import argmax
from fitloom.operators.history import EPOCH_KEYS, best_epochs, latest_entries
from fitloom.plans import evaluation, news
from fitloom.runtime.workspace import temporary_tables
from fitloom.sources.versions import KeyedTable, VersionedFolder
from fitloom.streaming.runner import process_available

ARTICLE_SCHEMA = "row_no long, title string, news_url string, source_domain string, tweet_num long, is_real int"
SCORE_SCHEMA = (
    "score_id long, model_name string, split string, true_class int, probs array<float>, "
    "scored_at timestamp"
)
LOG_SCHEMA = "run_id long, stage int, epoch int, val_loss double, logged_at timestamp"

_MICROSECONDS_PER_DAY = 86_400_000_000


def _keyed_table(template_df: DataFrame, path: str, keys: list[str]) -> KeyedTable:
    return KeyedTable(
        VersionedFolder(template_df.sparkSession, path), template_df.schema, keys
    )


def _upsert(table: KeyedTable, updates_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch. A replay is not rewritten, but must still run to restore the state."""
    if batch_id in table.folder.committed():
        updates_df.write.format("noop").mode("append").save()
    else:
        table.upsert(updates_df, batch_id)


def update_clean_news(articles: DataFrame, job_dir: str) -> DataFrame:
    """Clean and upsert articles, keeping the lowest ``row_no`` among duplicates."""
    cleaned_df = news.clean_articles(articles)
    table = _keyed_table(
        cleaned_df, f"{job_dir}/articles", cleaned_df.drop("row_no").columns
    )
    process_available(
        cleaned_df, job_dir, lambda df, batch_id: _upsert(table, df, batch_id)
    )
    return table.read()


def update_daily_accuracy(scores: DataFrame, job_dir: str) -> DataFrame:
    """Incrementally update accuracy per model, split and UTC day, counting each score once."""
    days = floor(
        unix_micros("scored_at").cast("decimal(19, 0)") / _MICROSECONDS_PER_DAY
    )
    keys = [*evaluation.GROUP_KEYS, "score_day"]
    # Unlike a streaming distinct, an aggregation combines duplicate scores before the shuffle.
    # seen_at is the micro-batch timestamp, so min == max only if no earlier batch had the score.
    is_new = F.min("seen_at") == F.max("seen_at")
    outcomes_df = (
        evaluation.filter_valid_scores(scores)
        .withColumn("seen_at", current_timestamp())
        .groupBy(
            "score_id",
            *evaluation.GROUP_KEYS,
            date_from_unix_date(days.cast("int")).alias("score_day"),
            (argmax(col("probs")) == col("true_class")).cast("long").alias("hits"),
        )
        .agg(is_new.cast("long").alias("n"))
    )

    def aggregate_daily(counts_df: DataFrame) -> DataFrame:
        n, hits = F.sum("n"), F.sum("hits")
        metrics = n.alias("n"), hits.alias("hits"), (hits / n).alias("accuracy")
        return counts_df.where(col("n") > 0).groupBy(*keys).agg(*metrics)

    table = _keyed_table(
        aggregate_daily(outcomes_df), f"{job_dir}/daily_accuracy", keys
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession, "accuracy") as materialize:
            delta_df = materialize(aggregate_daily(batch_df))
            table.upsert(
                aggregate_daily(table.rows_for(delta_df).union(delta_df)), batch_id
            )

    process_available(outcomes_df, job_dir, write_batch)
    return table.read()


def update_best_epochs(logs: DataFrame, job_dir: str) -> DataFrame:
    """Incrementally update the best epoch of each run.

    A re-logged epoch may have a worse loss, so the best epoch cannot be derived from the updates
    alone. State is keyed by epoch rather than by run, and each batch recomputes the affected runs.
    """
    latest_df = latest_entries(logs, ["val_loss"])
    epochs = _keyed_table(latest_df, f"{job_dir}/epochs", list(EPOCH_KEYS))
    runs = _keyed_table(best_epochs(latest_df), f"{job_dir}/runs", ["run_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert(epochs, batch_df, batch_id)
        runs.upsert(
            best_epochs(epochs.groups_touched_by(batch_id, runs.keys)), batch_id
        )

    process_available(latest_df, job_dir, write_batch)
    return runs.read()
