"""Named queries that apply each corpus operator to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    broadcast,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from fitloom.llm.batches import text_or_empty
from fitloom.llm.decontamination import with_leaks
from fitloom.llm.exact_dedup import exact_groups
from fitloom.llm.html_text import with_page_text
from fitloom.llm.line_dedup import drop_duplicate_lines
from fitloom.llm.mixing import MixConfig, plan_mix, word_count
from fitloom.llm.near_dedup import near_duplicate_classes
from fitloom.llm.personal_data import BASE_RECOGNISERS, with_pii_spans
from fitloom.llm.quality import QualityLearner
from fitloom.llm.rows import bounded_sample
from fitloom.llm.token_counts import with_token_counts
from fitloom.llm.toxicity import ToxicityLearner, ToxicityModel
from fitloom.operators.ordering import with_rank
from fitloom.runtime.workspace import store_table, temporary_tables
from fitloom.sources.tables import read_table

TRAINING_MIX = MixConfig(scale=1.5, max_repeats=2)
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def source_weights(documents: DataFrame) -> DataFrame:
    """Assign the weights 3, 1, 2, 3, ... to the sources in code point order, nulls last."""
    sources = (
        documents.select("source").distinct().withColumn("is_null", isnull("source"))
    )
    cycle_index = col("rank") % len(SOURCE_WEIGHT_CYCLE)
    weight = lit(list(SOURCE_WEIGHT_CYCLE))[cycle_index].alias("weight")
    return with_rank(sources, ["is_null", "source"], "rank").select("source", weight)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a mix of 150% of the corpus, using each at most twice."""
    documents = read_table(spark, data_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    sizes = store_table(sizes, "sizes")
    plan = plan_mix(sizes, source_weights(sizes), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at weighted Jaccard similarity 0.8 on five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout, whose labels no model may train on."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents outside the holdout set."""
    learner = ToxicityLearner()
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    train_labels = labels.where(~is_held_out() & col("toxic").isin(0, 1))
    # Sample the labels before the join to bound the broadcast size and avoid a shuffle.
    sampled_labels = broadcast(
        bounded_sample(train_labels, "doc_id", learner.max_rows, learner.seed)
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with temporary_tables(spark, "labelled") as store:
        return learner.fit(store(documents.join(sampled_labels, "doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at threshold 0.7 and most toxic word."""
    scored = fit_toxicity(spark, data_dir).transform(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "worst_word",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    groups = exact_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
    )
    counts = with_token_counts(documents, tokenizer_path).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit count."""
    documents = read_table(spark, data_dir, "documents")
    return with_leaks(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII detected in each document.

    Email addresses, IP addresses, card numbers and international phone numbers are counted, and
    ``base_sha256`` is a digest of their spans. ``spans`` lists these and all other kinds as
    ``kind:start:end``, and ``scores`` has their scores in the same order.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]
    return with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
        col("personal_data.score").alias("scores"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = QualityLearner().fit(documents).transform(documents)
    return scored.select(
        "doc_id",
        col("quality").alias("score"),
        (col("quality") >= QUALITY_THRESHOLD).alias("keep"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within one character or one word of an earlier line."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving line, list and column layout."""
    return with_page_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )
