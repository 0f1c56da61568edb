"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from fitloom.llm.decontamination import with_leaks
from fitloom.llm.line_dedup import drop_duplicate_lines
from fitloom.llm.mixing import apply_mix_plan, plan_mix, word_count
from fitloom.llm.near_dedup import drop_near_duplicates
from fitloom.llm.queries import (
    TOXICITY_THRESHOLD,
    TRAINING_MIX,
    fit_toxicity,
    source_weights,
)
from fitloom.llm.rows import apply_preserving_columns
from fitloom.runtime.workspace import store_table, temporary_tables
from fitloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    model = fit_toxicity(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: model.transform(df).where(col("toxicity") < TOXICITY_THRESHOLD)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left.

    Null and blank texts are kept. Duplicate rows are collapsed into one.
    """
    has_content = (col("lines_kept") > 0) | (col("lines_removed") == 0)
    return apply_preserving_columns(
        docs, lambda df: drop_duplicate_lines(df).where(has_content)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: with_leaks(df, benchmark).where(size("leaks") == 0)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a full or partial document.

    Adds ``size`` (the row's word count) and ``piece`` (the row's index within its document).
    Null is treated as a regular source, and texts with no words are never sampled.
    """
    sized_docs = docs.withColumn("size", word_count("text"))
    return apply_mix_plan(plan_mix(sized_docs, source_weights(docs), TRAINING_MIX))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_tables(spark, "corpus") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store_table(last_stage(spark, docs, sf_dir), last_name)
