"""General feature engineering: profiling, TF-IDF, sparse vectors, joins and batch inference."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit

from fitloom.functions.text import tokens, remove_stop_words
from fitloom.functions.vectors import zip_vectors
from fitloom.models.frozen import DenseClassifier
from fitloom.models.tfidf import TfIdf
from fitloom.operators.joins import align_blocks
from fitloom.operators.layout import ensure_parallelism
from fitloom.operators.profiling import profile_missing_values
from fitloom.operators.sparse import rows_from_triples
from fitloom.sources.tables import read_table

PROFILED_TABLES = ("organisations", "news_articles", "passengers", "customer_profiles")
VOCABULARY_SIZE = 1000
# The most common English function words.
STOP_WORDS = tuple(
    "a an and are as at be by for from in is it of on that the this to was with".split()
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def table_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and per-column missing value counts of each raw table."""

    def profile_table(name: str) -> DataFrame:
        profile_df = profile_missing_values(read_table(spark, data_dir, name))
        return profile_df.select(lit(name).alias("table_name"), "*")

    return reduce(lambda acc, df: acc.union(df), map(profile_table, PROFILED_TABLES))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens, with and without stop words."""
    tokens_df = _read_texts(spark, data_dir).select(
        "doc_id", tokens(col("text")).alias("tokens")
    )
    return tokens_df.withColumn(
        "content_tokens", remove_stop_words(col("tokens"), STOP_WORDS)
    )


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document TF-IDF weights for the 1,000 most frequent terms in the corpus."""
    texts = _read_texts(spark, data_dir)
    return (
        TfIdf(["text"], VOCABULARY_SIZE)
        .fit(texts)
        .term_weights(texts, "doc_id")
        .drop("field")
    )


def align_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine document lengths, labels and embeddings with a full outer join on row ID."""
    blocks = [
        read_table(spark, data_dir, table).select(
            col(join_key).alias("row_id"), *columns
        )
        for table, join_key, columns in (
            ("documents", "doc_id", ["n_chars"]),
            ("labels", "doc_id", ["quality", "toxic"]),
            ("embeddings", "vec_id", ["embedding"]),
        )
    ]
    return align_blocks(blocks, "row_id")


def coo_to_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order to a sparse vector of quantities indexed by part key."""
    line_items = read_table(spark, data_dir, "lineitem")
    return rows_from_triples(line_items, "l_orderkey", "l_partkey", "l_quantity")


def zip_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the two halves of each embedding into a two-column matrix."""
    half = (array_size("embedding") / 2).cast("int")
    pairs = zip_vectors(
        F.slice("embedding", 1, half), F.slice("embedding", half + 1, half)
    )
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id", pairs.alias("pairs")
    )


def embedding_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each embedding's class and class probabilities with the saved dense classifier."""
    classifier = DenseClassifier.load(read_table(spark, data_dir, "frozen_weights"))
    embeddings = read_table(spark, data_dir, "embeddings")
    return classifier.predict(embeddings, "embedding").select(
        "vec_id", "probs", "prediction"
    )
