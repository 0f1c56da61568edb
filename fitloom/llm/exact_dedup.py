"""Exact deduplication in pure Spark SQL functions, with salted aggregation to handle skew.

Duplicates are aggregated in three stages, each comparing the full text: within each input
partition, then by digest and salt, and finally across salts. The digest is only a routing key, so
distinct texts are never merged, even on a hash collision.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from fitloom.functions.columns import named
from fitloom.llm.batches import text_or_empty
from fitloom.llm.rows import filter_kept_documents
from fitloom.operators.lookup import HOT_KEY_SHARE, Lookup
from fitloom.runtime.workspace import store_table

# Matches runs of ASCII whitespace, except single spaces, which are already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def exact_groups(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    salts: int = 256,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Assign each row to a group of exact duplicates and identify the id to keep.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as an empty string. The smallest id in each group is kept. The result has one row per input
    row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of the
    normalized text. Identical rows each count towards ``group_size`` and get the same ``kept``
    flag. A null id is kept only if its group has no non-null id. Other columns are not read, and
    empty input produces empty output.
    """
    content = regexp_replace(text_or_empty(text), _IRREGULAR_SPACE, " ")
    texts = documents.select(named(doc_id).alias("doc_id"), content.alias("content"))
    texts = texts.withColumn("digest", digest(col("content")))
    members = _assign_groups(texts.withColumn("route", xxhash64("digest")), salts)
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``exact_groups`` group.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    return filter_kept_documents(
        documents, exact_groups(documents, text, doc_id), text, doc_id
    )


def _assign_groups(texts: DataFrame, salts: int) -> DataFrame:
    """Join each row to its duplicate group. Equal texts must have the same ``route`` key."""
    rows = store_table(texts.drop("content"), "digests")
    groups = store_table(
        _aggregate_by_route(texts, _is_hot_key(rows), salts), "exact-groups"
    )
    members = Lookup.measure(groups, ["route"]).attach(rows)
    resolved = members.where(col("n_texts").eqNullSafe(1)).drop("route", "n_texts")
    collisions = groups.where(col("n_texts") > 1)
    if collisions.isEmpty():
        return resolved
    # On a hash collision the route key is ambiguous, so regroup those rows by their full text.
    colliding = texts.join(collisions, "route", "semi").withColumn(
        "route", col("content")
    )
    return resolved.unionByName(_assign_groups(colliding, salts))


def _is_hot_key(rows: DataFrame) -> Column:
    """Return a predicate for rows whose ``route`` is in a bounded, approximate set of hot keys."""
    hashes = rows.select(xxhash64("route").alias("hash"))
    (hot_hashes,) = hashes.freqItems(["hash"], HOT_KEY_SHARE).first()
    return expr(f"xxhash64(route) IN ({', '.join(map(str, hot_hashes or [0]))})")


def _aggregate_by_route(texts: DataFrame, is_hot: Column, salts: int) -> DataFrame:
    """Compute the minimum id, row count and distinct text count for each ``route`` key."""
    merge_aggs = [
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]
    # Salt by partition id so that partial aggregation leaves one row per text in each partition.
    salt = when(is_hot, spark_partition_id() % salts).otherwise(0)
    salted_groups = (
        texts.withColumn("salt", salt)
        .groupBy("route", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    # Texts with a single salt are already fully aggregated, so avoid shuffling their content again.
    n_texts = when(is_hot, 1).otherwise(count("*")).alias("n_texts")
    grouped = salted_groups.groupBy(
        "route", when(is_hot, col("content")).alias("content")
    )
    by_route = grouped.agg(*merge_aggs, n_texts).groupBy("route")
    return by_route.agg(*merge_aggs, F.sum("n_texts").alias("n_texts"))
