"""Mix sources to target weights with Sainte-Laguë apportionment, using only Spark SQL functions.

The mix consists of fixed-size token blocks. Blocks are apportioned to sources by target, then to
each source's shards by size, which gives every shard an integer quota. A shard's documents form a
ring (a circular sequence) in seeded random order. The quota is filled with consecutive blocks from
a seeded starting block, wrapping around if it exceeds the ring size. As a result, no token repeats
until every other token in its shard has been sampled, and at most two documents per shard are split.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fitloom.functions.columns import named
from fitloom.llm.apportionment import allocate_capped_shares, sainte_lague
from fitloom.llm.batches import text_or_empty
from fitloom.llm.rows import ROW, pack_columns, unpack_columns
from fitloom.operators.lookup import Lookup
from fitloom.runtime.workspace import Store, store_table, temporary_tables

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixConfig:
    """Size and granularity settings for a data mix.

    The mix targets ``scale`` times the corpus token count, subject to sampling no token more than
    ``max_repeats`` times. Each source is hash-partitioned into shards of about ``shard_tokens``
    tokens, so that no task has to sort an entire source.
    """

    scale: float = 1.0
    max_repeats: int = 2
    block_tokens: int = 64
    shard_tokens: int = 250_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_repeats, self.block_tokens, self.shard_tokens) < 1
        ):
            raise ValueError(f"The sizes of a mix must be positive: {self}")

    def shard(self) -> Column:
        """Assign a document to one of its source's ``n_shards`` shards.

        The hash includes the size to distinguish rows with the same id.
        """
        doc_hash = xxhash64(lit(self.seed), lit("shard"), "doc_id", "size")
        return pmod(doc_hash, col("n_shards"))


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(f"[^{_SPACE}]+")).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Compute the token ranges to sample from each document.

    ``weights`` has the columns ``source`` and ``weight``. Returns every input row with its source's
    ``source_size`` and ``target``, the sampled token ranges as ``pieces`` (start inclusive, end
    exclusive), and their total length as ``taken``.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a
    source listed more than once uses its largest weight. A null or negative size counts as 0. Ids
    only seed the ordering, so rows with null or duplicate ids are mixed like any other. Empty input
    gives empty output.
    """
    rows = pack_columns(
        documents,
        doc_id=named(doc_id),
        source=named(source),
        size=greatest(named(size).cast("long"), lit(0)),
    )
    with temporary_tables(documents.sparkSession, "mixing") as store:
        sizes = store(rows.drop(ROW))
        sources = Lookup.store(
            _source_quotas(sizes, weights, config, store), ["source"]
        )
        quotas = store_table(
            _shard_quotas(sources.attach(sizes), config, store), "quotas"
        )

    shard_key = struct("source", config.shard().alias("shard"))
    order = [xxhash64(lit(config.seed), lit("order"), "doc_id"), "doc_id", "size"]
    window = (
        Window.partitionBy("ring")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded = sources.attach(rows).withColumn("ring", shard_key).join(quotas, "ring")
    sharded = sharded.withColumn("offset", F.sum("size").over(window) - col("size"))
    n_sampled = aggregate(
        "pieces",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    plan = sharded.withColumn("pieces", _selected_spans(config)).withColumn(
        "taken", n_sampled
    )
    return unpack_columns(plan, ["source_size", "target", "taken", "pieces"])


def apply_mix_plan(
    plan: DataFrame, text: str = "text", size: str = "size"
) -> DataFrame:
    """Apply a plan built with ``word_count`` sizes, returning one row per sampled span.

    Each row keeps the document's columns, with the text sliced to the span and ``size`` set to its
    word count. The added ``piece`` column is the span's zero-based index within the document.
    """
    rows = pack_columns(plan).select(
        ROW, posexplode(col(ROW)["pieces"]).alias("piece", "range")
    )
    full_text = col(ROW)[text]
    start = col("range.start")
    length = col("range.end") - start
    words = regexp_extract_all(full_text, lit(f"[^{_SPACE}]+[{_SPACE}]*"), 0)
    span_text = array_join(
        F.slice(words, (start + 1).cast("int"), length.cast("int")), ""
    )
    content = when(length == col(ROW)[size], full_text).otherwise(span_text)
    row = col(ROW).withField(f"`{text}`", content).withField(f"`{size}`", length)
    spans = unpack_columns(rows.withColumn(ROW, row), ["piece"])
    return spans.drop("source_size", "target", "taken", "pieces")


def _source_quotas(
    sizes: DataFrame, weights: DataFrame, config: MixConfig, store: Store
) -> DataFrame:
    """Compute the size, token target, block count and shard count of each source."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    max_weights = weights.groupBy(col("source").alias("listed")).agg(
        F.max(weight).alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(
        totals.join(
            max_weights, col("source").eqNullSafe(col("listed")), "left"
        ).select(
            "source",
            "source_size",
            zeroifnull("weight").alias("weight"),
            (col("source_size") * float(config.max_repeats)).alias("cap"),
        )
    )
    corpus_size, n_sources = sources.agg(F.sum("source_size"), count("*")).first()
    targets = allocate_capped_shares(
        sources, "source", config.scale * (corpus_size or 0)
    )
    mix_size = targets.agg(F.sum("target")).first()[0] or 0.0
    apportionment_cols = {
        "votes": col("target"),
        "all_votes": lit(mix_size),
        # Round the token total first so floating-point summation order cannot change the block count.
        "all_seats": lit(math.floor(round(mix_size, 2) / config.block_tokens + 0.5)),
        "n_parties": lit(n_sources),
    }
    return sainte_lague(targets.withColumns(apportionment_cols), "source").select(
        "source",
        "source_size",
        "target",
        col("seats").alias("n_blocks"),
        greatest(ceil(col("source_size") / config.shard_tokens), lit(1)).alias(
            "n_shards"
        ),
    )


def _shard_quotas(sizes: DataFrame, config: MixConfig, store: Store) -> DataFrame:
    """Compute each shard's ring size and the token range to sample from the unrolled ring."""
    shards = sizes.groupBy(
        "source",
        config.shard().alias("shard"),
        col("source_size").alias("all_votes"),
        col("n_blocks").alias("all_seats"),
        col("n_shards").alias("n_parties"),
    ).agg(F.sum("size").alias("votes"))
    ring_size = col("votes")
    ring_blocks = greatest(ceil(ring_size / config.block_tokens), lit(1))
    start = (
        pmod(xxhash64(lit(config.seed), "source", "shard"), ring_blocks)
        * config.block_tokens
    )
    length = least(col("seats") * config.block_tokens, ring_size * config.max_repeats)
    return sainte_lague(store(shards), "shard", ["source"]).select(
        struct("source", "shard").alias("ring"),
        ring_size.alias("ring_size"),
        start.alias("take_from"),
        (start + length).alias("take_to"),
    )


def _selected_spans(config: MixConfig) -> Column:
    """Intersect a document with its shard's sampled range for each epoch (pass over the ring)."""

    def span_for_epoch(epoch: Column) -> Column:
        offset = col("offset") + epoch * col("ring_size")
        return struct(
            greatest(col("take_from") - offset, lit(0)).alias("start"),
            least(col("take_to") - offset, col("size")).alias("end"),
        )

    spans = transform(sequence(lit(0), lit(config.max_repeats)), span_for_epoch)
    return F.filter(spans, lambda span: span["start"] < span["end"])
