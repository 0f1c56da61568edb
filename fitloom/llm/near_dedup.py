"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Documents that share an LSH signature band are candidates. Two candidates are joined by an edge if
their weighted Jaccard similarity meets the threshold, and each connected component forms a
duplicate class.

The more copies a text has, the lower its shingles are weighted relative to each copy's own edits,
so TF-IDF alone would split the largest groups. Documents are therefore also sketched and compared
by raw shingle counts, and either similarity is enough to create an edge.

An LSH bucket may hold a large share of the corpus, so its pairs are never enumerated. Each member
is first compared with the bucket's most representative member (the pivot), which resolves a group
of near duplicates in linear time. If a bucket still holds several classes, the members outside its
largest class are compared with all other members, so no edge that could change a class is missed.
Comparisons run in *tiles* of bounded size, which emit only the edges that merge components.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fitloom.functions.columns import named
from fitloom.llm.batches import lengths_to_offsets, concat_ranges, text_or_empty
from fitloom.llm.components import connected_components
from fitloom.llm.rows import first_per_key, filter_kept_documents
from fitloom.llm.shingles import WEIGHTINGS, unpack, weighted_sketches
from fitloom.llm.weighted_sampling import WeightedMinHash
from fitloom.runtime.workspace import Store, store_table, temporary_tables

# Weights are single-precision, so allow for rounding error to keep pairs exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6
# When sizing tiles, each member counts as at least this many shingles.
_MIN_LOAD = 1000
_MASSES = [f"{name}_{mass}" for name in WEIGHTINGS for mass in ("mass", "shared_mass")]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Texts are lowercased and split on whitespace into shingles of ``shingle_words`` words. Sharing
    rare shingles can raise a pair's similarity to the threshold; sharing common ones never drops it
    below. Each side of a tile holds about ``tile_shingles`` shingles; this does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minhash: WeightedMinHash = WeightedMinHash()
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (_ROUNDING_TOLERANCE < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles must have words"
            )

    @property
    def least_overlap(self) -> float:
        """Minimum overlap for two documents to match, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold) * (1 - _ROUNDING_TOLERANCE)


def near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class) and ``kept`` per input row.

    A text shorter than one shingle matches only its exact duplicates; null, empty and blank texts
    form a single class. Rows with a null id are excluded. Duplicate rows are all counted and get
    the same result, and texts with the same id are treated as one graph node. Other columns are
    not read, and empty input gives empty output.
    """
    texts = documents.select(
        named(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    ).where(col("doc_id").isNotNull())
    with temporary_tables(documents.sparkSession, "near-dedup") as store:
        sketches = weighted_sketches(
            texts,
            config.shingle_words,
            config.minhash,
            config.threshold * (1 - 2 * _ROUNDING_TOLERANCE),
            store,
        )
        # Collapse documents with identical shingle sets into one node, keyed by their smallest id.
        canonical_ids = store(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        nodes = sketches.where(col("bands").isNotNull()).withColumnRenamed(
            "doc_id", "node"
        )
        roots = _find_component_roots(nodes, canonical_ids, config, store)
        members = sketches.select("doc_id", "digest").join(canonical_ids, "digest")
        class_id = coalesce("root", "node")
        classes = members.join(roots, "node", "left").select(
            "doc_id",
            class_id.alias("class_id"),
            (col("doc_id") == class_id).alias("kept"),
        )
        return store_table(classes, "near-duplicate-classes")


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each class found by ``near_duplicate_classes``.

    If several rows share that id, only one is kept. Rows with a null id pass through unchanged.
    """
    classes = near_duplicate_classes(documents, config, text, doc_id)
    return filter_kept_documents(documents, classes, text, doc_id)


def _find_component_roots(
    nodes: DataFrame, canonical_ids: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component."""
    signatures = nodes.drop("shingles", *WEIGHTINGS).join(
        canonical_ids, ["digest", "node"], "semi"
    )
    members = store(signatures.distinct()).select(
        "node",
        *_MASSES,
        greatest("n_shared", lit(_MIN_LOAD)).alias("load"),
        explode("bands").alias("bucket"),
    )
    members = store(_find_bucket_candidates(members, config, store))
    tiles = _build_pivot_tiles(members, config, store)
    roots = connected_components(_find_similarity_edges(tiles, nodes, config), store)
    tiles = store(_build_residual_tiles(members, roots, config, store))
    if tiles.isEmpty():
        return roots
    merged = connected_components(_find_similarity_edges(tiles, nodes, config), store)
    remapped = roots.join(merged.toDF("root", "new_root"), "root", "left")
    return store(
        remapped.select("node", coalesce("new_root", "root").alias("root")).union(
            merged
        )
    )


def _find_bucket_candidates(
    members: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the members that could match within their bucket, each with the bucket's ``pivot``."""
    pivot_order = struct(
        (-col("tf_shared_mass") / col("tf_mass")).alias("rank"), "node"
    )
    buckets = members.groupBy("bucket").agg(
        F.min(pivot_order)["node"].alias("pivot"),
        *[F.min(f"{name}_mass").alias(f"{name}_least_mass") for name in WEIGHTINGS],
        count("*").alias("size"),
    )
    joined = members.join(store(buckets.where(col("size") > 1)), "bucket")
    can_match = lit(False)
    for name in WEIGHTINGS:
        min_overlap = config.least_overlap * (
            col(f"{name}_mass") + col(f"{name}_least_mass")
        )
        can_match |= col(f"{name}_shared_mass") >= min_overlap
    return joined.where(can_match).select("bucket", "node", "load", "pivot")


def _n_slices(load: Column, config: SimilarityConfig) -> Column:
    return ceil(load / config.tile_shingles)


def _assign_slice(n_slices: str) -> Column:
    return pmod(xxhash64("node"), col(n_slices))


def _explode_slices(n_slices: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(n_slices) - 1))


def _build_pivot_tiles(
    members: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Build tiles that compare each pivot with every member of its buckets exactly once."""
    pairs = members.where(col("node") != col("pivot")).select("pivot", "node", "load")
    pairs = store(pairs.distinct())
    slice_counts = store(
        pairs.groupBy("pivot").agg(_n_slices(F.sum("load"), config).alias("width"))
    )
    targets = pairs.join(slice_counts, "pivot").select(
        "pivot", "node", _assign_slice("width").alias("column")
    )
    probes = slice_counts.select("pivot", "pivot", _explode_slices("width"))
    return targets.union(probes).select(
        struct("pivot", "column").alias("tile"),
        "node",
        col("node").alias("label"),
        (col("node") == col("pivot")).alias("is_probe"),
    )


def _build_residual_tiles(
    members: DataFrame, roots: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest class with the whole bucket."""
    labelled = members.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    labelled = store(labelled.select("bucket", "node", "load", "label"))
    classes = labelled.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = classes.groupBy("bucket").agg(
        F.max(struct("load", "label")).alias("largest"),
        F.sum("load").alias("load"),
        bit_xor("roster").alias("roster"),
    )
    residual_load = col("load") - col("largest.load")
    # Different bands often yield buckets with identical members, so deduplicate by membership hash.
    unresolved = first_per_key(
        buckets.where(residual_load > 0), "roster", col("bucket")
    ).select(
        "bucket",
        col("largest.label").alias("main_label"),
        _n_slices(residual_load, config).alias("height"),
        _n_slices(col("load"), config).alias("width"),
    )
    candidates = labelled.join(store(unresolved), "bucket")
    probes = candidates.where(col("label") != col("main_label")).withColumns(
        {
            "row": _assign_slice("height"),
            "column": _explode_slices("width"),
            "is_probe": lit(True),
        }
    )
    targets = candidates.withColumns(
        {
            "row": _explode_slices("height"),
            "column": _assign_slice("width"),
            "is_probe": lit(False),
        }
    )
    tile = struct("bucket", "row", "column").alias("tile")
    return probes.unionByName(targets).select(tile, "node", "label", "is_probe")


def _find_similarity_edges(
    tiles: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges, as label pairs, that connect each tile's probes to their matching targets."""
    min_overlap_ratio = config.least_overlap

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            _find_spanning_edges(tile, min_overlap_ratio), dtype=np.int64
        ).reshape(-1, 2)
        return pa.table({"first": edges[:, 0], "second": edges[:, 1]})

    # Merge roles so that a node that is both probe and target is shuffled to its tile only once.
    roles = tiles.groupBy("node", "tile", "label").agg(
        F.max("is_probe").alias("is_probe"), (~F.min("is_probe")).alias("is_target")
    )
    shingle_sets = nodes.select("node", *_MASSES, "shingles", *WEIGHTINGS)
    tile_rows = roles.join(shingle_sets, "node").withColumn("tile", xxhash64("tile"))
    return tile_rows.groupBy("tile").applyInArrow(
        verify_tile, "first long, second long"
    )


def _find_spanning_edges(
    tile: pa.Table, min_overlap_ratio: float
) -> list[tuple[int, int]]:
    """Return edges from each probe to the matching targets it is not yet connected to.

    Targets that cannot meet the overlap threshold are pruned before comparison.
    """
    labels = tile["label"].to_numpy().copy()
    is_target = tile["is_target"].to_numpy().copy()
    weightings = [
        (
            tile[f"{name}_mass"].to_numpy(),
            tile[f"{name}_shared_mass"].to_numpy(),
            unpack(tile[name], np.float32)[0],
        )
        for name in WEIGHTINGS
    ]
    hashes, offsets = unpack(tile["shingles"], np.uint64)
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    sizes = np.diff(offsets)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    probe_weights = np.zeros(len(unique_hashes), dtype=np.float32)
    edges = []
    for probe, (mass, shared_mass, weights) in product(probes, weightings):
        min_overlap = min_overlap_ratio * (mass + mass[probe])
        can_match = np.minimum(shared_mass, shared_mass[probe]) >= min_overlap
        targets = np.flatnonzero(is_target & can_match & (labels != labels[probe]))
        if not len(targets):
            continue
        probe_slice = slice(*offsets[probe : probe + 2])
        target_indices = concat_ranges(offsets[targets], sizes[targets])
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[shingle_ids[target_indices]], weights[target_indices]
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[targets])[:-1], dtype=float
        )
        matched_labels = np.unique(labels[targets[overlap >= min_overlap[targets]]])
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return edges
