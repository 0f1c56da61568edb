"""Represent each document as a set of word shingles with corpus-wide TF-IDF weights.

A corpus has about as many distinct shingles as words, so document frequencies are too expensive to
broadcast or join row by row. Instead, documents are hash-partitioned into *blocks* of a few
megabytes, and shingle hashes into the same number of *ranges*. Each block sends its distinct
shingles and their counts to each range as packed arrays, and receives the totals in the same order.
A shingle that occurs in most documents therefore costs only one entry per block.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.batches import (
    Words,
    chain_hashes,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from fitloom.llm.weighted_sampling import WeightedMinHash
from fitloom.runtime.shipping import ship_package
from fitloom.runtime.workspace import Store

BLOCK_BYTES = 4 << 20
# Shingles are weighted by term frequency, with and without inverse document frequency.
WEIGHTINGS = ("tfidf", "tf")

_BYTES_PER_ROW = 64
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shared": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        **{f"{name}_mass": pa.float64() for name in WEIGHTINGS},
        **{f"{name}_shared_mass": pa.float64() for name in WEIGHTINGS},
        **{name: pa.binary() for name in WEIGHTINGS},
    }
)


@dataclass(frozen=True)
class Shingles:
    """Sorted distinct shingle hashes and their counts for each text in a batch."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercase words. A shorter text yields a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        # Zero-pad each text so that short ones fill a shingle and no shingle spans two texts.
        starts = lengths_to_offsets(words.lengths + width)
        padded = np.zeros(starts[-1], dtype=np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = hash_strings(
            words.vocabulary
        )[words.codes]
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = chain_hashes(hashes, padded[shift : shift - width])
        n_shingles = np.maximum(words.lengths - width + 1, 1)
        hashes = hashes[concat_ranges(starts[:-1], n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_starts(hashes)
        is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        counts = np.diff(first_indices, append=len(hashes))
        return cls(
            hashes[first_indices], counts, np.searchsorted(first_indices, offsets)
        )


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of packed arrays into one flat array and its row offsets."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_numpy()), dtype), lengths_to_offsets(
        lengths
    )


def _pack(values: np.ndarray, offsets: Iterable[int]) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def weighted_sketches(
    texts: DataFrame,
    width: int,
    minhash: WeightedMinHash,
    min_shared_fraction: float,
    store: Store,
) -> DataFrame:
    """Compute a sketch of the weighted shingle set for each (``doc_id``, ``text``) row.

    A shingle's ``tf`` is its count in the text, and its ``tfidf`` is ``tf`` times
    ``1 + ln((1 + N) / (1 + n))``, where n of the N rows contain it. The result has a ``digest`` of
    the set and, for each weighting, its total ``mass`` and the ``shared_mass`` of the ``n_shared``
    shingles that also occur in other rows. Only shared shingles can contribute to a similarity. If
    they make up at least ``min_shared_fraction`` of a weighting's mass, they are packed into
    ``shingles`` along with both weights, and ``bands`` includes the signature of the full set under
    that weighting.
    """
    spark = texts.sparkSession
    ship_package(spark)
    total_size = F.sum(octet_length("text") + _BYTES_PER_ROW)
    n_rows, n_bytes = texts.agg(count("*"), zeroifnull(total_size)).first()
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES), 8 * spark.sparkContext.defaultParallelism
    )
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles = Shingles.of(block["text"].combine_chunks(), width)
        hashes, counts = np.unique(shingles.hashes, return_counts=True)
        hash_range = (hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
        range_starts = np.flatnonzero(run_starts(hash_range))
        offsets = [*range_starts.tolist(), len(hashes)]
        return pa.table(
            {
                "block": np.full(len(range_starts), block["block"][0].as_py()),
                "range": hash_range[range_starts].astype(np.int64),
                "hashes": _pack(hashes, offsets),
                "counts": _pack(counts.astype(np.uint32), offsets),
            }
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        hashes, offsets = unpack(partial_counts["hashes"], np.uint64)
        _, shingle_ids = np.unique(hashes, return_inverse=True)
        totals = np.bincount(
            shingle_ids, unpack(partial_counts["counts"], np.uint32)[0]
        ).astype(np.float32)
        keys = partial_counts.select(["block", "range"])
        return keys.append_column("totals", _pack(totals[shingle_ids], offsets))

    def build_sketches(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles = Shingles.of(block["text"].combine_chunks(), width)
        totals, _ = unpack(global_counts.sort_by("range")["totals"], np.float32)
        doc_freqs = totals[np.unique(shingles.hashes, return_inverse=True)[1]].astype(
            float
        )
        tfidf = (shingles.counts * (1 + np.log((1 + n_rows) / (1 + doc_freqs)))).astype(
            np.float32
        )
        tf, rows = shingles.counts.astype(np.float32), []
        for doc_id, (start, end) in zip(
            block["doc_id"].to_pylist(), pairwise(shingles.offsets)
        ):
            hashes = shingles.hashes[start:end]
            doc_tfidf = tfidf[start:end]
            is_shared = doc_freqs[start:end] > 1
            row = {
                "doc_id": doc_id,
                "digest": xxhash.xxh3_128_digest(
                    hashes.tobytes() + doc_tfidf.tobytes()
                ),
                "n_shared": np.count_nonzero(is_shared),
            }
            weights_by_name, bands = (
                dict(zip(WEIGHTINGS, (doc_tfidf, tf[start:end]))),
                [],
            )
            for name, values in weights_by_name.items():
                mass = values.sum(dtype=float)
                shared_mass = values[is_shared].sum(dtype=float)
                row |= {f"{name}_mass": mass, f"{name}_shared_mass": shared_mass}
                if shared_mass >= min_shared_fraction * mass:
                    bands.append(minhash.bands(hashes, values))
            if bands:
                row |= {
                    name: values[is_shared].tobytes()
                    for name, values in weights_by_name.items()
                }
                row |= {
                    "bands": np.unique(bands),
                    "shingles": hashes[is_shared].tobytes(),
                }
            rows.append(row)
        return pa.Table.from_pylist(rows, _SKETCH_SCHEMA)

    by_block = blocks.groupBy("block")
    partial_counts = by_block.applyInArrow(
        count_shingles, "block long, range long, hashes binary, counts binary"
    )
    global_counts = partial_counts.groupBy("range").applyInArrow(
        merge_counts, "block long, range long, totals binary"
    )
    cogrouped = by_block.cogroup(store(global_counts).groupBy("block"))
    return store(
        cogrouped.applyInArrow(build_sketches, from_arrow_schema(_SKETCH_SCHEMA))
    )
