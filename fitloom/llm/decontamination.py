"""Detect benchmark contamination in documents using approximate matching with a q-gram filter.

A passage of m characters that occurs with at most e edits shares at least ``m + 1 - q * (e + 1)``
of its q-grams with the text, and they lie on e + 1 adjacent diagonals (the q-gram lemma).
The q-gram hits for each benchmark item are grouped into overlapping bands of diagonals. A
passage-sized window slides along each band, and windows that reach this threshold are verified by
alignment (Rasmussen, Stoye and Myers, 2006). The filter has no false negatives.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fitloom.llm.batches import (
    BATCH_BYTES,
    balanced_batches,
    code_points,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    run_starts,
    to_strings,
    text_or_empty,
)
from fitloom.llm.rows import ROW, pack_columns, unpack_columns
from fitloom.runtime.shipping import ship_package
from fitloom.runtime.workspace import store_table

_LEAKS_TYPE = "array<struct<item_id:long,passages:int,edits:int>>"
_ARROW_LEAKS_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("passages", pa.int32()), ("edits", pa.int32())]
    )
)

# A Unicode noncharacter that delimits the texts in a batch, since it never matches an item.
_SEPARATOR = "\uffff"
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_SEARCH_BYTES = 256 << 10
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 4096


@dataclass(frozen=True)
class LeakMatchConfig:
    """Matching criteria for benchmark leaks.

    Texts are case-folded before comparison, and each run of non-alphanumeric characters is
    collapsed to one space. Every sliding window of ``passage_chars`` characters in an item is a
    passage; a shorter item is a single passage. An item has leaked if a document contains one of
    its passages with at most ``error_rate`` edits per character.

    For short passages, the edit budget is capped so that at least one q-gram remains intact. Items
    shorter than ``q`` characters are skipped.
    """

    passage_chars: int = 120
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.passage_chars and 0 <= self.error_rate * self.q < 1):
            raise ValueError(
                "q must lie between 1 and passage_chars, and below 1 / error_rate"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return min(math.floor(self.error_rate * length + 1e-9), length // self.q - 1)

    def passages(self, item: str) -> list[np.ndarray]:
        """Return an item's passages as arrays of normalized code points."""
        codes = _normalize_item(item)
        if len(codes) < self.q:
            return []
        last_start = max(len(codes) - self.passage_chars, 0)
        return [
            codes[start : start + self.passage_chars] for start in range(last_start + 1)
        ]


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
    text: str = "text",
    output: str = "leaks",
    max_index_chars: int = 2_000_000,
) -> DataFrame:
    """Add a column listing the benchmark items that have leaked into each document.

    ``benchmark`` has an integer ``item_id`` column and a ``text`` column. Each output entry has the
    ``item_id``, the number of matched ``passages``, and the minimum edit distance as ``edits``;
    entries are sorted by id. Items with no id or text are ignored, and duplicate items count once.
    A null or empty document, or an empty benchmark, produces an empty list. Rows are processed
    independently, so duplicate rows are preserved and empty input produces empty output.

    A benchmark of up to ``max_index_chars`` characters is broadcast, which avoids shuffling the
    documents. A larger one is indexed on the executors in partitions of about that size. The
    documents are then materialized once and searched against every partition.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    items = items.dropna().distinct()
    item_size = greatest(F.length("text"), lit(config.passage_chars))
    n_partitions = math.ceil(
        (items.agg(F.sum(item_size)).first()[0] or 0) / max_index_chars
    )
    if n_partitions <= 1:
        index = PassageIndex(items.collect(), config)
        return documents.withColumn(
            output, map_text_batches(documents, text, index, _LEAKS_TYPE)
        )

    rows = store_table(
        pack_columns(documents, row_id=monotonically_increasing_id()), "searched"
    )
    texts = rows.select("row_id", F.col(ROW)[text].alias("text"))
    matches = _find_leaks_partitioned(texts, items, n_partitions, config)
    matches = matches.groupBy("row_id").agg(
        sort_array(collect_list("leak")).alias("leaks")
    )
    leaks = coalesce("leaks", array().cast(_LEAKS_TYPE))
    rows = rows.join(store_table(matches, "leaks"), "row_id", "left")
    return unpack_columns(
        rows.select(F.col(ROW).withField(f"`{output}`", leaks).alias(ROW))
    )


def _find_leaks_partitioned(
    texts: DataFrame, items: DataFrame, n_partitions: int, config: LeakMatchConfig
) -> DataFrame:
    """Cross join text blocks with item partitions and return each ``leak`` with its ``row_id``."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in balanced_batches(batch["text"], BATCH_BYTES):
                columns = batch.slice(start, len(block)).columns
                lists = [
                    pa.ListArray.from_arrays([0, len(block)], column)
                    for column in columns
                ]
                yield pa.record_batch(lists, ["row_ids", "texts"])
                start += len(block)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_ids, block, partition in zip(
                batch["row_ids"], batch["texts"], batch["items"]
            ):
                index = PassageIndex(
                    [tuple(item.values()) for item in partition.as_py()], config
                )
                yield pa.record_batch(
                    [row_ids.values, index(block.values)], ["row_id", "leaks"]
                )

    ship_package(texts.sparkSession)
    partitions = items.groupBy(
        pmod(xxhash64("item_id"), lit(n_partitions)).alias("part")
    )
    partitions = partitions.agg(collect_list(struct("item_id", "text")).alias("items"))
    partitions = store_table(
        partitions.repartition(n_partitions, "part"), "benchmark-parts"
    )
    blocks = texts.withColumn("text", text_or_empty("text"))
    blocks = blocks.mapInArrow(pack_blocks, "row_ids array<long>, texts array<string>")
    pairs = blocks.crossJoin(partitions.hint("shuffle_replicate_nl"))
    matches = pairs.mapInArrow(search_blocks, f"row_id long, leaks {_LEAKS_TYPE}")
    return matches.select("row_id", explode("leaks").alias("leak"))


@cache
def _build_normalization_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(np.strings.isalnum(codes.view("U1")), codes, np.uint32(_SPACE))
    table[ord(_SEPARATOR)] = ord(_SEPARATOR)
    return table


def _normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Collapse non-alphanumeric runs to one space; return the code points and dropped indices."""
    codes = _build_normalization_table().take(code_points(text))
    is_extra_space = codes == _SPACE
    is_extra_space[1:] &= codes[:-1] == _SPACE
    is_extra_space[0] = False
    return codes[~is_extra_space], np.flatnonzero(is_extra_space)


def _normalize_item(item: str) -> np.ndarray:
    return _normalize_text(f" {item.casefold().replace(_SEPARATOR, ' ')} ")[0][1:-1]


class PassageIndex:
    """An inverted q-gram index of benchmark items. Call it on a batch to get each text's leaks."""

    def __init__(
        self, items: Sequence[tuple[int, str]], config: LeakMatchConfig
    ) -> None:
        normalized = [(item_id, _normalize_item(text)) for item_id, text in items]
        normalized = [
            (item_id, codes) for item_id, codes in normalized if len(codes) >= config.q
        ]
        sizes = np.array([len(codes) for _, codes in normalized], dtype=np.int64)
        self._q = config.q
        self._passage_chars = config.passage_chars
        self._item_ids = np.array(
            [item_id for item_id, _ in normalized], dtype=np.int64
        )
        # Items are concatenated into one array, and a passage is identified by its start offset.
        padding = np.zeros(config.passage_chars, dtype=np.uint32)
        self._codes = np.concatenate([*(codes for _, codes in normalized), padding])
        self._begins = lengths_to_offsets(sizes)[:-1]
        self._sizes = sizes
        self._longest = int(sizes.max(initial=0))
        self._lengths = np.minimum(sizes, config.passage_chars)
        self._budgets = np.array(
            [config.budget(n) for n in self._lengths], dtype=np.int64
        )
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)
        # A band spans two bins of diagonals, each wider than the maximum diagonal shift of a match.
        self._drift = config.budget(config.passage_chars)
        self._bin_bits = self._drift.bit_length()
        self._width = (1 << self._bin_bits) + 2 * self._drift
        self._reach = config.passage_chars + self._width
        self._slot_bits = min(max(int(sizes.sum()).bit_length() + 4, 10), 23)

    def __call__(self, texts: pa.Array) -> pa.Array:
        leaks = []
        # Filtering is fastest on batches that fit in the CPU cache.
        for batch in balanced_batches(texts, _SEARCH_BYTES):
            leaks += self._leaks(batch)
        return pa.array(leaks, _ARROW_LEAKS_TYPE)

    def _leaks(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        leaks = [[] for _ in range(len(texts))]
        if len(self._item_ids):
            best_matches: dict[tuple[int, int], dict[int, int]] = {}
            for text_index, item_id, passage, edits in self._matches(texts):
                min_edits = best_matches.setdefault((text_index, item_id), {})
                min_edits[passage] = min(edits, min_edits.get(passage, edits))
            for (text_index, item_id), min_edits in sorted(best_matches.items()):
                leaks[text_index].append(
                    (item_id, len(min_edits), min(min_edits.values()))
                )
        return leaks

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only add false hits, which alignment rejects."""
        n_grams = codes.shape[-1] - self._q + 1
        hashes = codes[..., :n_grams] * _MULTIPLIER
        for shift in range(1, self._q):
            hashes += codes[..., shift : shift + n_grams]
            hashes *= _MULTIPLIER
        return hashes >> np.uint32(32 - self._slot_bits)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The posting lists, as a slot occupancy mask, per-slot offsets and a flat entry array.

        Adding a text position to an entry gives the item index in the high 32 bits and the diagonal
        in the low 32 bits. The diagonal is offset by the maximum item size to keep it non-negative.
        """
        n_grams = self._sizes - self._q + 1
        item = np.repeat(np.arange(len(n_grams)), n_grams)
        positions = concat_ranges(self._begins, n_grams)
        slots = self._slots(self._codes)[positions]
        counts = np.bincount(slots, minlength=1 << self._slot_bits)
        entries = (item << 32) + self._longest - (positions - self._begins[item])
        return (
            counts > 0,
            lengths_to_offsets(counts).astype(np.int32),
            entries[np.argsort(slots)],
        )

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item id, passage offset and edit distance of each match."""
        padding = _SEPARATOR * self._reach
        folded = [text.casefold() for text in to_strings(texts)]
        codes, dropped = _normalize_text(padding + padding.join(folded) + padding)
        offsets = (
            lengths_to_offsets([len(text) + self._reach for text in folded])[:-1]
            + self._reach
        )
        starts = offsets - np.searchsorted(dropped, offsets)
        for hits, positions in self._hits(codes):
            candidates = self._promising_passages(hits, positions)
            for batch_start in range(0, len(candidates), _BANDS_AT_ONCE):
                batch = candidates[batch_start : batch_start + _BANDS_AT_ONCE]
                for item, passage, end, edits in self._verified(codes, *batch.T):
                    cols = (
                        np.searchsorted(starts, end) - 1,
                        self._item_ids[item],
                        passage,
                        edits,
                    )
                    yield from zip(*(col.tolist() for col in cols))

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of q-gram hits, packed as (item, diagonal), with their text positions."""
        is_occupied, slot_offsets, entries = self._postings
        slots = self._slots(codes[: -self._reach])
        positions = np.flatnonzero(is_occupied.take(slots))
        slots = slots[positions]
        offsets = slot_offsets.take(slots)
        counts = slot_offsets.take(slots + 1) - offsets
        cumulative_hits = lengths_to_offsets(counts)
        start = 0
        while start < len(positions):
            # Repetitive texts produce many hits, so process them in chunks that overlap by the
            # length of a match.
            stop = np.searchsorted(
                cumulative_hits, cumulative_hits[start] + _HITS_AT_ONCE
            )
            chunk = slice(start, stop + self._reach)
            hit_pos = np.repeat(positions[chunk], counts[chunk])
            yield entries.take(
                concat_ranges(offsets[chunk], counts[chunk])
            ) + hit_pos, hit_pos
            start = stop

    def _promising_passages(
        self, hits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a candidate row for each (passage, band) pair that meets the q-gram threshold.

        Each row contains the item index, the passage offset, and the text positions where the
        passage would start on the band's lowest diagonal and on the diagonal of one of its hits.
        """
        order = np.argsort(hits)
        hit_bins = hits[order] >> self._bin_bits
        bin_starts = np.flatnonzero(run_starts(hit_bins))
        bins = hit_bins[bin_starts]
        n_hits = np.diff(bin_starts, append=len(hits))
        n_hits[:-1] += n_hits[1:] * (np.diff(bins) == 1)
        bands = bins << self._bin_bits
        eligible = n_hits >= self._needed.take(bands >> 32)
        bands = bands[eligible]
        bin_starts = bin_starts[eligible]
        n_hits = n_hits[eligible]

        # Sort each band's hits by their offset within the item.
        hit_indices, band = order[concat_ranges(bin_starts, n_hits)], np.repeat(
            bands, n_hits
        )
        diagonal = (hits[hit_indices] & 0xFFFFFFFF) - self._longest
        offset = positions[hit_indices] - diagonal
        order = np.lexsort((offset, band))
        item, diagonal, offset = band >> 32, diagonal[order], offset[order]

        # For each hit, find the passages in which it is the first hit. They must start after the
        # previous hit, and late enough to include the last hit needed to reach the threshold.
        last_hit = np.arange(len(band)) + self._needed[item] - 1
        has_enough_hits = (last_hit < len(band)) & (
            band.take(last_hit, mode="clip") == band
        )
        min_start = np.maximum(
            np.where(run_starts(band), 0, np.roll(offset, 1) + 1),
            offset.take(last_hit, mode="clip") + self._q - self._lengths[item],
        )
        max_start = np.minimum(offset, self._sizes[item] - self._lengths[item])
        counts = (max_start + 1 - min_start).clip(0) * has_enough_hits
        start = concat_ranges(min_start, counts)
        item, band, diagonal = (
            np.repeat(values, counts) for values in (item, band, diagonal)
        )
        min_diag = (band & 0xFFFFFFFF) - self._longest
        return np.column_stack(
            [item, self._begins[item] + start, min_diag + start, diagonal + start]
        )

    def _verified(
        self,
        codes: np.ndarray,
        item: np.ndarray,
        passage: np.ndarray,
        band_start: np.ndarray,
        match_start: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Verify candidates and yield (item, passage, end, edits). Exact matches skip alignment."""
        patterns = sliding_window_view(self._codes, self._passage_chars)[passage]
        lengths = self._lengths[item]
        match_start = match_start.clip(0)
        is_equal = (
            sliding_window_view(codes, self._passage_chars)[match_start] == patterns
        )
        exact = (is_equal | (np.arange(self._passage_chars) >= lengths[:, None])).all(
            axis=1
        )
        yield item[exact], passage[exact], (match_start + lengths)[exact], np.zeros(
            exact.sum(), int
        )
        if not exact.all():
            item, passage = item[~exact], passage[~exact]
            end, edits = self._align(
                codes, patterns[~exact], lengths[~exact], band_start[~exact]
            )
            is_match = edits <= self._budgets[item]
            yield item[is_match], passage[is_match], end[is_match], edits[is_match]

    def _align(
        self,
        codes: np.ndarray,
        passages: np.ndarray,
        lengths: np.ndarray,
        band_start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and edit distance of each passage's best banded alignment.

        The search covers the diagonals around the band's first bin. It is vectorized across
        passages, one character per iteration. A match may start and end anywhere in the text, and
        may shift to diagonals on either side of its hits.
        """
        width = self._width
        band_start = band_start - self._drift
        window = codes.take(
            band_start + np.arange(self._reach - 1)[:, None], mode="clip"
        )
        patterns = np.ascontiguousarray(passages.T)
        costs = np.zeros((width, len(lengths)), dtype=np.min_scalar_type(self._reach))
        final_costs = np.empty_like(costs)
        for row in range(lengths.max()):
            next_costs = costs + (window[row : row + width] != patterns[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Any run of insertions within the edit budget is a sum of these power-of-two steps.
            for step in (1 << bit for bit in range(self._bin_bits)):
                np.minimum(
                    next_costs[step:], next_costs[:-step] + step, out=next_costs[step:]
                )
            costs = next_costs
            finished = np.flatnonzero(lengths == row + 1)
            final_costs[:, finished] = costs[:, finished]
        return band_start + final_costs.argmin(axis=0) + lengths, final_costs.min(
            axis=0
        )
