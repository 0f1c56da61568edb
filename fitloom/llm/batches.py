"""Utilities for processing Arrow string arrays within a task, in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fitloom.functions.columns import named
from fitloom.runtime.shipping import ship_package

BATCH_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def balanced_batches(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of similar size, each exceeding the target by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_batches = -(-offsets[-1] // target_bytes)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_batches + 1))
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list of Python strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, strings))
    return np.fromiter(hashes, np.uint64, len(strings))


def chain_hashes(hashes: np.ndarray, next_hashes: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each 64-bit sequence hash with the hash of the sequence's next element."""
    mixed = hashes * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += next_hashes
    return mixed


@dataclass(frozen=True)
class Words:
    """A batch of whitespace-tokenized texts, dictionary-encoded against a shared vocabulary.

    A blank text yields a single empty token, so every text has at least one token.
    """

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize an array of texts, which must not contain nulls."""
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = pc.dictionary_encode(tokens.flatten())
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(to_strings(encoded.dictionary), encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


class BoundedCache:
    """A size-bounded cache that memoizes a numeric function's results for short strings."""

    CAPACITY = 400_000
    LONGEST = 48

    def __init__(self) -> None:
        self._known: dict[str, float] = {}

    def apply(
        self, function: Callable[[list[str]], np.ndarray], strings: list[str]
    ) -> np.ndarray:
        """Return the value for each string, calling ``function`` only on cache misses."""
        values = np.fromiter(
            map(self._known.get, strings, repeat(np.nan)), float, len(strings)
        )
        miss_indices = np.flatnonzero(np.isnan(values))
        if len(miss_indices):
            uncached = [strings[i] for i in miss_indices.tolist()]
            values[miss_indices] = function(uncached)
            if len(self._known) > self.CAPACITY:
                self._known.clear()
            new_entries = zip(uncached, values[miss_indices].tolist())
            self._known.update(
                entry for entry in new_entries if len(entry[0]) <= self.LONGEST
            )
        return values


def text_or_empty(name: str) -> Column:
    """Cast a column to string, coalescing nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def map_text_batches(
    df: DataFrame, text: str, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to batches of the ``text`` column, treating nulls as empty strings.

    The function is broadcast, so anything it caches is reused across tasks on the same worker. It
    must be picklable, and its state must be bounded in size.
    """
    ship_package(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(function)

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(broadcast_fn.value, balanced_batches(texts, BATCH_BYTES)))
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return apply_in_batches.asNondeterministic()(text_or_empty(text))
