"""Normalization of obfuscated words, and scorers that rank words by a learned margin."""

import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.batches import (
    BoundedCache,
    Words,
    chain_hashes,
    code_points,
    hash_strings,
    lengths_to_offsets,
    run_starts,
)
from fitloom.llm.string_kernel import SLOT_BITS, SubsequenceKernel

# Longer words are split into sliding windows of this many characters, with 50% overlap.
WINDOW = 20

_LETTERS = re.compile(r"[^\W_]+")
_LONE_LETTER = r"^[^\pL\pN]*[\pL\pN][^\pL\pN]*$"
_MIN_SPACED_LETTERS = 3
_FRAGMENT_LENGTHS = (4, 7)


def readings(word: str) -> Sequence[str]:
    """Return the variants to score for a word: its alphanumeric runs, joined and individually."""
    if word.isascii() and word.isalpha() and len(word) <= WINDOW:
        return (word,)
    runs = _LETTERS.findall(unicodedata.normalize("NFKC", word))
    return [
        run[start : start + WINDOW]
        for run in (runs if len(runs) == 1 else ["".join(runs), *runs])
        for start in range(0, max(len(run) - WINDOW // 2, 1), WINDOW // 2)
    ]


def _expand_word_variants(words: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """Return a flat list of all word variants and each word's offsets into it."""
    variants = list(map(readings, words))
    return list(chain.from_iterable(variants)), lengths_to_offsets(
        list(map(len, variants))
    )


def _extract_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words.

    In a run of spaced-out letters such as "b a d", the first is replaced with the joined word.
    """
    words = Words.of(pc.utf8_lower(texts))
    vocabulary = words.vocabulary
    codes = words.codes.copy()
    is_letter = pc.match_substring_regex(
        pa.array(vocabulary, pa.large_string()), _LONE_LETTER
    )
    letter_idx = np.flatnonzero(is_letter.to_numpy(zero_copy_only=False)[codes])
    text_ids = np.searchsorted(words.offsets, letter_idx, side="right")
    run_offsets = np.flatnonzero(
        run_starts(letter_idx - np.arange(len(letter_idx)) + text_ids)
    )
    run_lengths = np.diff(run_offsets, append=len(letter_idx))
    is_word = run_lengths >= _MIN_SPACED_LETTERS
    for start, length in zip(letter_idx[run_offsets[is_word]], run_lengths[is_word]):
        vocabulary.append(
            "".join(vocabulary[code] for code in codes[start : start + length])
        )
        codes[start] = len(vocabulary) - 1
    return replace(words, codes=codes)


def _hash_fragments(strings: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the string indices and hash slots of all character n-grams, per fragment length.

    Strings are padded with a space on each side, so word boundaries count as characters.
    """
    codes = code_points("".join(f" {string} " for string in strings)).astype(np.uint64)
    string_ids = np.repeat(
        np.arange(len(strings)), [len(string) + 2 for string in strings]
    )
    hashes = codes
    for length in range(2, max(_FRAGMENT_LENGTHS) + 1):
        hashes = chain_hashes(hashes[:-1], codes[length - 1 :])
        if length in _FRAGMENT_LENGTHS:
            starts = np.flatnonzero(
                string_ids[: len(hashes)] == string_ids[length - 1 :]
            )
            slots = chain_hashes(hashes[starts], np.uint64(0)) >> np.uint64(
                64 - SLOT_BITS
            )
            yield string_ids[starts], slots.astype(np.int64)


def count_fragments(texts: pa.Array, counts: np.ndarray) -> None:
    """Add fragment counts by hash slot to ``counts`` in place, deduplicating words per text."""
    words = _extract_words(texts)
    vocab_size = len(words.vocabulary)
    pairs = np.sort(words.owners * vocab_size + words.codes)
    variants, offsets = _expand_word_variants(words.vocabulary)
    doc_freq = np.bincount(pairs[run_starts(pairs)] % vocab_size, minlength=vocab_size)
    doc_freq = np.repeat(doc_freq, np.diff(offsets)).astype(counts.dtype)
    for variant_ids, slots in _hash_fragments(variants):
        np.add.at(counts, slots, doc_freq[variant_ids])


class WordRanking(NamedTuple):
    """Top words, their margins and occurrence counts, and the total word count, one row per text.

    Rows for texts with too few distinct words are padded with margins of ``-inf``.
    """

    words: np.ndarray
    margins: np.ndarray
    uses: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True, eq=False)
class WordScorer(ABC):
    """Computes a margin for each word from the ``weights`` of hash ``slots`` and a ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def __reduce__(self) -> tuple:
        return type(self), tuple(getattr(self, field.name) for field in fields(self))

    @abstractmethod
    def _responses(self, strings: Sequence[str]) -> np.ndarray:
        """Return the margins before the bias is added."""

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return the margin of each word variant, or ``-inf`` for an empty string."""
        is_empty = np.fromiter(map(len, strings), int, len(strings)) == 0
        return np.where(is_empty, -np.inf, self._responses(strings) + self.bias)

    def worst_words(self, texts: pa.Array, top_k: int) -> WordRanking:
        """Return each text's ``top_k`` words by margin, keeping only the first of tied words."""
        words = _extract_words(texts)
        margins = self._memo.apply(self._word_margins, words.vocabulary)[words.codes]
        top_entries = []
        for _ in range(top_k):
            top_margins = np.maximum.reduceat(margins, words.offsets[:-1])
            positions = np.flatnonzero(margins == np.repeat(top_margins, words.lengths))
            offsets = np.searchsorted(positions, words.offsets)
            top_entries.append(
                (words.codes[positions[offsets[:-1]]], top_margins, np.diff(offsets))
            )
            margins[positions] = -np.inf
        codes, top_margins, counts = map(np.column_stack, zip(*top_entries))
        return WordRanking(
            np.array(words.vocabulary, object)[codes],
            top_margins,
            counts,
            words.lengths,
        )

    def worst_readings(self, words: np.ndarray) -> np.ndarray:
        """Return the variant with the highest margin for each word in the array."""
        unique_words = list(set(words.flat))
        variants, offsets = _expand_word_variants(unique_words)
        margins = self.margins(variants)
        top_variants = (
            variants[start + margins[start:end].argmax()]
            for start, end in pairwise(offsets)
        )
        return np.frompyfunc(dict(zip(unique_words, top_variants)).get, 1, 1)(words)

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        table[self.slots] = self.weights
        return table

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache()

    def _word_margins(self, words: list[str]) -> np.ndarray:
        variants, offsets = _expand_word_variants(words)
        return np.maximum.reduceat(self.margins(variants), offsets[:-1])


class FragmentScorer(WordScorer):
    """Scores a word by the maximum weight of its fragments (character n-grams)."""

    def _responses(self, strings: Sequence[str]) -> np.ndarray:
        max_weights = np.zeros(len(strings), dtype=np.float32)
        for string_ids, slots in _hash_fragments(strings):
            np.maximum.at(max_weights, string_ids, self._table.take(slots))
        # Break ties by hash so words that share their top fragment are still ranked separately.
        return max_weights - hash_strings(strings) / 2.0**84


@dataclass(frozen=True, eq=False)
class KernelScorer(WordScorer):
    """Scores a word with a linear function of its subsequences, such as a fitted kernel SVM."""

    kernel: SubsequenceKernel

    def _responses(self, strings: Sequence[str]) -> np.ndarray:
        return self.kernel.project(strings, self._table)
