"""Text statistics for the quality classifier's labelling functions, and its hashed features.

No word lists are used, so the signals apply to any language that separates words with spaces.
"""

import sys
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from fitloom.llm.batches import (
    Words,
    chain_hashes,
    code_points,
    hash_strings,
    lengths_to_offsets,
    run_starts,
)

_SENTENCE_ENDS = code_points(".!?…。")
_SYMBOL, _DIGIT, _LOWER, _UPPER = range(4)


@cache
def _character_kinds() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    kinds = np.full(len(characters), _SYMBOL, dtype=np.uint8)
    kinds[np.strings.isnumeric(characters)] = _DIGIT
    kinds[np.strings.isalpha(characters)] = _LOWER
    kinds[np.strings.isupper(characters)] = _UPPER
    return kinds


class TextSignals:
    """Quality signals for a batch of texts. Each metric is an array with one value per text."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = Words.of(texts)
        self._owners = words.owners
        self._lengths = np.fromiter(
            map(len, words.vocabulary), np.int64, len(words.vocabulary)
        )
        characters = code_points("".join(words.vocabulary) + " ")
        word_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        bin_ids = word_ids * 4 + _character_kinds().take(characters[:-1])
        counts = np.bincount(bin_ids, minlength=4 * len(self._lengths)).reshape(-1, 4)
        self._symbols, self._digits, self._lower, self._upper = counts.T
        self._letters = self._lower + self._upper
        self._last = np.where(
            self._lengths > 0, characters[lengths_to_offsets(self._lengths)[1:] - 1], 0
        )

    def _total(self, word_values: np.ndarray) -> np.ndarray:
        values = word_values.astype(np.int32).take(self._words.codes)
        return np.add.reduceat(values, self._words.offsets[:-1])

    def _share_of_words(self, word_values: np.ndarray) -> np.ndarray:
        return self._total(word_values) / self._words.lengths

    def _tally(self, values: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
        """Return the text index, value and count of each distinct ``bits``-bit value per text."""
        keys = self._owners << bits | values.astype(np.int64)
        keys.sort()
        starts = np.flatnonzero(run_starts(keys))
        unique_keys = keys[starts]
        return (
            unique_keys >> bits,
            unique_keys & (1 << bits) - 1,
            np.diff(starts, append=len(keys)),
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag values by one position within each text, filling the first position with 0."""
        shifted = np.roll(values, 1)
        shifted[self._words.offsets[:-1]] = 0
        return shifted

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return hash_strings(self._words.vocabulary).take(self._words.codes)

    @cached_property
    def _phrase_tally(self) -> tuple[np.ndarray, ...]:
        hashes = self._word_hashes
        for _ in range(2):
            hashes = chain_hashes(self._previous(hashes), self._word_hashes)
        return self._tally(hashes >> np.uint64(24), 40)

    @cached_property
    def n_words(self) -> np.ndarray:
        """The word count of each text."""
        return self._total(self._lengths > 0)

    def mean_word_length(self) -> np.ndarray:
        """Return the mean number of characters per word."""
        return self._share_of_words(self._lengths)

    def symbol_share(self) -> np.ndarray:
        """Return the fraction of non-whitespace characters that are not alphanumeric."""
        return self._total(self._symbols) / np.maximum(self._total(self._lengths), 1)

    def capital_share(self) -> np.ndarray:
        """Return the fraction of letters that are uppercase."""
        return self._total(self._upper) / np.maximum(self._total(self._letters), 1)

    def letterless_share(self) -> np.ndarray:
        """Return the fraction of words that contain no letters."""
        return self._share_of_words(self._letters == 0)

    def plain_share(self) -> np.ndarray:
        """Return the fraction of words with at least one letter and at most one non-letter."""
        return self._share_of_words(
            (self._letters > 0) & (self._lengths - self._letters <= 1)
        )

    def function_word_share(self) -> np.ndarray:
        """Return the fraction of likely function words (up to three letters, all lowercase)."""
        return self._share_of_words(
            (self._lower == self._lengths) & (self._lengths <= 3)
        )

    def sentence_end_share(self) -> np.ndarray:
        """Return the fraction of words that end with terminal punctuation."""
        return self._share_of_words(np.isin(self._last, _SENTENCE_ENDS))

    def stutter_share(self) -> np.ndarray:
        """Return the fraction of words that duplicate the preceding word."""
        is_repeat = self._word_hashes == self._previous(self._word_hashes)
        return (
            np.add.reduceat(is_repeat, self._words.offsets[:-1]) / self._words.lengths
        )

    def repeated_phrase_share(self) -> np.ndarray:
        """Return the fraction of word trigrams that occurred earlier in the same text."""
        return 1 - np.bincount(self._phrase_tally[0]) / self._words.lengths

    @cached_property
    def _word_tally(self) -> tuple[np.ndarray, ...]:
        return self._tally(self._words.codes, 32)

    def top_word_share(self) -> np.ndarray:
        """Return the relative frequency of the most common word."""
        text_ids, _, counts = self._word_tally
        return (
            np.maximum.reduceat(counts, np.flatnonzero(run_starts(text_ids)))
            / self._words.lengths
        )

    def vocabulary_growth(self) -> np.ndarray:
        """Return the log type-token ratio: log(1 + distinct words) / log(1 + total words)."""
        return np.log1p(np.bincount(self._word_tally[0])) / np.log1p(
            self._words.lengths
        )

    def hashed_features(self, bits: int) -> tuple[np.ndarray, ...]:
        """Return sparse (text index, feature index, value) arrays, sorted by text and feature.

        Features are words, word shapes and trigram repetition counts. Each value is the square root
        of the feature's relative frequency, so long and short texts are on the same scale.
        """
        ends_with_symbol = _character_kinds().take(self._last) == _SYMBOL
        shapes = (self._last * ends_with_symbol).astype(np.uint64)
        for count, cap in ((self._upper, 2), (self._lower, 4), (self._digits, 2)):
            shapes = chain_hashes(
                shapes + np.uint64(1), np.minimum(count, cap).astype(np.uint64)
            )
        shapes = chain_hashes(shapes, np.minimum(self._symbols, 3).astype(np.uint64))
        _, _, trigram_counts = self._phrase_tally
        repetition = np.repeat(np.minimum(trigram_counts, 4), trigram_counts).astype(
            np.uint64
        )

        feature_groups = (self._word_hashes, shapes.take(self._words.codes), repetition)
        indices = [
            chain_hashes(group, np.uint64(0)) >> np.uint64(64 - bits)
            for group in feature_groups
        ]
        keys = np.concatenate(
            [self._owners << bits | idx.astype(np.int64) for idx in indices]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_ids = keys >> bits
        return (
            text_ids,
            keys & (1 << bits) - 1,
            np.sqrt(counts / self._words.lengths[text_ids]),
        )
