"""Token counting for full texts in Arrow batches, returning only the counts.

Texts are split into segments at guaranteed token boundaries: before a space (and, for most
tokenizers, a tab or line break) that follows a non-whitespace character. Segments are deduplicated
and encoded in batches of equal byte size, so neither runtime nor memory usage depends on the
length of any single text.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.batches import (
    BATCH_BYTES,
    BoundedCache,
    balanced_batches,
    lengths_to_offsets,
    map_text_batches,
    to_strings,
)
from fitloom.runtime import filesystem

MAX_TOKENIZER_BYTES = 64 << 20

# An encoding uses about 100x the memory of its input text.
_ENCODE_BYTES = 64 << 10

_SEPARATORS = " \t\n\r"
# The same four separators as represented in byte-level vocabularies.
_BYTE_LEVEL_SEPARATOR = re.compile("[ĠĉĊč]")

# UTF-8 encodings of all whitespace and SentencePiece's space marker, plus a last-byte lookup table.
_WHITE_SPACE = [
    char.encode() for char in map(chr, range(0x3001)) if char.isspace() or char == "▁"
]
_MAY_END_SPACE = np.isin(np.arange(256), [encoded[-1] for encoded in _WHITE_SPACE])

# Inputs that detect whether a tokenizer merges across whitespace or marks the start of its input.
_PROBE_TEXTS = [
    "one of the two, in the  end .  It 's 1 2 34 ... (a) - b ",
    " leading\tand \n trailing \u00a0 space  é \u0301 中 文 🙂 !",
    "a\nline.\n\nthe\tnext,\r\n12\n34\t\tend\n",
]


class TokenCounter:
    """Counts tokens using a ``tokenizers`` JSON file or a SentencePiece model.

    Special tokens, truncation and padding are disabled. Texts are encoded in full if splitting
    is unsafe for the tokenizer.
    """

    def __init__(self, definition: bytes, is_sentencepiece: bool) -> None:
        self._definition = definition
        self._is_sentencepiece = is_sentencepiece
        self._memo = BoundedCache()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenCounter":
        """Load a ``.json`` or ``.model`` file from a local path or any URL that Spark can read."""
        if not path.endswith((".json", ".model")):
            raise ValueError(f"A tokenizer must be a .json or .model file: {path}")
        content = (
            filesystem.read_bytes(spark, path)
            if ":/" in path
            else Path(path).read_bytes()
        )
        if len(content) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        return cls(content, path.endswith(".model"))

    def __reduce__(self) -> tuple:
        return TokenCounter, (self._definition, self._is_sentencepiece)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.may_cut:
            return pa.array(self._count_by_pieces(texts, self.separators), pa.int64())
        return pa.array(self._count(to_strings(texts)), pa.int64())

    @property
    def may_cut(self) -> bool:
        """Whether texts can be split into segments without changing their tokenization."""
        return bool(self.separators)

    @cached_property
    def separators(self) -> str:
        """The whitespace characters that always start a new token for this tokenizer."""
        if self._is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self._definition)
            tokens = model.id_to_piece(list(range(len(model))))
        else:
            config = json.loads(self._definition)
            added_tokens = config.get("added_tokens") or []
            if any(
                token["rstrip"] or set(token["content"]) & set(_SEPARATORS)
                for token in added_tokens
            ):
                return ""
            vocabulary = config["model"]["vocab"]
            tokens = [
                entry if isinstance(entry, str) else entry[0] for entry in vocabulary
            ]
        token_chars = set("".join(map(_strip_leading_space, tokens)))
        # SentencePiece prepends a space to every segment, so a space is the only valid separator.
        for separators in (" ",) if self._is_sentencepiece else (_SEPARATORS, " "):
            counts = self._count_by_pieces(pa.array(_PROBE_TEXTS), separators)
            if token_chars.isdisjoint(separators) and all(
                counts == self._count(_PROBE_TEXTS)
            ):
                return separators
        return ""

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        if self._is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self._definition)
            return lambda texts: model.encode(texts, num_threads=1)
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    def _count(self, texts: list[str]) -> np.ndarray:
        batches = balanced_batches(pa.array(texts, pa.large_string()), _ENCODE_BYTES)
        lengths = (
            len(tokens)
            for batch in batches
            for tokens in self._encode(to_strings(batch))
        )
        return np.fromiter(lengths, np.int64, len(texts))

    def _count_pieces(self, segments: list[str]) -> np.ndarray:
        return self._count(
            [segment[1:] for segment in segments]
            if self._is_sentencepiece
            else segments
        )

    def _count_by_pieces(self, texts: pa.Array, separators: str) -> np.ndarray:
        if self._is_sentencepiece:
            # SentencePiece prepends a space to its input. Add it here so every segment has one.
            texts = pc.utf8_replace_slice(texts, 0, 0, " ")
        segments, segment_offsets = split_before(texts, separators)
        counts = [np.zeros(0)]
        for batch in balanced_batches(segments, 2 * BATCH_BYTES):
            dict_array = pc.dictionary_encode(batch)
            lengths = self._memo.apply(
                self._count_pieces, to_strings(dict_array.dictionary)
            )
            counts.append(lengths[dict_array.indices.to_numpy()])
        return np.diff(lengths_to_offsets(np.concatenate(counts))[segment_offsets])


def _strip_leading_space(token: str) -> str:
    """Decode space markers and strip leading whitespace from a vocabulary token.

    Byte-level vocabularies represent a space as U+0120, and SentencePiece as U+2581. A byte-level
    token is decoded only if it has a separator after its first character.
    """
    if _BYTE_LEVEL_SEPARATOR.search(token, 1):
        token = tokenizers.decoders.ByteLevel().decode([token])
    return token.replace("▁", " ").lstrip()


def _ends_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds the last byte of a whitespace character."""
    mask = _MAY_END_SPACE[data[positions]]
    candidates = positions[mask]
    last_bytes = [
        data[candidates - offset].astype(np.int64) << 8 * offset for offset in range(3)
    ]
    space_codes = list(map(int.from_bytes, _WHITE_SPACE))
    mask[np.flatnonzero(mask)] = np.isin(
        np.cumsum(last_bytes, axis=0), space_codes
    ).any(axis=0)
    return mask


def split_before(texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy segments and return them with each text's segment offsets.

    A text is split before every separator that neither follows whitespace nor ends the text.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_split = np.zeros(len(data) + 1, dtype=bool)
    positions = np.flatnonzero(data[1:] <= ord(" "))
    positions = positions[np.isin(data[positions + 1], list(separators.encode()))]
    is_split[positions + 1] = ~_ends_white_space(data, positions)
    is_split[offsets - offsets[0] - 1] = False
    is_split[offsets - offsets[0]] = True
    splits = np.flatnonzero(is_split) + offsets[0]
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    )
    return segments, np.searchsorted(splits, offsets)


def with_token_counts(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each full text, or 0 if it is null or empty.

    The tokenizer file does not need to exist on the executors. Rows are processed independently
    with no shuffle, so duplicates are preserved and empty input produces empty output.
    """
    counter = TokenCounter.load(df.sparkSession, tokenizer_path)
    return df.withColumn(output_col, map_text_batches(df, text_col, counter, "long"))
