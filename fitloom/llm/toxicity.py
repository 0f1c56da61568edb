"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

A label on a sentence or longer text only indicates whether it contains any toxic words. The SVM
therefore scores individual words, and a text is scored from its highest-scoring ones. Training
alternates between two steps (multiple-instance learning; Andrews et al., 2002): Spark extracts the
top words of every labelled text under the current model, then a new SVM is fitted to separate the
top words of toxic texts from those of clean texts.

The kernel compares words by their subsequences, making it robust to inserted characters. Letters
separated by spaces or punctuation are also joined and scored as one word.
"""

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.functions.arrow import to_lists, to_matrix
from fitloom.functions.columns import named
from fitloom.llm.batches import (
    BATCH_BYTES,
    balanced_batches,
    map_text_batches,
    sigmoid,
    text_or_empty,
)
from fitloom.llm.rows import bounded_sample, with_fields
from fitloom.llm.string_kernel import SLOT_BITS, SubsequenceKernel, fit_kernel_machine
from fitloom.llm.word_judges import (
    FragmentScorer,
    KernelScorer,
    WordRanking,
    WordScorer,
    count_fragments,
)
from fitloom.models.base import FittedModel, Learner
from fitloom.runtime.shipping import ship_package
from fitloom.runtime.workspace import temporary_tables

# A text's score uses its top word plus one more per WORDS_PER_TOP_WORD words, up to MAX_TOP_WORDS.
WORDS_PER_TOP_WORD = 50
MAX_TOP_WORDS = 3

_CANDIDATES_PER_TEXT = 8
_MISSPELLINGS_PER_WORD = 12
# Additive smoothing applied to each fragment's observed count in clean texts.
_CLEAN_PSEUDOCOUNT = 5


@dataclass(eq=False)
class ToxicityModel(FittedModel):
    """Adds a ``toxicity`` score from 0 to 1 and the highest-scoring word as ``worst_word``.

    A text that is null or has no alphanumeric characters scores 0 and has a null ``worst_word``.
    Ties between words are broken by first occurrence. Rows are scored independently without
    truncation, so duplicates are preserved and empty input produces empty output.
    """

    judge: WordScorer
    calibration: np.ndarray
    text: str = "text"

    def _transform(self, df: DataFrame) -> DataFrame:
        score_fn = partial(_score_batch, self.judge, self.calibration)
        return_type = "struct<toxicity:double,worst_word:string>"
        return with_fields(df, map_text_batches(df, self.text, score_fn, return_type))


@dataclass(eq=False)
class ToxicityLearner(Learner):
    """Fits a ``ToxicityModel`` on sentences or longer texts whose ``label`` is 1 (toxic) or 0.

    Training uses a seeded sample of at most ``max_rows`` distinct texts. Texts with conflicting
    labels are treated as toxic, and rows with a null or any other label are ignored. Unless both
    classes have a text with words, the model predicts the smoothed toxic class prior for every
    text with words.

    Each of the ``rounds`` fits an SVM with up to ``n_landmarks`` landmarks on about ``max_words``
    of the most informative words per class. ``cost`` is the penalty for margin violations.
    """

    text: str = "text"
    label: str = "toxic"
    max_rows: int = 20_000
    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 512
    max_words: int = 6_000
    cost: float = 10.0
    rounds: int = 3
    seed: int = 42

    def _fit(self, df: DataFrame) -> ToxicityModel:
        label = named(self.label).try_cast("double")
        labelled_df = df.where(label.isin(0, 1)).select(
            text_or_empty(self.text).alias("text"), (label == 1).alias("is_toxic")
        )
        with temporary_tables(df.sparkSession, "toxicity") as materialize:
            sample_df = materialize(
                bounded_sample(labelled_df, "text", self.max_rows, self.seed)
            )
            scorer = _fit_initial_scorer(sample_df)
            candidates = _Suspects.of(sample_df, scorer)
            clean_counts: Counter[str] = Counter()
            for _ in range(self.rounds if candidates.has_both_classes else 0):
                clean_counts |= candidates.harmless_words()
                scorer = self._machine(candidates.toxic_words(), clean_counts, scorer)
                candidates = _Suspects.of(sample_df, scorer)
        return ToxicityModel(scorer, candidates.calibration(), self.text)

    def _machine(
        self,
        toxic_counts: Counter[str],
        clean_counts: Counter[str],
        prev_scorer: WordScorer,
    ) -> WordScorer:
        """Fit an SVM that separates toxic words and their misspellings from clean words."""
        positives = sorted(toxic_counts, key=lambda word: (-toxic_counts[word], word))
        positives = positives[: max(self.max_words // _MISSPELLINGS_PER_WORD, 1)]
        landmarks = positives[: max(self.n_landmarks // 2, 1)]
        # Mine hard negatives: clean words that look toxic to the kernel or the previous scorer.
        negatives = sorted(clean_counts)
        margin_order = np.argsort(-prev_scorer.margins(negatives), kind="stable")[
            : 4 * self.max_words
        ]
        negatives = [negatives[idx] for idx in margin_order]
        similarity = self.kernel.similarities(negatives, landmarks).max(axis=1)
        rank = np.minimum(
            np.argsort(np.argsort(-similarity)), np.arange(len(negatives))
        )
        hard_negative_indices = np.argsort(rank, kind="stable")[: self.max_words]
        negatives = [negatives[idx] for idx in hard_negative_indices]
        landmarks += negatives[: self.n_landmarks - len(landmarks)]

        examples = [(word, 1, toxic_counts[word]) for word in positives]
        examples += [
            (
                misspelling,
                1,
                max(toxic_counts[word] - clean_counts[word] - 1, 0)
                / _MISSPELLINGS_PER_WORD,
            )
            for word in positives
            for misspelling in _generate_misspellings(word, self.seed)
        ]
        examples += [(word, -1, clean_counts[word]) for word in negatives]
        strings, labels, weights = zip(*examples)
        coefficients, bias = fit_kernel_machine(
            self.kernel,
            landmarks,
            strings,
            np.array(labels),
            self.cost * np.array(weights),
        )
        slot_weights = self.kernel.combine(landmarks, coefficients)
        return KernelScorer(
            np.flatnonzero(slot_weights),
            slot_weights[slot_weights != 0],
            bias,
            self.kernel,
        )


def _fit_initial_scorer(sample_df: DataFrame) -> WordScorer:
    """Fit a scorer that flags words containing a fragment found mostly in toxic texts."""
    ship_package(sample_df.sparkSession)
    counts_df = sample_df.mapInArrow(
        _count_fragments_by_label, "slot long, clean long, toxic long"
    )
    toxic_rate = F.sum("toxic") / (F.sum("toxic") + F.sum("clean") + _CLEAN_PSEUDOCOUNT)
    rates = (
        counts_df.groupBy("slot")
        .agg(toxic_rate.alias("share"))
        .where(col("share") > 0)
        .toArrow()
    )
    return FragmentScorer(rates["slot"].to_numpy(), rates["share"].to_numpy(), -0.5)


def _count_fragments_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["text"].filter(pc.equal(batch["is_toxic"], is_toxic))
            for chunk in balanced_batches(texts, BATCH_BYTES):
                count_fragments(chunk, counts[int(is_toxic)])
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [slots, *counts[:, slots].astype(np.int64)], ["slot", "clean", "toxic"]
    )


def _generate_misspellings(word: str, seed: int) -> Iterator[str]:
    """Yield misspellings of a word, each with one character doubled or a random letter inserted."""
    rng = random.Random(f"{seed}:{word}")
    for i in range(_MISSPELLINGS_PER_WORD):
        position = 1 + i % len(word)
        char = word[position - 1] if rng.random() < 0.3 else rng.choice(ascii_lowercase)
        yield word[:position] + char + word[position:]


def _calibration_features(ranking: WordRanking) -> np.ndarray:
    """Return each text's maximum margin, the mean margin of its top words, and an intercept term.

    A long text is likely to contain one word that looks toxic by chance, but not several.
    """
    is_word = np.isfinite(ranking.margins)
    margins = np.where(is_word, ranking.margins, 0)
    n_top_words = np.minimum(1 + ranking.n_words // WORDS_PER_TOP_WORD, MAX_TOP_WORDS)
    cum_counts = np.minimum(
        np.cumsum(ranking.uses * is_word, axis=1), n_top_words[:, None]
    )
    mean = (margins * np.diff(cum_counts, prepend=0)).sum(axis=1) / np.maximum(
        cum_counts[:, -1], 1
    )
    return np.column_stack([margins[:, 0], mean, np.ones(len(margins))])


def _score_batch(
    scorer: WordScorer, calibration: np.ndarray, texts: pa.Array
) -> pa.Array:
    ranking = scorer.worst_words(texts, MAX_TOP_WORDS)
    is_blank = np.isinf(ranking.margins[:, 0])
    scores = sigmoid(_calibration_features(ranking) @ calibration) * ~is_blank
    top_words = pa.array(
        scorer.worst_readings(ranking.words[:, 0]), pa.string(), mask=is_blank
    )
    return pa.StructArray.from_arrays([scores, top_words], ["toxicity", "worst_word"])


def _extract_candidates_batch(scorer: WordScorer, texts: pa.Array) -> pa.Array:
    ranking = scorer.worst_words(texts, _CANDIDATES_PER_TEXT)
    fields = (
        scorer.worst_readings(ranking.words),
        ranking.margins,
        _calibration_features(ranking),
    )
    list_arrays = list(map(to_lists, fields))
    return pa.StructArray.from_arrays(list_arrays, ["strings", "margins", "evidence"])


@dataclass(frozen=True)
class _Suspects:
    """Top word variants, their margins (descending) and calibration features per labelled text."""

    is_toxic: np.ndarray
    strings: np.ndarray
    margins: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(cls, sample_df: DataFrame, scorer: WordScorer) -> "_Suspects":
        return_type = (
            "struct<strings:array<string>,margins:array<double>,evidence:array<double>>"
        )
        candidates = map_text_batches(
            sample_df, "text", partial(_extract_candidates_batch, scorer), return_type
        )
        table = with_fields(sample_df, candidates).drop("text").toArrow()
        matrices = (
            to_matrix(table[name], _CANDIDATES_PER_TEXT)
            for name in ("strings", "margins")
        )
        return cls(
            table["is_toxic"].to_numpy(), *matrices, to_matrix(table["evidence"], 3)
        )

    @property
    def _has_words(self) -> np.ndarray:
        return np.isfinite(self.margins[:, 0])

    @property
    def has_both_classes(self) -> bool:
        return len(np.unique(self.is_toxic[self._has_words])) == 2

    def harmless_words(self) -> Counter[str]:
        return Counter(
            self.strings[~self.is_toxic[:, None] & np.isfinite(self.margins)]
        )

    def toxic_words(self) -> Counter[str]:
        """Count each toxic text's top word and its other candidates with a positive margin."""
        is_selected = self.margins > 0
        is_selected[:, 0] = self._has_words
        return Counter(self.strings[self.is_toxic[:, None] & is_selected])

    def calibration(self) -> np.ndarray:
        """Fit Platt scaling weights that map calibration features to probabilities (Platt, 1999)."""
        n_toxic = self.is_toxic.sum()
        n_clean = (~self.is_toxic).sum()
        weights = np.array([0, 0, np.log((n_toxic + 1) / (n_clean + 1))])
        targets = np.where(
            self.is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
        )
        features = self.evidence * self._has_words[:, None]
        # A small L2 penalty spreads the weight across the two margin features when collinear.
        penalty = np.diag([0.1, 0.1, 1e-6])
        for _ in range(60 if self.has_both_classes else 0):
            scores = sigmoid(features @ weights)
            hessian = (features.T * scores * (1 - scores)) @ features + penalty
            step = np.linalg.solve(
                hessian, features.T @ (targets - scores) - penalty @ weights
            )
            weights += step / max(np.abs(step).max(), 1)
        return weights
