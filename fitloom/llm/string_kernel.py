"""Support vector machine with a gap-weighted subsequence kernel and Nyström approximation.

The kernel (Lodhi et al., 2002) compares two strings by their common subsequences, each
down-weighted by the number of characters it skips. Strings are mapped to their similarities with a
small set of landmarks (Williams and Seeger, 2001), and a linear SVM is fitted in that space. The
decision function is a weighted sum of kernels, which reduces to one weight per subsequence, so
scoring cost is independent of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from fitloom.llm.batches import code_points, concat_ranges, run_starts

# The high bits of a key hold the subsequence's hash slot; the low bits hold its gap length.
SLOT_BITS = 22
_GAP_BITS = 32 - SLOT_BITS
_GAP_MASK = np.uint32((1 << _GAP_BITS) - 1)
_SUBSEQUENCES_PER_BATCH = 1 << 16
_PRODUCTS_PER_BATCH = 1 << 21


@cache
def _enumerate_subsequences(
    n_characters: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character indices and total gap length of every subsequence of a string."""
    indices = np.array(
        list(combinations(range(n_characters), min(length, n_characters)))
    )
    return indices.T, (indices[:, -1] - indices[:, 0] + 1 - indices.shape[1]).astype(
        np.uint32
    )


def _hash_codes(codes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (codes + np.uint32((salt + 1) << 21)) * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    return mixed * np.uint32(0x85EBCA6B) & ~_GAP_MASK


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity on subsequences of ``length``, scaled by ``decay`` per skipped character.

    Start and end markers count as characters. Intended for strings about one word long.
    """

    length: int = 3
    decay: float = 0.8

    def features(
        self, strings: Sequence[str], entries_per_batch: int = _SUBSEQUENCES_PER_BATCH
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield L2-normalised sparse vectors in batches of about ``entries_per_batch`` entries.

        Each batch contains the indices of its strings, the start offset of each string's entries,
        and the hash slots and values of all entries.
        """
        lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        codes = code_points("".join(f"\x02{string}\x03" for string in strings))
        starts = np.cumsum(lengths) - lengths
        for n_characters in np.unique(lengths).tolist():
            same_length_ids = np.flatnonzero(lengths == n_characters)
            batch_size = max(
                entries_per_batch
                // len(_enumerate_subsequences(n_characters, self.length)[1]),
                1,
            )
            for batch_start in range(0, len(same_length_ids), batch_size):
                string_ids = same_length_ids[batch_start : batch_start + batch_size]
                yield string_ids, *self._vectors(
                    codes[starts[string_ids, None] + np.arange(n_characters)]
                )

    def _vectors(self, characters: np.ndarray) -> tuple[np.ndarray, ...]:
        indices, gaps = _enumerate_subsequences(characters.shape[1], self.length)
        keys = np.tile(gaps, (len(characters), 1))
        for position, char_indices in enumerate(indices):
            keys += _hash_codes(characters, position).take(char_indices, axis=1)
        keys.sort(axis=1)
        slots = keys.ravel() >> np.uint32(_GAP_BITS)
        is_first = run_starts(slots)
        is_first[:: len(gaps)] = True
        first_indices = np.flatnonzero(is_first)
        weights = (self.decay ** np.arange(characters.shape[1])).take(
            keys.ravel() & _GAP_MASK
        )
        values = np.bincount(np.cumsum(is_first) - 1, weights)
        offsets = np.searchsorted(first_indices, np.arange(len(characters)) * len(gaps))
        norms = np.sqrt(np.add.reduceat(values * values, offsets))
        return (
            offsets,
            slots[first_indices],
            values / np.repeat(norms, np.diff(offsets, append=len(values))),
        )

    def entries(self, strings: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the features of a small set of strings as COO (string index, slot, value) arrays."""
        batches = [
            (np.repeat(string_ids, np.diff(offsets, append=len(slots))), slots, values)
            for string_ids, offsets, slots, values in self.features(strings)
        ]
        return tuple(map(np.concatenate, zip(*batches)))

    def combine(self, strings: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the strings' feature vectors, with one value per slot."""
        total = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        for string_ids, offsets, slots, values in self.features(strings):
            factors = np.repeat(
                coefficients[string_ids], np.diff(offsets, append=len(slots))
            )
            np.add.at(total, slots, (values * factors).astype(np.float32))
        return total

    def project(self, strings: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each string's feature vector with the per-slot ``weights``."""
        products = np.zeros(len(strings))
        for string_ids, offsets, slots, values in self.features(strings):
            products[string_ids] = np.add.reduceat(
                weights.take(slots) * values, offsets
            )
        return products

    def similarities(
        self, strings: Sequence[str], landmarks: Sequence[str]
    ) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and ``landmarks``."""
        landmark_ids, landmark_slots, landmark_values = self.entries(landmarks)
        order = np.argsort(landmark_slots)
        landmark_ids = landmark_ids[order]
        landmark_slots = landmark_slots[order]
        landmark_values = landmark_values[order]
        matrix = np.zeros((len(strings), len(landmarks)), dtype=np.float32)
        entries_per_batch = _PRODUCTS_PER_BATCH // len(landmarks)
        for string_ids, offsets, slots, values in self.features(
            strings, entries_per_batch
        ):
            rows = np.repeat(
                np.arange(len(string_ids)), np.diff(offsets, append=len(slots))
            )
            match_starts = np.searchsorted(landmark_slots, slots)
            counts = np.searchsorted(landmark_slots, slots, side="right") - match_starts
            match_indices = concat_ranges(match_starts, counts)
            flat_indices = (
                np.repeat(rows, counts) * len(landmarks) + landmark_ids[match_indices]
            )
            products = np.repeat(values, counts) * landmark_values[match_indices]
            sums = np.bincount(flat_indices, products, len(string_ids) * len(landmarks))
            matrix[string_ids] = sums.reshape(len(string_ids), -1)
        return matrix


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    strings: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit an SVM on strings labelled 1 or -1, returning a coefficient per landmark and a bias.

    ``sample_weights`` scales each string's squared hinge loss relative to the L2 penalty.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.similarities(landmarks, landmarks).astype(float)
    )
    above_tolerance = eigenvalues > 1e-4
    whitening = (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)
    features = np.ones((len(strings), whitening.shape[1] + 1), dtype=np.float32)
    np.matmul(kernel.similarities(strings, landmarks), whitening, out=features[:, :-1])
    solution = _minimize_squared_hinge(features, labels, sample_weights)
    return whitening @ solution[:-1], float(solution[-1])


def _minimize_squared_hinge(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    max_iterations: int = 40,
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Keerthi and DeCoste, 2005)."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32)), 0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + sample_weights @ slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(max_iterations):
        is_support = slack(weights) > 0
        sqrt_sample_weights = np.sqrt(sample_weights[is_support]).astype(np.float32)
        scaled = features[is_support]
        scaled *= sqrt_sample_weights[:, None]
        hessian = scaled.T @ scaled + np.eye(len(weights))
        rhs = scaled.T @ (sqrt_sample_weights * labels[is_support]).astype(np.float32)
        step = np.linalg.solve(hessian, rhs) - weights
        prev_objective = objective(weights)
        while objective(weights + step) > prev_objective and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
        if objective(weights) > prev_objective * (1 - 1e-5):
            break
    return weights
