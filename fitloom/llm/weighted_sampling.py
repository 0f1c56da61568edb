"""Improved consistent weighted sampling (Ioffe, 2010) with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity. Random values are derived from element hashes, so they are deterministic across tasks.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fitloom.llm.batches import chain_hashes

_ELEMENTS_PER_BATCH = 256
_UNIFORMS_PER_DRAW = 5
_UNIT_SCALE = np.float32(0.9999999 / 2**31)


@dataclass(frozen=True)
class WeightedMinHash:
    """Computes weighted MinHash signatures with ``n_bands`` bands of ``band_size`` samples each.

    Sets with similarity s share a band with probability ``1 - (1 - s ** band_size) ** n_bands``.
    With the defaults, this is 0.9993 at s = 0.8 and 0.02 at s = 0.3.
    """

    n_bands: int = 24
    band_size: int = 6
    seed: int = 42

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = (_UNIFORMS_PER_DRAW, self.n_bands * self.band_size, 1)
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=shape, dtype=np.uint32
            )
            | 1
        )

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sampled (element, level) pair. Weights must be positive."""
        sample_idx = np.arange(self.n_bands * self.band_size)
        min_ranks = np.full(len(sample_idx), np.inf, dtype=np.float32)
        element_idx = np.zeros(len(sample_idx), dtype=np.int64)
        levels = np.zeros(len(sample_idx), dtype=np.int64)
        seeds = self._seeds(elements)
        log_weights = np.log(weights, dtype=np.float32)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            ranks, batch_levels = self._ranks(seeds[..., batch], log_weights[batch])
            min_idx = ranks.argmin(axis=1)
            is_new_min = ranks[sample_idx, min_idx] < min_ranks
            min_ranks[is_new_min] = ranks[sample_idx, min_idx][is_new_min]
            element_idx[is_new_min] = start + min_idx[is_new_min]
            levels[is_new_min] = batch_levels[sample_idx, min_idx][is_new_min]
        return chain_hashes(elements[element_idx], levels.view(np.uint64))

    def bands(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per LSH band."""
        keys = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for samples in self.samples(elements, weights).reshape(
            self.band_size, self.n_bands
        ):
            keys = chain_hashes(keys, samples)
        return keys.view(np.int64)

    @staticmethod
    def _seeds(elements: np.ndarray) -> np.ndarray:
        """Derive independent odd 32-bit seeds per element, one per uniform variate in a draw."""
        salts = np.arange(1, _UNIFORMS_PER_DRAW + 1, dtype=np.uint64)[:, None, None]
        hashes = chain_hashes(chain_hashes(elements + salts, salts), salts)
        return (hashes >> np.uint64(32)).astype(np.uint32) | 1

    def _ranks(
        self, seeds: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``ln(a)`` and ``t`` from Ioffe (2010) for every sample and element."""

        def draw_uniform(idx: int) -> np.ndarray:
            # The product of two odd numbers is never 0, and the scale keeps the maximum below 1.
            values = (
                (seeds[idx] * self._multipliers[idx]).view(np.int32).astype(np.float32)
            )
            return np.multiply(np.abs(values, out=values), _UNIT_SCALE, out=values)

        step = -np.log(draw_uniform(0) * draw_uniform(1))
        log_scale = np.log(-np.log(draw_uniform(2) * draw_uniform(3)))
        offset = draw_uniform(4)
        levels = np.floor(log_weights / step + offset)
        return log_scale - step * (levels - offset + 1), levels
