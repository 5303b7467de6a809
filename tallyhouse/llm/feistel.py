"""Keyed pseudorandom permutation of an index range of any size, without a lookup table or a sort."""

import hashlib
from collections.abc import Callable

import numpy as np

from tallyhouse.llm.text_arrays import splitmix64_mix

_ROUNDS = 6


class FeistelPermutation:
    """A permutation of ``range(size)`` determined by ``key``. Not cryptographically secure.

    A balanced Feistel network permutes all integers of an even bit width. Cycle-walking reapplies it to out-of-range
    results. This terminates because every cycle returns to its start, and takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._step_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Map ``indices`` to their permuted positions."""
        return self._walk(
            indices, lambda values: self._network(values, self._step_keys)
        )

    def invert(self, indices: np.ndarray) -> np.ndarray:
        """Map permuted ``indices`` back to their original positions."""
        return self._walk(
            indices, lambda values: self._network(values, self._step_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right ^ key) & self._half_mask)
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
