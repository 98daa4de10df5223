"""A keyed permutation of `range(size)` that can be evaluated independently per element, without a lookup table."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from snapmart.llm.words import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over integers of an even bit width, with a domain smaller than four times `size`.

    Cycle-walking (Black and Rogaway, 2002) restricts it to `range(size)`: the network is reapplied
    to any out-of-range value until the result is in range.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def inverse(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.key).encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, inputs: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            left = values[pending_indices] >> half_bits
            right = values[pending_indices] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            # Undo the final swap so that the same network with reversed keys computes the inverse.
            values[pending_indices] = (right << half_bits) | left
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)
