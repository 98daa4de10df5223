"""Split a batch of texts into words and compute 64-bit hashes of words and word spans."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from snapmart.llm import ragged

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The flattened words of a batch of texts, split on ASCII whitespace. A null text has no words.

    `bounds[i]` is the position of the first word of text `i`, and `counts[i]` is its word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        offsets, text_bytes = ragged.from_binary(texts)
        # Add a space after each text, plus eight as padding so 64-bit reads of the last word stay in bounds.
        self._bytes = np.insert(
            text_bytes, np.append(offsets[1:], [offsets[-1]] * 8), _SPACE
        )
        is_whitespace = (self._bytes == _SPACE) | (
            self._bytes - np.uint8(ord("\t")) < 5
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def names(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across batches."""
        chunk_counts = (self._lengths + 7) >> 3
        word_idx = ragged.element_row_indices(chunk_counts)
        byte_offsets = ragged.concat_ranges(0, chunk_counts) << 3
        remaining_bytes = (self._lengths[word_idx] - byte_offsets).view(np.uint64)
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        chunks = uint64_view[self._starts[word_idx] + byte_offsets] << (
            (8 - np.minimum(remaining_bytes, 8)) << 3
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining_bytes),
            ragged.lengths_to_offsets(chunk_counts)[:-1],
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.names * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:])
        return prefix_sums, _powers(pow(_HASH_BASE, -1, 1 << 64), len(self) + 1)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the words in each `[start, end)` span, independently of position and whitespace."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def join(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, joined by single spaces."""
        starts = self._starts[keep_mask]
        lengths = self._lengths[keep_mask] + 1
        bounds = ragged.lengths_to_offsets(keep_mask)[self.bounds]
        buffer = self._bytes.copy()
        buffer[starts + lengths - 1] = _SPACE
        lengths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        joined = ragged.to_binary(
            ragged.lengths_to_offsets(lengths)[bounds],
            buffer[ragged.concat_ranges(starts, lengths)],
        )
        return joined.view(pa.string())
