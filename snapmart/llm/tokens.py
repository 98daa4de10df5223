"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from snapmart.llm import ragged
from snapmart.llm.runtime import ship_package, text_slices

# Larger slices mean fewer scans of the word cache.
TOKENISER_SLICE_BYTES = 3 << 20

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256

# Synthetic text covering every kind of boundary that `_word_starts` detects.
_PROBE_TEXT = "It's  one, two.\nThree!!\n\n  Café: 12.5% (so-so) ;x\t y?\r\n  z \n<|endoftext|>. End "


def _word_starts(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of pre-tokeniser boundaries, which fall before spaces, newlines and trailing punctuation."""
    prev_byte = text_bytes[:-2]
    curr_byte = text_bytes[1:-1]
    next_byte = text_bytes[2:]
    prev_is_visible, next_is_visible = (
        byte - np.uint8(ord("!")) < 94 for byte in (prev_byte, next_byte)
    )
    prev_is_letter = (prev_byte | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[1 : 1 + len(curr_byte)] = (
        ((curr_byte == ord(" ")) & (prev_is_visible | next_is_visible))
        | ((curr_byte == ord("\n")) & prev_is_visible)
        | (
            (
                (curr_byte == ord("."))
                | (curr_byte == ord(","))
                | (curr_byte == ord("!"))
            )
            & prev_is_letter
        )
    )
    return is_word_start


class _WordEncoder:
    """Encoder that tokenises each distinct word once, which is several times faster than tokenising full text.

    This is only valid if tokens never span word boundaries. Vocabularies whose tokens do are
    detected with a probe text and fall back to tokenising whole texts.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._separable = (
            self._by_word(pa.array([_PROBE_TEXT]))[1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._separable:
            return self._by_word(texts)
        return ragged.from_binary(
            self._tokenise(texts.cast(pa.binary()).fill_null(b"")), self._dtype
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_offsets, text_bytes = ragged.from_binary(texts)
        is_word_start = _word_starts(text_bytes)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = ragged.to_binary(word_offsets, text_bytes).dictionary_encode()
        id_offsets, ids = ragged.from_binary(
            self._look_up(words.dictionary).take(words.indices), self._dtype
        )
        return id_offsets[np.searchsorted(word_offsets, text_offsets)], ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words and move those words to the front of the LRU cache."""
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = word_idx >= 0
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[is_hit]] = np.flatnonzero(is_hit)
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._ids) + np.arange(is_miss.sum())
        ids = pa.concat_arrays([self._ids, self._tokenise(words.filter(is_miss))]).take(
            cache_idx
        )
        self._words = pa.concat_arrays([words, self._words.filter(~is_hit)])[
            :_MAX_CACHED_WORDS
        ]
        self._ids = pa.concat_arrays([ids, self._ids.filter(~is_hit)])[
            :_MAX_CACHED_WORDS
        ]
        return ids

    def _tokenise(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encoded = self._tokenizer.encode(
                [word.decode(errors="replace") for word in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            chunks.append(ragged.to_binary(offsets, np.array(encoded.ids, self._dtype)))
        return pa.concat_arrays(chunks)


_get_cached_encoder = lru_cache(maxsize=1)(_WordEncoder)


@dataclass(frozen=True)
class Tokeniser:
    """A vocabulary and its end-of-document id. The file's content is embedded, so executors don't need the file."""

    definition: str = field(repr=False)
    end_id: int
    dtype: np.dtype

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> Tokeniser:
        """Load a `tokenizers` JSON file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            tokenizer.to_str(), end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. A null or empty text produces only `end_id`."""
        offsets, ids = _get_cached_encoder(self.definition, self.dtype).encode(texts)
        return offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], self.end_id
        )

    def count(self, text: Column | str) -> Column:
        """Return the token count of each text, including the end-of-document token."""

        @arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = [
                np.diff(self.encode(texts[row_slice])[0])
                for row_slice in text_slices(texts, TOKENISER_SLICE_BYTES)
            ]
            return pa.array(np.concatenate(counts))

        ship_package(SparkSession.active())
        return count_tokens(text)
