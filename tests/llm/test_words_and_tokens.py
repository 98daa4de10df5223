import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from snapmart.llm.runtime import text_slices
from snapmart.llm.tokens import Tokeniser
from snapmart.llm.words import Words
from tests.llm.corpus import split_words

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00  .,!'sA1éΣİ中😀́",
    "  ",
    "word",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_on_ascii_whitespace_and_identified_by_bytes(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.names, strict=True)))
        == len(set(expected))
        == len(set(words.names))
    )
    assert words.join(np.ones(len(words), bool)).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]


def test_fingerprint_depends_only_on_words_and_their_order():
    words = Words(pa.array(["a b c", "x a \n b  c", "b a c"]))
    starts = np.array([0, 4, 7])
    original, respaced, reordered = words.fingerprints(starts, starts + 3)
    assert original == respaced != reordered


@cache
def both_tokenisers(name):
    return Tokeniser.from_file(name, end_id=7), Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_tokenisation_matches_full_text_tokenisation(name, texts):
    tokeniser, reference = both_tokenisers(name)
    offsets, ids = tokeniser.encode(pa.array(texts, pa.string()))
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_large_vocabulary_with_cross_word_tokens_uses_full_text_tokenisation(tmp_path):
    vocabulary = {"e": 0, ",": 1, "e,": 70_000}
    Tokenizer(models.BPE(vocabulary, [("e", ",")])).save(
        str(tmp_path / "spanning.json")
    )
    tokeniser = Tokeniser.from_file("spanning.json", end_id=2, folder=str(tmp_path))
    assert tokeniser.encode(pa.array(["ee,e", None]))[1].tolist() == [
        0,
        70_000,
        0,
        2,
        2,
    ]


def test_slices_approximate_target_bytes_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "d", ""])
    assert list(text_slices(texts, 8)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
