from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.queries import repeated_passages
from snapmart.llm.recompression import select_anchors
from snapmart.llm.substring_dedup import remove_repeated_passages
from snapmart.llm.words import Words
from tests.llm.corpus import (
    assert_query_matches_sql,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.frames import assert_same_rows, rows


def compute_anchors(words, width):
    return select_anchors(
        Words(pa.array([" ".join(words)])),
        np.arange(max(len(words) - width + 1, 0)),
        width,
    )


def deduplicate_by_brute_force(docs, width):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in docs
    ]
    min_rank = defaultdict(lambda: float("inf"))
    for rank, words in ranked_docs:
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            min_rank[window] = min(min_rank[window], rank)
    for (doc_id, _), (rank, words) in zip(docs, ranked_docs, strict=True):
        starts = (
            start
            for start in range(len(words))
            if min_rank[tuple(words[start : start + width])] < rank
        )
        removed = {
            position for start in starts for position in range(start, start + width)
        }
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, deduplicated_text, len(words), len(removed), tuple(
            sorted(removed)
        )


@given(*[st.text("abc", max_size=12)] * 4, st.text("abc", min_size=1, max_size=60))
@settings(deadline=None, database=None, max_examples=500)
def test_window_anchor_is_independent_of_context(
    prefix, suffix, other_prefix, other_suffix, window
):
    anchor = compute_anchors(prefix + window + suffix, len(window))[len(prefix)]
    assert (
        anchor
        == compute_anchors(other_prefix + window + other_suffix, len(window))[
            len(other_prefix)
        ]
    )


@pytest.mark.parametrize(("width", "share"), [(13, 0.4), (50, 0.15)])
def test_adjacent_windows_share_anchors(width, share):
    anchors = compute_anchors(generate_text(1, 20_000).split(), width)
    assert len(set(anchors)) < share * len(anchors)


@pytest.mark.parametrize(
    ("width", "fan_in"), [(1, 100), (4, 100), (4, 6), (13, 100), (13, 4), (50, 100)]
)
def test_deduplication_matches_brute_force_across_blocks_and_salts(
    spark, width, fan_in
):
    rng = Random(width)
    passage = generate_text(0, 3 * width).split()
    docs = [
        (doc_id, generate_text(doc_id, 60, vocabulary=rng.choice([2, 3, 50])))
        for doc_id in range(40)
    ]
    for doc_id in range(40, 90):
        start = rng.randrange(width)
        length = rng.choice([width - 1, width, width + 1, 2 * width])
        docs.append(
            (
                doc_id,
                "\t\n".join(
                    [
                        generate_text(doc_id, 9),
                        *passage[start : start + length],
                        generate_text(-doc_id, 3),
                    ]
                ),
            )
        )
    docs += [
        (-5, "x " * 70),
        (91, "x " * width),
        (92, "x y " * 40),
        (93, "y x " * 40),
        (94, f"{generate_text(94, 60)} " * 2),
    ]
    docs += [
        (95, None),
        (96, " \n"),
        (None, generate_text(94, 70)),
        *[(97, generate_text(97, 70))] * 2,
        (98, "x x " * 60),
    ]
    docs += [(99, f"{generate_text(99, 30_000)} {generate_text(97, 70)}")]

    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, docs), width, block_bytes=8_000, fan_in=fan_in
    )
    actual = [
        (
            *row,
            tuple(
                position
                for span in spans
                for position in range(span["start"], span["end"])
            ),
        )
        for *row, spans in rows(deduplicated_df)
    ]
    assert_same_rows(actual, list(deduplicate_by_brute_force(docs, width)))


@pytest.mark.parametrize(
    "pairs", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_when_input_has_no_full_window(spark, pairs):
    deduplicated_df = remove_repeated_passages(create_documents_df(spark, pairs), 13)
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text", "n_removed"),
        [(doc_id, text or "", 0) for doc_id, text in pairs],
    )


def test_repeated_passages_matches_sql_on_sample_documents(spark, sample_folder):
    assert_query_matches_sql(repeated_passages, spark, sample_folder)
