"""Heavily duplicated rows must be spread across tasks to avoid skew. All texts are synthetic."""

from collections import Counter

from snapmart.llm.packing import pack_documents
from snapmart.llm.runtime import select_ids_and_texts, plan_blocks
from snapmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.frames import assert_same_rows, rows

BLOCK_BYTES = 2_000
HOT_KEY_TEXT = generate_text(0, 20)
DOCS = (
    [(1, HOT_KEY_TEXT)] * 203
    + [(None, HOT_KEY_TEXT)] * 50
    + [(2, "")] * 70
    + [(3, "twice")] * 2
)
DOCS += [(doc_id, generate_text(doc_id, 20)) for doc_id in range(4, 40)]


def test_duplicates_are_salted_into_block_sized_groups_without_row_loss(
    spark, nothing_fits_a_broadcast
):
    planned_df, _ = plan_blocks(
        select_ids_and_texts(create_documents_df(spark, DOCS)), BLOCK_BYTES
    )
    salted_rows = rows(planned_df)
    assert_same_rows([row[:2] for row in salted_rows], DOCS)
    assert all(
        (copies - 1) * (len(text) + 64) < BLOCK_BYTES
        for (_, text, _), copies in Counter(salted_rows).items()
    )
    assert {doc_id for doc_id, _, salt in salted_rows if salt is not None} == {
        1,
        2,
        None,
    }


def test_packing_spreads_duplicates_across_pools(spark, tokeniser, ids_of):
    docs_df = create_documents_df(spark, DOCS)
    _, num_pools = plan_blocks(select_ids_and_texts(docs_df), BLOCK_BYTES)
    segments = rows(
        pack_documents(docs_df, tokeniser, 128, pool_bytes=BLOCK_BYTES),
        "doc_id",
        "length",
        "sequence_id",
    )
    token_counts = Counter(
        doc_id for doc_id, length, _ in segments for _ in range(length)
    )
    assert token_counts == Counter(
        doc_id for doc_id, text in DOCS for _ in ids_of(text)
    )
    assert (
        len(
            {
                sequence_id % num_pools
                for doc_id, _, sequence_id in segments
                if doc_id == 1
            }
        )
        > 5
    )


def test_duplicates_in_different_blocks_are_not_deduplicated_against_each_other(spark):
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, DOCS), width=13, block_bytes=BLOCK_BYTES
    )
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"),
        [(doc_id, text if doc_id else "") for doc_id, text in DOCS],
    )
