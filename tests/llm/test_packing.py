import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.packing import (
    assemble_sequences,
    attention_cost,
    pack_balanced,
    pack_documents,
)
from snapmart.llm.queries import packed_pieces
from tests.llm.corpus import create_documents_df, generate_text, read_stored_rows
from tests.support.frames import assert_same_rows, rows


def get_sequence_lengths(placements):
    """Return each sequence's token count, asserting that `(sequence, offset, length)` placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] and length > 0
        sequence_lengths[sequence] += length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 16), max_size=30))
@settings(deadline=None, database=None)
def test_assigns_items_to_lowest_cost_fitting_sequence_and_splits_only_if_none_fits(
    lengths,
):
    free_capacity = [16] * -(-sum(lengths) // 16)
    costs = [0.0] * len(free_capacity)
    remaining = list(lengths)
    for item, start, length, sequence, offset in pack_balanced(
        lengths, 16, model_width=1
    ):
        assert (
            remaining[item] == max(remaining) == lengths[item] - start
            and offset == 16 - free_capacity[sequence]
        )
        if candidate_costs := [
            costs[i]
            for i in range(len(free_capacity))
            if free_capacity[i] >= remaining[item]
        ]:
            assert length == remaining[item] <= free_capacity[sequence] and costs[
                sequence
            ] == min(candidate_costs)
        else:
            assert length == free_capacity[sequence] == max(free_capacity)
        remaining[item] -= length
        free_capacity[sequence] -= length
        costs[sequence] += attention_cost(length, 1)
    assert not any(remaining)


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, tokeniser, ids_of):
    rng = Random(1)
    records = [
        (doc_id, generate_text(doc_id, rng.randint(1, 30))) for doc_id in range(200)
    ]
    records += [
        (200, None),
        (201, ""),
        (202, generate_text(0, 30_000)),
        (None, "no id"),
        (203, "a " * 127),
    ]
    docs_df = create_documents_df(spark, [*records, (201, "")])
    pieces = rows(pack_documents(docs_df, tokeniser, capacity=128, pool_bytes=50_000))

    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, doc_tokens, *_, ids in sorted(
        pieces, key=lambda piece: piece[1]
    ):
        assert (
            len(ids) == 4 * length and start == len(tokens_by_doc[doc_id]) % doc_tokens
        )
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in records} | {
        201: [1, 1]
    }
    sequence_lengths = get_sequence_lengths(
        (piece[4], piece[5], piece[2]) for piece in pieces
    )
    assert max(sequence_lengths) == 128 and sum(sequence_lengths) > 0.995 * 128 * len(
        sequence_lengths
    )

    assert_same_rows(
        rows(
            pack_documents(
                docs_df.repartition(5), tokeniser, capacity=128, pool_bytes=50_000
            )
        ),
        pieces,
    )


def test_assembled_sequences_are_padded_and_segments_map_to_documents(
    spark, tokeniser, ids_of
):
    texts = {
        None: "no id",
        0: None,
        1: "",
        2: generate_text(2, 500),
        **{doc_id: generate_text(doc_id, doc_id) for doc_id in range(3, 20)},
    }
    pieces_df = pack_documents(
        create_documents_df(spark, list(texts.items())), tokeniser, capacity=64
    )
    sequences = rows(assemble_sequences(pieces_df, pad_id=70_000, capacity=64))
    for _, ids, n_tokens, cost, segments in sequences:
        expected = []
        for segment in segments:
            assert segment["offset"] == len(expected)
            expected += ids_of(texts[segment["doc_id"]])[segment["start"] :][
                : segment["length"]
            ]
        assert np.frombuffer(ids, "<u4").tolist() == expected + [70_000] * (
            64 - n_tokens
        )
        assert cost == pytest.approx(
            sum(attention_cost(segment["length"], 2048) for segment in segments)
        )
    total_tokens = sum(len(ids_of(text)) for text in texts.values())
    assert (
        sum(sequence[2] for sequence in sequences) == total_tokens < 64 * len(sequences)
    )

    with pytest.raises(Exception, match="more than 32 tokens"):
        rows(assemble_sequences(pieces_df, pad_id=1, capacity=32))


def test_empty_input_returns_no_rows(spark, tokeniser):
    pieces_df = pack_documents(create_documents_df(spark, []), tokeniser)
    assert rows(pieces_df) == rows(assemble_sequences(pieces_df, pad_id=1)) == []


def test_sample_document_checksums_match_reference_tokeniser(
    spark, sample_folder, ids_of
):
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in read_stored_rows(
            sample_folder, "documents", "doc_id", "text"
        )
    }
    pieces = rows(packed_pieces(spark, sample_folder))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(expected[doc_id])
    assert get_sequence_lengths(piece[:3] for piece in pieces) == [
        len(expected[doc_id]) for doc_id in sorted(expected)
    ]
    sequence_lengths = get_sequence_lengths(
        (piece[5], piece[6], piece[2]) for piece in pieces
    )
    assert max(sequence_lengths) == 2048 and len(sequence_lengths) == -(
        -sum(sequence_lengths) // 2048
    )
