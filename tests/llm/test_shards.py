import zlib
from pathlib import Path

import numpy as np
import pytest

from snapmart.llm.feistel import FeistelPermutation
from snapmart.llm.shards import (
    read_layout,
    read_sequences,
    write_sequence_shards,
    write_training_shards,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.frames import rows, settings

SEQUENCE_SCHEMA = "sequence_id long, ids binary, part int"
DOCS = [
    (None, "no id"),
    (0, None),
    (1, ""),
    (2, "twice"),
    (2, "twice"),
    (3, generate_text(3, 20_000)),
]
DOCS += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(4, 60)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=5)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.inverse(slots))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(10_000)
    slots, other_slots = (
        FeistelPermutation(10**12, key).forward(indices) for key in (1, 2)
    )
    assert not (slots == other_slots).any()
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05
    assert np.histogram(slots, 10, (0, 10**12))[0].min() > 900
    with pytest.raises(ValueError, match="range"):
        FeistelPermutation(3, 1).forward(np.array([3]))


def test_shards_store_all_tokens_in_slot_order_regardless_of_partitioning(
    spark, tmp_path, tokeniser, ids_of
):
    folder = str(tmp_path / "with space")
    repartitioned_folder = str(tmp_path / "again")
    options = {"key": 9, "sequence_length": 64, "sequences_per_shard": 500}
    index = sorted(
        rows(
            write_training_shards(
                create_documents_df(spark, DOCS), folder, tokeniser, **options
            )
        )
    )
    write_training_shards(
        create_documents_df(spark, DOCS[::-1]).repartition(5),
        repartitioned_folder,
        tokeniser,
        passes=1,
        **options,
    )

    sequences = list(read_sequences(folder))
    layout = read_layout(folder)
    assert [row[0] for row in index] == list(
        range(len(sequences))
    ) and layout.shards > 3
    token_stream = []
    for slot, sequence_id, shard, byte_offset, n_tokens, checksum in sorted(
        index, key=lambda row: row[1]
    ):
        assert (
            slot
            == layout.order.forward([sequence_id])[0]
            == shard * 500 + byte_offset // 128
        )
        assert checksum == zlib.crc32(sequences[slot]) and set(
            sequences[slot][n_tokens:]
        ) <= {1}
        token_stream += sequences[slot][:n_tokens].tolist()
    assert token_stream == [token for _, text in DOCS for token in ids_of(text)]

    for first_slot in (1, 500, 777, len(sequences), 10**9):
        assert np.array_equal(
            list(read_sequences(folder, first_slot)), sequences[first_slot:]
        )
    assert np.array_equal(list(read_sequences(repartitioned_folder)), sequences)
    assert not list(Path(folder).glob("*.draft"))


def test_packed_sequences_round_trip_and_truncated_shard_is_detected(spark, tmp_path):
    folder = str(tmp_path / "shards")
    packed = [
        (None, [9] * 4),
        (0, [5] * 4),
        (0, [5] * 4),
        *((7 * key, [key, 70_000, 1, 1]) for key in range(1, 40)),
    ]
    df = spark.createDataFrame(
        [(key, np.array(ids, "<u4").tobytes(), 0) for key, ids in packed[::-1]],
        SEQUENCE_SCHEMA,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = write_sequence_shards(
            df, folder, pad_id=1, sequence_length=4, sequences_per_shard=16, passes=1
        )
    ranks = [rank for _, rank in sorted(rows(index_df, "slot", "sequence_id"))]
    assert ranks != sorted(ranks) == list(range(len(packed)))
    assert [ids.tolist() for ids in read_sequences(folder)] == [
        packed[rank][1] for rank in ranks
    ]

    shard_path = Path(folder, "shard-000001.bin")
    shard_path.write_bytes(shard_path.read_bytes()[: -read_layout(folder).stride])
    with pytest.raises(OSError, match="shard 1 has"):
        list(read_sequences(folder))


@pytest.mark.parametrize("ids", [None, bytes(12)])
def test_rejects_sequence_with_wrong_length(spark, tmp_path, ids):
    df = spark.createDataFrame([(1, ids, 0)], SEQUENCE_SCHEMA)
    with pytest.raises(Exception, match="must hold 4 ids"):
        write_sequence_shards(df, str(tmp_path / "shards"), pad_id=1, sequence_length=4)
    assert not (tmp_path / "shards" / "layout.json").exists()


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, tmp_path, tokeniser
):
    folder = str(tmp_path / "shards")
    assert (
        rows(write_training_shards(create_documents_df(spark, []), folder, tokeniser))
        == list(read_sequences(folder))
        == []
    )
    with pytest.raises(FileExistsError):
        write_training_shards(create_documents_df(spark, DOCS), folder, tokeniser)
