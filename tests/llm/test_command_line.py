import os

import numpy as np
from tokenizers import Tokenizer

from snapmart.llm import __main__ as command_line
from snapmart.llm.shards import read_layout, read_sequences
from tests.llm.corpus import read_stored_rows


def test_sample_documents_round_trip_through_shards(
    spark, sample_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    index_path = str(tmp_path / "index")
    shards_path = str(tmp_path / "shards")
    command_line.main(
        ["training_shard_index", sample_folder, index_path, "--target", shards_path]
    )

    layout = read_layout(shards_path)
    shuffled_sequences = np.array(list(read_sequences(shards_path)))
    token_stream = shuffled_sequences[
        layout.order.forward(np.arange(layout.sequences))
    ].ravel()[: layout.tokens]
    reference_tokeniser = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    decoded = reference_tokeniser.decode(
        token_stream.tolist(), skip_special_tokens=False
    ).split("<|endoftext|>")[:-1]
    assert decoded == [
        text
        for _, text in sorted(
            read_stored_rows(sample_folder, "documents", "doc_id", "text")
        )
    ]
    assert spark.read.parquet(index_path).count() == layout.sequences
