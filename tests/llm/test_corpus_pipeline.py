"""Tests for the corpus pipeline, using synthetic clean and deliberately corrupted documents."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, when

import corpus_pipeline
from snapmart.llm.shards import read_sequences
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.frames import rows

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 120, vocabulary=300)) for doc_id in range(120)
] + [(120, generate_text(120, 20_000, 300))]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 120, vocabulary=300).upper().replace(" ", "!!! "))
    for doc_id in range(200, 230)
]
DUPLICATE_AND_INVALID_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    CLEAN_DOCS[1],
    (301, None),
    (302, ""),
    (None, generate_text(303, 120, vocabulary=300)),
]
NEAR_DUPLICATE_DOCS = [(400, f"{CLEAN_DOCS[2][1]} w1"), (401, f"w2 {CLEAN_DOCS[2][1]}")]


def write_corpus(spark, folder, records):
    source = when(col("doc_id") % 10 == 1, "small").when(
        col("doc_id") % 10 != 2, "large"
    )
    create_documents_df(spark, records).withColumn("source", source).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [
        (doc_id, int((doc_id, text) in CLEAN_DOCS))
        for doc_id, text in records
        if (doc_id, text) in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, ids_of, monkeypatch
):
    records = (
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_AND_INVALID_DOCS + NEAR_DUPLICATE_DOCS
    )
    folder = write_corpus(spark, tmp_path, records)
    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs.append(
                (docs.columns, Counter(doc_id for (doc_id,) in rows(docs, "doc_id")))
            )
            return stage(spark, docs, sf_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = rows(corpus_pipeline.run(spark, folder), "doc_id", "length")

    assert all(columns == stage_inputs[0][0] for columns, _ in stage_inputs)
    raw_ids, filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        ids for _, ids in stage_inputs
    )
    assert set(raw_ids - filtered_ids) == {doc_id for doc_id, _ in LOW_QUALITY_DOCS}
    assert filtered_ids - exact_dedup_ids == Counter([0, 1, 301])
    assert set(exact_dedup_ids - near_dedup_ids) == {400, 401, None}
    assert mixed_ids < near_dedup_ids and all(
        doc_id % 10 not in (1, 2) for doc_id in near_dedup_ids - mixed_ids
    )
    packed_token_counts = Counter()
    for doc_id, length in pieces:
        packed_token_counts[doc_id] += length
    assert packed_token_counts == {
        doc_id: len(ids_of(text)) for doc_id, text in records if doc_id in mixed_ids
    }


def test_cli_writes_packed_sequences_as_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    output_path = str(tmp_path / "pieces")
    shards_path = str(tmp_path / "shards")
    corpus_pipeline.main(
        [
            write_corpus(spark, tmp_path, CLEAN_DOCS[:40]),
            output_path,
            "--shards",
            shards_path,
        ]
    )

    packed = defaultdict(list)
    for sequence_id, _, ids in sorted(
        rows(spark.read.parquet(output_path), "sequence_id", "offset", "ids")
    ):
        packed[sequence_id] += np.frombuffer(ids, "<u4").tolist()
    padded = [ids + [1] * (2048 - len(ids)) for ids in packed.values()]
    assert len(padded) > 1 and sorted(
        ids.tolist() for ids in read_sequences(shards_path)
    ) == sorted(padded)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
