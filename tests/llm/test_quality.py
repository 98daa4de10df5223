"""Tests for the quality classifier, using synthetic clean and deliberately corrupted texts."""

import zlib
from statistics import mean

import pytest

from snapmart.llm.quality import fit_compression_classifier
from snapmart.llm.queries import is_held_out, fit_quality_classifier, quality_scores
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.frames import rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed, length):
    return generate_text(seed, length, vocabulary=200).upper().replace(" ", "!!! ")


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, sample_folder):
    scores = rows(quality_scores(spark, sample_folder))
    assert sorted(row[:1] for row in scores) == sorted(
        read_stored_rows(sample_folder, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)

    labels = dict(read_stored_rows(sample_folder, "labels", "doc_id", "quality"))
    eval_rows = [
        (labels[doc_id], *rest)
        for doc_id, held_out, *rest in scores
        if held_out and doc_id in labels
    ]
    assert mean(predicted for label, _, predicted in eval_rows if label) >= 0.97
    assert mean(predicted for label, _, predicted in eval_rows if not label) <= 0.2
    assert mean((label - score) ** 2 for label, score, _ in eval_rows) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert fit_quality_classifier(spark, str(tmp_path)) == fit_quality_classifier(
        spark, sample_folder
    )


def test_scores_full_text_and_tolerates_edge_case_rows(spark):
    records = [
        (
            doc_id,
            (
                generate_text(doc_id, 150, vocabulary=200)
                if doc_id % 4
                else generate_low_quality_text(doc_id, 150)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels += [(0, 1), (1, None), (None, 0), (2, 7), (999, 0), (500, 1)]
    docs_df = create_documents_df(
        spark, [*records, records[1], (None, "no id"), (500, None)]
    )
    classifier = fit_compression_classifier(
        docs_df, with_clashing_columns(spark.createDataFrame(labels, LABEL_SCHEMA)), 40
    )

    clean_prefix = generate_text(300, 300, vocabulary=200)
    texts = [
        clean_prefix,
        f"{clean_prefix} {generate_low_quality_text(301, 100_000)}",
        generate_text(302, 100_000, vocabulary=200),
        None,
        "",
    ]
    scores = dict(
        rows(
            create_documents_df(spark, list(enumerate(texts))).select(
                "doc_id", classifier.score("text")
            )
        )
    )
    assert (
        scores[1] < 0.3 < 0.9 < min(scores[0], scores[2])
        and 0.5 < scores[3] == scores[4] < 1
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two"), (3, None)])
    classifier = fit_compression_classifier(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert [
        score for (score,) in rows(docs_df.select(classifier.score("text")))
    ] == pytest.approx([expected] * 3)
    assert rows(create_documents_df(spark, []).select(classifier.score("text"))) == []
