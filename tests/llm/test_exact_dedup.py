import pytest
from pyspark.sql.functions import length

from snapmart.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from snapmart.llm.queries import exact_duplicates
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_query_matches_sql,
    create_documents_df,
    generate_text,
)
from tests.support.frames import assert_same_rows, rows

LONG_TEXT = generate_text(1, 100_000)
DOCS = [
    (1, "a"),
    (2, "A"),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (4, None),
    (5, ""),
    (6, "a "),
    (None, "b"),
]
DOCS += [
    (7, f"{LONG_TEXT}x"),
    (8, f"{LONG_TEXT}y"),
    (9, f"{LONG_TEXT}x"),
    (10, "é"),
    (11, "é"),
]


def colliding_hash(content):
    return length(content)


def find_duplicate_ids(text):
    return [doc_id for doc_id, other_text in DOCS if (other_text or "") == (text or "")]


@pytest.mark.parametrize(
    ("keep", "pick", "content_hash"),
    [("smallest", min, md5_bytes), ("largest", max, colliding_hash)],
)
def test_deduplicates_only_byte_identical_texts_despite_hash_collisions(
    spark, nothing_fits_a_broadcast, keep, pick, content_hash
):
    docs_df = create_documents_df(spark, DOCS)
    canonical_ids = [
        pick(set(find_duplicate_ids(text)) - {None}, default=None) for _, text in DOCS
    ]
    expected_marked = [
        (
            doc_id,
            canonical_id,
            len(find_duplicate_ids(text)),
            doc_id == canonical_id,
            "extra",
        )
        for (doc_id, text), canonical_id in zip(DOCS, canonical_ids)
    ]
    assert_same_rows(
        rows(mark_exact_duplicates(docs_df, keep, ["hash"], content_hash)),
        expected_marked,
    )

    deduplicated_df = drop_exact_duplicates(docs_df, keep, content_hash)
    expected_records = {
        record
        for record, canonical_id in zip(DOCS, canonical_ids)
        if record[0] == canonical_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        rows(deduplicated_df),
        [(*record, *["extra"] * len(CLASHING_COLUMNS)) for record in expected_records],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(mark_exact_duplicates(create_documents_df(spark, [])))
        == rows(drop_exact_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_plan_has_partial_aggregation_one_shuffle_and_no_python_udfs(
    spark, sample_folder, capsys
):
    drop_exact_duplicates(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "partial_min_by" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_sample_documents_match_reference_sql(spark, sample_folder):
    assert_query_matches_sql(exact_duplicates, spark, sample_folder)
