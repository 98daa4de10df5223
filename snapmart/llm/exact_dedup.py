"""Exact deduplication of documents with byte-identical text, using only DataFrame functions.

Both operators treat null text as an empty string. A row with a null `doc_id` is kept only if none of
its duplicates has an id, and repeated rows count as duplicates. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    md5,
    min_by,
    struct,
    unhex,
    when,
)

from snapmart.operators.joins import salted_join
from snapmart.sources.scratch import ScratchDirectory

KeepStrategy = Literal["smallest", "largest"]


def md5_bytes(content: Column) -> Column:
    """Return the default 128-bit content hash. It need not be secure, as matches are verified byte for byte."""
    return unhex(md5(content))


def _with_content_hash(
    docs_df: DataFrame, content_hash: Callable[[Column], Column], *columns: str
) -> DataFrame:
    """Select `hash` and `content`, nesting the given columns in a `row` struct to avoid name collisions."""
    content = coalesce("text", lit("")).cast("binary")
    return docs_df.select(
        content_hash(content).alias("hash"),
        content.alias("content"),
        struct(*columns).alias("row"),
    )


def _select_by_keep_strategy(
    keep: KeepStrategy, smallest: Column, largest: Column
) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return smallest if keep == "smallest" else largest


def drop_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return the row with the smallest or largest id for each distinct text, preserving all columns.

    Rows are grouped by hash and then by their bytes. Partial aggregation deduplicates within each
    task first, so even a heavily skewed text is shuffled only once per task.
    """
    doc_id = col("row.doc_id")
    canonical_row = _select_by_keep_strategy(
        keep,
        min_by("row", struct(doc_id.isNull(), doc_id)),
        max_by("row", struct(doc_id.isNotNull(), doc_id)),
    )
    # Shuffle the text only as `content`. `row.text` becomes an empty placeholder, or stays null if it was null.
    has_text = col("row.text").isNotNull()
    hashed_df = _with_content_hash(docs_df, content_hash, "*").withColumn(
        "row", col("row").withField("text", when(has_text, ""))
    )
    deduplicated_df = hashed_df.groupBy("hash", "content").agg(
        canonical_row.alias("row")
    )
    restored_row = col("row").withField(
        "text", when(has_text, col("content").cast("string"))
    )
    return deduplicated_df.select(restored_row.alias("row")).select("row.*")


def mark_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepStrategy = "smallest",
    carry: Sequence[str] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the canonical row's id), `group_size`, `kept` and `carry` columns.

    Texts are shuffled once to compare the bytes within each hash. A hash with one distinct text is
    then used as the join key; only rows with a hash collision are joined on their bytes as well.
    """
    scratch = ScratchDirectory(docs_df.sparkSession)
    hashed_df = _with_content_hash(docs_df, content_hash, "doc_id", *carry)
    group_aggs = _select_by_keep_strategy(
        keep, F.min("row.doc_id"), F.max("row.doc_id")
    ).alias("keep_id"), count("*").alias("group_size")
    text_groups_df = hashed_df.groupBy("hash", "content").agg(*group_aggs)
    hash_aggs = (F.min(name).alias(name) for name in ("keep_id", "group_size"))
    hash_groups_df = scratch.save(
        text_groups_df.groupBy("hash").agg(
            *hash_aggs, (count("*") > 1).alias("collides")
        )
    )

    marked_df = salted_join(
        scratch.save(hashed_df.drop("content")),
        hash_groups_df.filter("NOT collides"),
        ["hash"],
    )
    collisions_df = hash_groups_df.filter("collides").select("hash")
    if not collisions_df.isEmpty():
        colliding_rows_df = scratch.save(
            salted_join(
                hashed_df, collisions_df, ["hash"], "left_semi", spread_by=["row"]
            )
        )
        colliding_groups_df = colliding_rows_df.groupBy("hash", "content").agg(
            *group_aggs
        )
        resolved_df = salted_join(
            colliding_rows_df,
            colliding_groups_df,
            ["hash", "content"],
            spread_by=["row"],
        )
        marked_df = marked_df.unionByName(resolved_df, allowMissingColumns=True)
    is_canonical = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return marked_df.select(
        "row.doc_id",
        "keep_id",
        "group_size",
        is_canonical,
        *(col("row")[c].alias(c) for c in carry),
    )
