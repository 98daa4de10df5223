"""Shared utilities for running operators on a cluster: code shipping, batch sizing and scratch space."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from snapmart.llm import ragged
from snapmart.sources.files import resolve_hadoop_path
from snapmart.sources.scratch import ScratchDirectory, materialise, new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "snapmart-code.zip"

# Limit batch size, since vectorised text processing needs tens of bytes of memory per input byte.
SLICE_BYTES = 2 << 20

_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors as an importable zip. No-op if already shipped or running from an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(hadoop_path).toString())


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into row slices, each exceeding `slice_bytes` by at most one text."""
    byte_offsets = ragged.lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy()
    )[:-1]
    starts = np.flatnonzero(ragged.run_start_mask(byte_offsets // slice_bytes))
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    docs: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `transform` to record batches containing about `slice_bytes` bytes of `text`."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            transform(batch[rows])
            for batch in batches
            for rows in text_slices(batch["text"], slice_bytes)
        )

    ship_package(docs.sparkSession)
    return docs.mapInArrow(transform_batches, schema)


def select_ids_and_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def plan_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a `lane` salt to rows of `doc_id` and `text`, and compute how many blocks of about `block_bytes` they need.

    Hash partitioning cannot separate identical rows. Duplicates that would overflow a block are
    counted and regenerated with one salt value per block's worth of rows, which is deterministic
    across retries. All other rows have a null `lane`.
    """
    row_overhead = 64
    row_bytes = octet_length("text").cast("long") + row_overhead
    keyed = docs.withColumn("key", xxhash64("doc_id", "text"))
    is_hot_key = F.sum(row_bytes) - F.max(row_bytes) > block_bytes
    key_stats = keyed.groupBy("key").agg(
        F.sum(row_bytes).alias("bytes"), is_hot_key.alias("overfills")
    )
    total_bytes, has_hot_keys = key_stats.agg(
        F.sum("bytes"), bool_or("overfills")
    ).first()
    block_count = (total_bytes or 0) // block_bytes + 1
    unsalted_columns = "doc_id", "text", lit(None).cast("long").alias("lane")
    if not has_hot_keys:
        return docs.select(*unsalted_columns), block_count

    hot_keys = materialise(key_stats.filter("overfills").select("key"))
    rows_per_salt = ceil(block_bytes / row_bytes)
    salted = (
        keyed.join(hot_keys, "key", "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn("lane", explode(sequence(lit(0), col("count") - 1, rows_per_salt)))
        .repartition("doc_id", "lane")
        .withColumn(
            "copy",
            explode(sequence(lit(1), least(rows_per_salt, col("count") - col("lane")))),
        )
        .select("doc_id", "text", "lane")
    )
    return (
        keyed.join(hot_keys, "key", "left_anti")
        .select(*unsalted_columns)
        .union(salted),
        block_count,
    )


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose `doc_id` appears in `ids`. Uses a shuffle hash join to avoid sorting the texts."""
    join_keys = ids.select(col("doc_id").alias("wanted")).hint("shuffle_hash")
    return docs.join(join_keys, docs["doc_id"] == join_keys["wanted"], "left_semi")


@contextmanager
def frugal_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure writes to use zstd compression and delete their shuffle files on completion."""
    original_settings = {
        name: spark.conf.get(name, None) for name in _LOW_DISK_SETTINGS
    }
    try:
        for name, value in _LOW_DISK_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class LowDiskScratch(ScratchDirectory):
    """Scratch space for jobs with many large steps. Peak disk usage is that of the largest step, not their sum."""

    def save(self, df: DataFrame) -> DataFrame:
        with frugal_writes(df.sparkSession):
            return super().save(df)
