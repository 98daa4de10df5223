"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from snapmart.sources.files import resolve_hadoop_path


@cache
def _get_local_scratch_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='snapmart-')}"


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    context = spark.sparkContext
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not scratch_root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = _get_local_scratch_root()
    return f"{scratch_root.rstrip('/')}/snapmart-{uuid4().hex}"


def compact_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec if set, else Zstandard, which compresses JSON far better than Snappy."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


class ScratchDirectory:
    """A private directory of intermediate Parquet results that are read more than once.

    When used as a context manager, the directory is deleted on exit. Otherwise the files are retained,
    as with `DataFrame.checkpoint`, because a returned DataFrame may still be reading them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._saved: list[str] = []

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the rows to storage and read them back, truncating their lineage."""
        path = f"{self._folder}/{uuid4().hex}"
        compact_writer(rows).parquet(path)
        self._saved.append(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_by(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Like `save`, but partitioned by `partition_column` to allow partition pruning."""
        path = f"{self._folder}/{uuid4().hex}"
        compact_writer(rows).partitionBy(partition_column).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def read_all(self, schema: StructType) -> DataFrame:
        """Read everything written by `save` so far as a single DataFrame."""
        return self._spark.read.schema(schema).parquet(*self._saved)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, scratch_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_path, True)


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in scratch storage so that it can be reused without recomputation."""
    return ScratchDirectory(rows.sparkSession).save(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame for the duration of a `with` block."""
    with ScratchDirectory(rows.sparkSession) as scratch:
        yield scratch.save(rows)
