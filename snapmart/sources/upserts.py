"""Appends and upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from snapmart.operators.latest import greatest_per_key
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.tables import Table

# A table or partition is compacted once it spans this many folders.
MAX_FOLDERS = 32

# Number of hash partitions for tables that are looked up by id. Changing it requires a new warehouse.
NUM_ID_BUCKETS = 16


def id_bucket(key: str = "id") -> Column:
    return pmod(xxhash64(key), lit(NUM_ID_BUCKETS)).cast("int")


def collect_buckets(df: DataFrame) -> list[int]:
    return [bucket for (bucket,) in df.select("bucket").distinct().collect()]


def crowded_rows(
    warehouse: Warehouse,
    table: Table,
    partitions: Sequence | None = None,
    max_folders: int = MAX_FOLDERS,
) -> DataFrame | None:
    """Read the rows due for compaction from the table or the given partitions, or return None if none are due."""
    if len(warehouse.folders(table, partitions=partitions)) < max_folders:
        return None
    if partitions is None:
        return warehouse.read(table)
    to_compact = [
        value
        for value in partitions
        if len(warehouse.folders(table, partitions=[value])) >= max_folders
    ]
    return warehouse.read(table, partitions=to_compact) if to_compact else None


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which the current row for each key is the greatest by `order`.

    Parquet has no in-place updates, and rewriting the table for every batch would soon dominate
    the cost. Batches therefore only append, and readers deduplicate by key. Once the table, or a
    partition affected by the batch, spans `max_folders` folders, the batch first compacts it,
    dropping superseded rows.
    """

    table: Table
    keys: tuple[str, ...]
    order: tuple[str, ...]
    max_folders: int = MAX_FOLDERS

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.winners(warehouse.read(self.table))

    def winners(self, df: DataFrame) -> DataFrame:
        return greatest_per_key(df, self.keys, self.order)

    def upsert(
        self, job: Job, df: DataFrame, affected_partitions: Sequence | None = None
    ) -> Future[DataFrame]:
        """Upsert rows. For a partitioned table, `affected_partitions` lists the partitions they belong to."""
        if (
            to_compact_df := crowded_rows(
                job.warehouse, self.table, affected_partitions, self.max_folders
            )
        ) is not None:
            job.replace(self.table, self.winners(to_compact_df))
        return job.append(self.table, df)
