"""A folder of Parquet tables that jobs update atomically.

    <root>/<table>/<write id>/part-*.parquet    immutable data files, never deleted
    <root>/<table>/<write id>/part=<value>/     the same, for each partition of a partitioned table
    <root>/_jobs/00000007.json                  commit log: one record per job, listing its writes
    <root>/_jobs/bundles/00000100.jsonl         copies of 100 records, bundled for faster reads

A write becomes visible only once a job record references it. Creating that single small file
therefore atomically commits all of a job's writes and marks the job as finished. Files left by an
interrupted job are not referenced by any record, so readers never see them.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from copy import copy
from dataclasses import asdict, dataclass
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapmart.concurrency import submit
from snapmart.operators.constraints import check_constraints
from snapmart.sources.files import (
    create_text_file_atomically,
    exists,
    read_text,
    list_subfolders,
)
from snapmart.sources.scratch import compact_writer, new_scratch_path, stored
from snapmart.tables import Table

logger = logging.getLogger(__name__)

BUNDLE_SIZE = 100


class ConcurrentWriteError(Exception):
    """Another job committed to a table while this job was writing to it."""


class JobOrderError(Exception):
    """A job was started before one of its prerequisites."""


@dataclass(frozen=True)
class TableWrite:
    """A folder of data files that appends to or overwrites a table, or one `partition` of it."""

    table: str
    folder: str
    replaces: bool
    partition: str | None = None


@dataclass(frozen=True)
class JobRecord:
    """A job's commit record. `run` is its run date or batch id; `started_after` is the record count at its start.

    For a streaming batch, `checkpoint` identifies the checkpoint that assigned the batch id.
    """

    job: str
    run: str | None
    started_after: int
    writes: Sequence[TableWrite]
    checkpoint: str | None = None

    @property
    def tables(self) -> set[str]:
        return {write.table for write in self.writes}

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> JobRecord:
        fields = json.loads(text)
        return cls(
            **{**fields, "writes": [TableWrite(**write) for write in fields["writes"]]}
        )


def _get_active_writes(records: Sequence[JobRecord]) -> list[TableWrite]:
    writes_by_partition = defaultdict(list)
    for record in records:
        for write in record.writes:
            if write.replaces:
                writes_by_partition[write.table, write.partition].clear()
            writes_by_partition[write.table, write.partition].append(write)
    return [write for writes in writes_by_partition.values() for write in writes]


class Warehouse:
    """Reads the committed tables under `root` and runs jobs that update them.

    Uses optimistic concurrency control: if two jobs write the same table concurrently, the second
    commit fails. Across processes this relies on a rename that never overwrites, as on HDFS; on
    other storage, use a single writer process at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at `root`, or an empty one in scratch storage if `root` is omitted."""
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._records: list[JobRecord] = []
        self._lock = RLock()
        self._earlier: Sequence[Future] = ()

    def after(self, *earlier: Future) -> Warehouse:
        """Return a view of this warehouse whose jobs write immediately but commit only after all of `earlier` succeed."""
        dependent_warehouse = copy(self)
        dependent_warehouse._earlier = (*self._earlier, *earlier)
        return dependent_warehouse

    def records(self) -> list[JobRecord]:
        """Return all job records, oldest first, including those committed by other processes."""
        with self._lock:
            while (text := self._read_next_records()) is not None:
                self._records += map(JobRecord.from_json, text.splitlines())
            return list(self._records)

    def has_finished(self, job: str, run: str | None = None) -> bool:
        return any(record.job == job and record.run == run for record in self.records())

    def records_up_to(self, job: str, run: str | None) -> int:
        """Count the records up to and including the given job run, or return 0 if it hasn't finished."""
        numbered_records = enumerate(self.records(), 1)
        return next(
            (
                number
                for number, record in numbered_records
                if (record.job, record.run) == (job, run)
            ),
            0,
        )

    def last_run(self, job: str) -> JobRecord | None:
        return next(
            (record for record in reversed(self.records()) if record.job == job), None
        )

    def folders(
        self,
        table: Table,
        records: slice = slice(None),
        partitions: Iterable | None = None,
    ) -> list[str]:
        """List a table's active folders, optionally limited to a slice of job `records` or to `partitions`."""
        writes = [
            write
            for write in _get_active_writes(self.records()[records])
            if write.table == table.name
        ]
        if partitions is not None:
            partition_values = set(map(str, partitions))
            writes = [write for write in writes if write.partition in partition_values]
        return [f"{self.root}/{write.folder}" for write in writes]

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by overwrites. Delete them only once no reader can be using them."""
        records = self.records()
        active_folders = {write.folder for write in _get_active_writes(records)}
        all_folders = (write.folder for record in records for write in record.writes)
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def holds(self, table: Table) -> bool:
        return bool(self.folders(table))

    def read(
        self,
        table: Table,
        records: slice = slice(None),
        partitions: Iterable | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table, filtered as in `folders`. A table that was never written is empty."""
        folders = self.folders(table, records, partitions)
        return (
            self.spark.read.schema(table.schema).parquet(*folders)
            if folders
            else table.empty(self.spark)
        )

    def has_created(self, table: Table) -> bool:
        return self.has_finished(f"create_{table.name}")

    def create(self, table: Table, df: DataFrame) -> None:
        """Initialise a table from `df` unless already created. Raise `JobOrderError` if another job wrote it first."""
        if self.has_created(table):
            return
        if self.holds(table):
            raise JobOrderError(
                f"{table.name} was written before it was created, so its history can't be imported"
            )
        with self.job(f"create_{table.name}") as job:
            job.replace(table, df)

    @contextmanager
    def job(
        self, name: str, run: str | None = None, checkpoint: str | None = None
    ) -> Iterator[Job]:
        """Commit the block's writes atomically. Nothing is committed if the block or any write fails."""
        with ExitStack() as exit_stack, ThreadPoolExecutor() as pool:
            job = Job(self, name, pool, exit_stack)
            yield job
        for dependency in self._earlier:
            dependency.result()
        self.publish(
            JobRecord(name, run, job.started_after, job.completed_writes(), checkpoint)
        )

    def publish(self, record: JobRecord) -> None:
        """Commit a job record under the next sequence number not taken by another process."""
        with self._lock:
            while True:
                for other in self.records()[record.started_after :]:
                    if conflicts := other.tables & record.tables:
                        raise ConcurrentWriteError(
                            f"{other.job} changed {min(conflicts)} while {record.job} was running"
                        )
                with suppress(FileExistsError):
                    create_text_file_atomically(
                        self.spark, self._next_record_path(), record.to_json()
                    )
                    break
            self._records.append(record)
            if len(self._records) % BUNDLE_SIZE == 0:
                lines = map(JobRecord.to_json, self._records[-BUNDLE_SIZE:])
                create_text_file_atomically(
                    self.spark, self._bundle_path(len(self._records)), "\n".join(lines)
                )
        logger.info(
            "finished %s", f"{record.job} {record.run}" if record.run else record.job
        )

    def _next_record_path(self) -> str:
        return f"{self.root}/_jobs/{len(self._records) + 1:08d}.json"

    def _bundle_path(self, last_record_number: int) -> str:
        return f"{self.root}/_jobs/bundles/{last_record_number:08d}.jsonl"

    def _read_next_records(self) -> str | None:
        num_read = len(self._records)
        bundle = (
            read_text(self.spark, self._bundle_path(num_read + BUNDLE_SIZE))
            if num_read % BUNDLE_SIZE == 0
            else None
        )
        return bundle or read_text(self.spark, self._next_record_path())


class Job:
    """The staged writes of a single job.

    Writes run concurrently. Each returns a future of its rows as read back from storage, for use by
    downstream steps. The rows are not visible to other readers until the job commits.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, pool: Executor, exit_stack: ExitStack
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.started_after = len(warehouse.records())
        self._pool = pool
        self._cleanup = exit_stack
        self._writes: dict[Future[DataFrame], list[TableWrite]] = {}

    def append(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        if table.unique:
            raise ValueError(
                f"{table.name} has a unique key, which only a full replacement can check"
            )
        return self._write(table, df, replaces=False)

    def replace(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        """Overwrite a table or, if it is partitioned, only the partitions present in `df`."""
        return self._write(table, df, replaces=True)

    def share(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame for reuse across the job's writes, retaining it until they have all finished."""
        return self._cleanup.enter_context(stored(df))

    def unread(self, table: Table) -> DataFrame:
        """Read the rows added since this job last ran, or the full table on the first run or after an overwrite."""
        last_run = self.warehouse.last_run(self.name)
        return self.warehouse.read(
            table, slice(last_run.started_after if last_run else 0, None)
        )

    def completed_writes(self) -> list[TableWrite]:
        """Wait for all writes and return them, raising the first failure if there is one."""
        for future in self._writes:
            future.result()
        return [write for writes in self._writes.values() for write in writes]

    def _write(self, table: Table, df: DataFrame, replaces: bool) -> Future[DataFrame]:
        spark = self.warehouse.spark
        folder = f"{table.name}/{uuid4().hex}"
        path = f"{self.warehouse.root}/{folder}"
        writes: list[TableWrite] = []

        def write_and_validate() -> DataFrame:
            if table.partition:
                partitioned_df = (
                    table.conform(df)
                    .withColumn("part", col(table.partition))
                    .hint("rebalance", "part")
                )
                compact_writer(partitioned_df).partitionBy("part").parquet(path)
                for name in list_subfolders(spark, path):
                    writes.append(
                        TableWrite(
                            table.name,
                            f"{folder}/{name}",
                            replaces,
                            name.removeprefix("part="),
                        )
                    )
            else:
                compact_writer(table.conform(df)).parquet(path)
                writes.append(TableWrite(table.name, folder, replaces))
            written_df = spark.read.schema(table.schema).parquet(
                path, recursiveFileLookup=True
            )
            check_constraints(written_df, table)
            return written_df

        future = submit(spark, self._pool, write_and_validate)
        self._writes[future] = writes
        return future


def read_table(
    spark: SparkSession, folder: str, table: Table, *, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema from a warehouse, falling back to `<folder>/<name>.parquet`.

    If neither exists, raise an error, or return an empty DataFrame when `missing_ok` is set.
    """
    warehouse = Warehouse(spark, folder)
    parquet_path = f"{warehouse.root}/{table.name}.parquet"
    if warehouse.holds(table) or (missing_ok and not exists(spark, parquet_path)):
        return warehouse.read(table)
    return spark.read.schema(table.schema).parquet(parquet_path)


def publish_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table in a standalone job and return the committed rows."""
    with warehouse.job(f"publish_{table.name}") as job:
        future = job.replace(table, df)
    return future.result()


def append_to_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append to a table in a standalone job and return the updated table."""
    with warehouse.job(f"append_{table.name}") as job:
        job.append(table, df)
    return warehouse.read(table)
