"""Run streaming queries that commit each micro-batch to the warehouse exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators.batches import distinct_days
from snapmart.operators.joins import salted_join
from snapmart.sources.files import exists, read_text
from snapmart.sources.upserts import crowded_rows
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.tables import Table

# A larger backlog is split into multiple batches, so that a failure reprocesses only one of them.
BATCH_BYTES = 256 * 2**30


class CheckpointMismatchError(Exception):
    """A stream's checkpoint is inconsistent with the batches committed to its warehouse."""


def arriving(
    spark: SparkSession, inbox: str, table: Table, *, order_matters: bool = False
) -> DataFrame:
    """Stream the Parquet files under `inbox` recursively, using the table's declared schema.

    Spark splits a backlog by file modification time, which is unrelated to the order of the rows.
    When `order_matters` is set, the whole backlog is therefore read as a single batch.
    """
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    return (
        reader if order_matters else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    ).parquet(inbox)


def _read_checkpoint_id(spark: SparkSession, checkpoint: str) -> str | None:
    metadata = read_text(spark, f"{checkpoint}/metadata")
    return json.loads(metadata)["id"] if metadata else None


def _validate_checkpoint(warehouse: Warehouse, name: str, checkpoint: str) -> None:
    """Raise if the checkpoint did not produce the committed batches, or is behind or ahead of them."""
    spark = warehouse.spark
    last_run = warehouse.last_run(name)
    if last_run and last_run.checkpoint != _read_checkpoint_id(spark, checkpoint):
        reason = "is not the one that fed this warehouse"
    elif last_run and not exists(spark, f"{checkpoint}/offsets/{last_run.run}"):
        reason = f"doesn't know the published batch {last_run.run}"
    elif exists(
        spark, f"{checkpoint}/commits/{int(last_run.run) + 1 if last_run else 0}"
    ):
        reason = "has finished a batch that the warehouse lacks"
    else:
        return
    raise CheckpointMismatchError(
        f"{checkpoint} {reason}; restore both together, or stream into a new warehouse"
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: Callable[[Job, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_batch` in its own warehouse job.

    Spark replays a batch if the query stopped before committing it to the checkpoint. The job record
    then shows whether that batch's writes were already committed to the warehouse. Batch ids are only
    meaningful within one checkpoint, so using a different one raises `CheckpointMismatchError`.
    """
    checkpoint = f"{warehouse.root}/_streams/{name}"
    _validate_checkpoint(warehouse, name, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_finished(name, str(batch_id)):
            # A replayed batch must still be consumed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.job(
            name, str(batch_id), _read_checkpoint_id(warehouse.spark, checkpoint)
        ) as job:
            write_batch(job, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def append_and_read_affected_rows(
    job: Job, table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append a batch and return it unioned with the existing rows for the same keys.

    The table must be partitioned by a date shared by all rows of a key. Only the batch's partitions are read.
    """
    incoming = job.share(table.conform(df))
    affected_days = distinct_days(table.partition, incoming)
    if (to_compact_df := crowded_rows(job.warehouse, table, affected_days)) is not None:
        job.replace(table, to_compact_df)
    job.append(table, incoming)
    existing = job.warehouse.read(table, partitions=affected_days)
    return incoming.unionByName(
        salted_join(existing, incoming.select(*keys).distinct(), keys, "left_semi")
    )
