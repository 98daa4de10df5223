"""Streaming change data capture for plans from page responses, as an alternative to the nightly batch.

Each record is compared with the previous streamed record for its plan. Only a plan's first record is
compared with the log, as of the stream's first start. Files within a batch may be in any order, and
a backlog is never split across batches. A record that arrives after a newer one for the same plan has
been processed can no longer be compared correctly, so it fails the stream without committing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, json_array_length, lit, struct
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators.changes import new_or_changed
from snapmart.operators.joins import salted_join
from snapmart.operators.timeline import along_timeline, lag_value, with_even_slices
from snapmart.plans.staging.audit import (
    audited,
    captured_rows,
    newest_fingerprints,
    require_log,
)
from snapmart.plans.staging.capture import PLAN_FEED, RECORD_ID
from snapmart.sources.upserts import UpsertTable, collect_buckets, id_bucket
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.streaming.runner import arriving, start_stream
from snapmart.tables import LANDED_PAGES, PLAN_LOG, Table

_ARRIVAL_COLUMNS = {
    "fetched_utc": "timestamp_ntz",
    "fetch_id": "bigint",
    "position": "int",
}
_FINGERPRINT_COLUMNS = {"id": "bigint", "fingerprint": "binary", "bucket": "int"}

STARTING_VERSIONS = Table(
    "stream_starting_plans",
    {**_FINGERPRINT_COLUMNS, "update_ts": "timestamp_ntz"},
    partition="bucket",
)
LATEST_RECORDS = UpsertTable(
    Table(
        "stream_last_plan_records",
        {**_FINGERPRINT_COLUMNS, **_ARRIVAL_COLUMNS},
        partition="bucket",
    ),
    keys=("id",),
    order=tuple(_ARRIVAL_COLUMNS),
)


class LateRecordError(Exception):
    """A record is older than one already processed for the same plan in an earlier batch."""


def _raise_on_late_records(first_records: DataFrame, existing: DataFrame) -> None:
    sort_key = struct(*_ARRIVAL_COLUMNS)
    first_incoming = first_records.select("id", sort_key.alias("arriving"))
    last_processed = existing.groupBy("id").agg(F.max(sort_key).alias("handled"))
    if (
        late := first_incoming.join(last_processed, "id")
        .filter("arriving < handled")
        .first()
    ):
        raise LateRecordError(
            f"plan {late.id}: answer {late.arriving.fetch_id} came after answer {late.handled.fetch_id}"
        )


def _capture_batch(job: Job, pages: DataFrame) -> None:
    records = PLAN_FEED.screen(job, job.share(PLAN_FEED.records(pages)))
    fingerprints = LATEST_RECORDS.table.conform(
        records.withColumn("bucket", id_bucket())
    )
    affected_buckets = collect_buckets(fingerprints)
    upsert_future = LATEST_RECORDS.upsert(
        job, LATEST_RECORDS.winners(fingerprints), affected_buckets
    )

    # A batch may span only seconds, too short for time-based slicing to split a skewed plan id.
    sliced = with_even_slices(fingerprints, ["id"], LATEST_RECORDS.order)
    with_previous = job.share(
        along_timeline(
            sliced,
            ["id"],
            "fetched_utc",
            RECORD_ID,
            col("slice"),
            before=lag_value("fingerprint"),
        )
    )

    # Log rows have null arrival columns, so any streamed record takes precedence over them.
    streamed = job.warehouse.read(LATEST_RECORDS.table, partitions=affected_buckets)
    baseline = job.warehouse.read(STARTING_VERSIONS, partitions=affected_buckets)
    existing = streamed.unionByName(baseline, allowMissingColumns=True)
    existing = job.share(
        salted_join(existing, upsert_future.result().select("id"), ["id"], "left_semi")
    )

    first_records = with_previous.filter(col("before").isNull())
    _raise_on_late_records(first_records, existing)
    first_changes = new_or_changed(
        first_records, existing, "id", [*_ARRIVAL_COLUMNS, "update_ts"], RECORD_ID
    )
    later_changes = with_previous.filter(
        col("before") != col("fingerprint")
    ).withColumn("is_new", lit(False))
    changes = first_changes.unionByName(later_changes).select(*RECORD_ID, "is_new")
    job.append(audited(PLAN_LOG), records.join(changes, RECORD_ID))


def start_plan_capture(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Append new and changed plans from incoming page responses to the warehouse's plan log."""
    require_log(warehouse, PLAN_LOG)
    warehouse.create(
        STARTING_VERSIONS,
        newest_fingerprints(warehouse, PLAN_LOG).withColumn("bucket", id_bucket()),
    )
    pages = arriving(warehouse.spark, inbox, LANDED_PAGES, order_matters=True)
    return start_stream(warehouse, "stream_capture_plans", pages, _capture_batch, every)


def read_captured_plans(warehouse: Warehouse) -> DataFrame:
    """Return the captured plan versions, each with its source record id and `programmes` count."""
    programme_count = json_array_length("wp_in_academic_plan").alias("programmes")
    return captured_rows(warehouse, PLAN_LOG).select(
        *RECORD_ID, "id", programme_count, "update_ts"
    )
