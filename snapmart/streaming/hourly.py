"""Count distinct plan versions per capture hour, tolerating late and duplicate deliveries.

Previously seen versions are stored in a table. Spark's `dropDuplicates` would keep them in the state
store indefinitely, and on a stream it shuffles all duplicates of a row to one task without partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.clock import start_of_hour
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.streaming.runner import (
    append_and_read_affected_rows,
    arriving,
    start_stream,
)
from snapmart.tables import PLAN_LOG, Table

SEEN_VERSIONS = Table(
    "stream_seen_versions",
    {
        "day": "date",
        "window_start": "timestamp_ntz",
        "id": "bigint",
        "update_ts": "timestamp_ntz",
    },
    partition="day",
)

# An hour's version count never decreases, so the highest count identifies the latest row.
HOURLY_VERSIONS = UpsertTable(
    Table(
        "stream_hourly_versions",
        {
            "window_start": "timestamp_ntz",
            "window_end": "timestamp_ntz",
            "versions": "bigint",
            "plans": "bigint",
        },
    ),
    keys=("window_start",),
    order=("versions",),
)


def _count_batch(job: Job, plan_versions: DataFrame) -> None:
    update_ts = col("update_ts")
    versions = (
        plan_versions.select("id", "update_ts").filter(update_ts.isNotNull()).distinct()
    )
    windowed_versions = versions.withColumns(
        {"day": update_ts.cast("date"), "window_start": start_of_hour(update_ts)}
    )
    counts = (
        append_and_read_affected_rows(
            job, SEEN_VERSIONS, windowed_versions, ["window_start"]
        )
        .groupBy("window_start", "id")
        .agg(count_distinct("update_ts").alias("versions"))
        .groupBy("window_start")
        .agg(F.sum("versions").alias("versions"), count("*").alias("plans"))
    )
    HOURLY_VERSIONS.upsert(
        job,
        counts.withColumn("window_end", col("window_start") + expr("INTERVAL 1 HOUR")),
    )


def start_hourly_versions(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct version and plan counts per hour of `update_ts` in `HOURLY_VERSIONS`."""
    plan_versions = arriving(warehouse.spark, inbox, PLAN_LOG).select("id", "update_ts")
    return start_stream(
        warehouse, "stream_hourly_versions", plan_versions, _count_batch, every
    )
