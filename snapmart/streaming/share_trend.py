"""Maintain the daily trend of approved and annotated programmes from a stream of programme versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.measures import is_annotated, is_approved, share_columns
from snapmart.operators.cumulative import running_totals
from snapmart.sources.upserts import UpsertTable, collect_buckets, id_bucket
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.streaming.runner import arriving, start_stream
from snapmart.tables import PROGRAMME_LOG, Table

_COUNT_COLUMNS = ("programmes", "approved", "annotated")

PROGRAMME_STATES = UpsertTable(
    Table(
        "stream_programme_states",
        {
            "id": "bigint",
            "update_ts": "timestamp_ntz",
            "status": "string",
            "annotated": "boolean",
            "bucket": "int",
        },
        partition="bucket",
    ),
    keys=("id",),
    order=("update_ts",),
)
DAILY_COUNTS = Table(
    "stream_daily_counts", {"day": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
)
SHARE_TREND = Table(
    "stream_share_trend",
    {**DAILY_COUNTS.columns, "approved_share": "double", "annotated_share": "double"},
)


def _to_count_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Convert programme states to daily count deltas. A `sign` of 1 adds a state and -1 retracts it."""
    flags = (lit(True), is_approved(), col("annotated"))
    deltas = (
        (flag.cast("bigint") * sign).alias(name)
        for name, flag in zip(_COUNT_COLUMNS, flags, strict=True)
    )
    return states.select(col("update_ts").cast("date").alias("day"), *deltas)


def _refresh_trend(job: Job, batch: DataFrame) -> None:
    """Update the trend incrementally by retracting each affected programme's previous state and adding its latest."""
    incoming = job.share(PROGRAMME_STATES.winners(batch))
    affected_buckets = collect_buckets(incoming)
    PROGRAMME_STATES.upsert(job, incoming, affected_buckets)
    existing = job.warehouse.read(PROGRAMME_STATES.table, partitions=affected_buckets)
    previous_states = job.share(
        PROGRAMME_STATES.winners(existing.join(incoming, "id", "left_semi"))
    )
    latest_states = PROGRAMME_STATES.winners(previous_states.unionByName(incoming))
    sums = {name: F.sum(name) for name in _COUNT_COLUMNS}
    updated_counts = (
        job.warehouse.read(DAILY_COUNTS)
        .union(_to_count_deltas(latest_states, 1))
        .union(_to_count_deltas(previous_states, -1))
        .groupBy("day")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .filter(col("programmes") > 0)
    )
    daily_counts = job.replace(DAILY_COUNTS, updated_counts).result()
    job.replace(
        SHARE_TREND,
        running_totals(daily_counts, [], "day", **sums).withColumns(
            share_columns(*_COUNT_COLUMNS)
        ),
    )


def start_share_trend(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `SHARE_TREND`, counting each programme once, on the day of its latest version."""
    versions = (
        arriving(warehouse.spark, inbox, PROGRAMME_LOG)
        .dropna(subset=["id", "update_ts"])
        .select(
            "id",
            "update_ts",
            "status",
            is_annotated().alias("annotated"),
            id_bucket().alias("bucket"),
        )
    )
    return start_stream(
        warehouse, "stream_share_trend", versions, _refresh_trend, every
    )
