"""Match the stream of plan listings to the stream of detail responses expected to follow them.

Spark's stream-stream outer join requires a watermark and drops late data. Here a late page can even
move a listing to an earlier time, so both sides are persisted, and each batch recomputes the matches
for the affected plans only.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.json_text import distinct_integers
from snapmart.operators.joins import salted_join
from snapmart.sources.answers import flag_usable_details, parse_page_summaries
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.streaming.runner import (
    append_and_read_affected_rows,
    arriving,
    start_stream,
)
from snapmart.tables import LANDED_DETAILS, LANDED_PAGES, Table

# Maximum delay between a plan's listing and a matching detail response.
MATCH_WINDOW = timedelta(hours=2)

_KEYS = {"run_date": "date", "plan_id": "bigint"}

FETCHES = Table(
    "stream_fetches",
    {
        **_KEYS,
        "fetched_utc": "timestamp_ntz",
        "is_listing": "boolean",
        "count": "bigint",
    },
    partition="run_date",
)

# A plan's fetch count increases with every update, so the highest count identifies the latest row.
MATCHES = UpsertTable(
    Table(
        "stream_detail_matches",
        {
            **_KEYS,
            "listed_utc": "timestamp_ntz",
            "matches": "bigint",
            "detail_utc": "timestamp_ntz",
            "fetches": "bigint",
        },
    ),
    keys=tuple(_KEYS),
    order=("fetches",),
)


def match_fetches(fetches: DataFrame) -> DataFrame:
    """Aggregate the first listing time, matching detail responses and total `fetches` per run date and listed plan."""
    listings = (
        fetches.filter("is_listing")
        .groupBy(*_KEYS)
        .agg(F.min("fetched_utc").alias("listed_utc"))
    )
    fetched_utc = col("fetched_utc")
    listed_utc = col("listed_utc")
    is_match = ~col("is_listing") & fetched_utc.between(
        listed_utc, listed_utc + MATCH_WINDOW
    )
    return (
        salted_join(fetches, listings, list(_KEYS))
        .groupBy(*_KEYS, "listed_utc")
        .agg(
            F.sum(when(is_match, col("count")).otherwise(0)).alias("matches"),
            F.min(when(is_match, fetched_utc)).alias("detail_utc"),
            F.sum("count").alias("fetches"),
        )
    )


def _match_batch(job: Job, fetches: DataFrame) -> None:
    fetch_counts = fetches.groupBy(*fetches.columns).count()
    MATCHES.upsert(
        job,
        match_fetches(
            append_and_read_affected_rows(job, FETCHES, fetch_counts, list(_KEYS))
        ),
    )


def start_detail_matching(
    warehouse: Warehouse, page_inbox: str, detail_inbox: str, every: str | None = None
) -> StreamingQuery:
    """Track whether each listed plan's details were fetched within `MATCH_WINDOW`. Either side may arrive first."""
    plan_ids = explode(distinct_integers(col("results.id")))
    plans = parse_page_summaries(
        arriving(warehouse.spark, page_inbox, LANDED_PAGES)
    ).withColumn("plan_id", plan_ids)
    usable_details = flag_usable_details(
        arriving(warehouse.spark, detail_inbox, LANDED_DETAILS)
    ).filter("usable")
    listings = plans.select(*_KEYS, "fetched_utc", lit(True).alias("is_listing"))
    details = usable_details.select(
        *_KEYS, "fetched_utc", lit(False).alias("is_listing")
    )
    return start_stream(
        warehouse,
        "stream_match_plan_details",
        listings.union(details),
        _match_batch,
        every,
    )


def read_detail_matches(warehouse: Warehouse) -> DataFrame:
    """Read one row per run date and listed plan; `matches` is 0 if no details were fetched within `MATCH_WINDOW`."""
    return MATCHES.read(warehouse).drop("fetches")
