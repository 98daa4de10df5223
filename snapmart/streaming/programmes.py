"""Maintain each programme's latest state from a stream of plan versions that may arrive out of order."""

from __future__ import annotations

from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators.latest import greatest_per_key
from snapmart.sources.logs import (
    LISTING_ORDER,
    PROGRAMME_FIELDS,
    explode_plan_programmes,
)
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.runner import arriving, start_stream
from snapmart.tables import PLAN_LOG, Table

# A programme's `sightings` count increases with every update, so the highest count identifies the latest row.
CURRENT_PROGRAMMES = UpsertTable(
    Table(
        "stream_current_programmes",
        {
            "wp_id": "bigint",
            **dict.fromkeys(PROGRAMME_FIELDS, "string"),
            "update_ts": "timestamp_ntz",
            "sightings": "bigint",
        },
    ),
    keys=("wp_id",),
    order=("sightings",),
)


def start_current_programmes(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each programme's latest listing and listing count in `CURRENT_PROGRAMMES`."""
    listings = explode_plan_programmes(
        arriving(warehouse.spark, inbox, PLAN_LOG), *PROGRAMME_FIELDS
    )
    valid_listings = listings.filter(col("wp_id").isNotNull()).select(
        "wp_id", *LISTING_ORDER
    )
    latest_listings = greatest_per_key(valid_listings, ["wp_id"], sightings=count("*"))
    return start_stream(
        warehouse,
        "stream_current_programmes",
        latest_listings,
        CURRENT_PROGRAMMES.upsert,
        every,
    )
