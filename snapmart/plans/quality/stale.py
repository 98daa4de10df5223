"""Detect stale programme copies embedded in plans, which make breakdowns by plan inconsistent with other breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, expr, struct, when

from snapmart.functions.fingerprint import fingerprint
from snapmart.functions.measures import is_approved
from snapmart.operators.joins import salted_join
from snapmart.sources.logs import (
    LISTING_ORDER,
    get_latest_listings,
    explode_plan_programmes,
    read_latest,
)
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import read_table
from snapmart.tables import PLAN_LOG

_LISTING_FIELDS = LISTING_ORDER[1:]


def stale_programme_copies(spark: SparkSession, folder: str) -> DataFrame:
    """List current plans whose copy of a programme differs from its latest listing, with the differing `fields`."""
    # Descriptions can be long, so they are compared by fingerprint.
    listing_struct = struct(
        *(
            fingerprint(name).alias(name) if name == "description" else name
            for name in _LISTING_FIELDS
        )
    )
    plan_programmes = explode_plan_programmes(
        read_latest(spark, folder, PLAN_LOG), *_LISTING_FIELDS
    )
    copies = materialise(
        plan_programmes.select(
            "plan_id",
            "wp_id",
            expr("update_ts AS plan_ts"),
            listing_struct.alias("copy"),
        )
    )
    latest_listings = get_latest_listings(read_table(spark, folder, PLAN_LOG)).select(
        "wp_id", col("update_ts").alias("current_ts"), listing_struct.alias("newest")
    )
    changed_fields = (
        when(expr(f"bool_or(NOT copy.{name} <=> newest.{name})"), name)
        for name in _LISTING_FIELDS
    )
    return (
        salted_join(copies, latest_listings, ["wp_id"], spread_by=["plan_id"])
        .filter(col("copy") != col("newest"))
        .groupBy("plan_id", "wp_id", "plan_ts", "current_ts")
        .agg(
            concat_ws(",", *changed_fields).alias("fields"),
            bool_or(is_approved("copy.status") != is_approved("newest.status")).alias(
                "approval_differs"
            ),
        )
    )
