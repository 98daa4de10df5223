"""Point-in-time reports on the warehouse.

The dashboard's trends date each programme by its last update, so historical values shift as
programmes change. These reports count the versions that were actually in effect at the time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, trunc

from snapmart.functions.measures import (
    REPORT_YEAR,
    has_invalid_credit_load,
    is_annotated,
    is_approved,
    is_verified,
    share_columns,
)
from snapmart.operators.cumulative import forward_fill_periods, compute_as_of_totals
from snapmart.operators.latest import latest_per_key
from snapmart.operators.timeline import as_of
from snapmart.sources.logs import explode_detail_levels
from snapmart.sources.warehouse import read_table
from snapmart.tables import DETAIL_LOG, PLAN_LOG, PROGRAMME_LOG


def plan_cards_as_of(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute both plan cards as of each month end, using only the version of each plan then in effect.

    A version with a null timestamp applies from the first month until a timestamped one supersedes it.
    """
    month = trunc(col("update_ts").cast("date"), "month")
    month_end_versions = latest_per_key(
        read_table(spark, folder, DETAIL_LOG).withColumn("month", month), "id", "month"
    )
    is_report_year = col("year").eqNullSafe(year)
    states = (
        explode_detail_levels(month_end_versions, keep_empty=True)
        .groupBy("plan_id", "month")
        .agg(
            count_if(is_report_year).alias("plan_rows"),
            count_if(is_report_year & is_verified()).alias("verified"),
            count_if(is_report_year & has_invalid_credit_load()).alias("wrong"),
        )
    )
    cards = compute_as_of_totals(
        states, "plan_id", "month", ["plan_rows", "verified", "wrong"]
    )
    return cards.withColumns(share_columns("plan_rows", "verified", "wrong"))


def daily_shares_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares of approved and annotated programmes as of the end of each day."""
    versions = (
        read_table(spark, folder, PROGRAMME_LOG)
        .filter(col("id").isNotNull() & col("update_ts").isNotNull())
        .select("id", "update_ts", "status", is_annotated().alias("filled"))
        .withColumn("day", col("update_ts").cast("date"))
    )
    states = latest_per_key(versions, "id", "day").withColumns(
        {
            "programmes": lit(1),
            "approved": is_approved().cast("int"),
            "annotated": col("filled").cast("int"),
        }
    )
    sparse_totals = compute_as_of_totals(
        states, "id", "day", ["programmes", "approved", "annotated"]
    )
    daily_totals = forward_fill_periods(sparse_totals, [], "day", timedelta(days=1))
    return daily_totals.withColumns(
        share_columns("programmes", "approved", "annotated")
    )


def plan_versions_with_detail_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each plan version to the review state and credit load in effect when it was captured."""
    details = read_table(spark, folder, DETAIL_LOG).drop(
        "academic_plan_in_field_of_study"
    )
    return as_of(
        read_table(spark, folder, PLAN_LOG),
        details,
        ["id"],
        "update_ts",
        state_moment="detail_ts",
    )
