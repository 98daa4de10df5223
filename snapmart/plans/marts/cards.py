"""The dashboard's four cards.

The `*_card` functions compute a card from plan rows or programme listings, which can come
from the detail tables or directly from the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, try_divide

from snapmart.functions.clock import GRAINS, explode_time_labels
from snapmart.functions.measures import (
    REPORT_YEAR,
    has_invalid_credit_load,
    is_annotated,
    is_approved,
    is_verified,
)
from snapmart.operators.cumulative import running_totals
from snapmart.operators.latest import latest_per_key
from snapmart.plans.detail.builders import build_plans, is_state_code
from snapmart.sources.logs import explode_plan_programmes
from snapmart.sources.warehouse import read_table
from snapmart.tables import DETAIL_LOG, PLAN_LOG


def _compute_plan_share(
    plans_df: DataFrame, year: int, count_column: str, condition: Column
) -> DataFrame:
    totals_df = plans_df.filter(col("year") == year).agg(
        count("*").alias("plan_rows"), count_if(condition).alias(count_column)
    )
    return totals_df.withColumn("ratio", try_divide(count_column, "plan_rows"))


def _compute_trend(
    listings_df: DataFrame,
    condition: Column,
    grains: Sequence[str],
    total_column: str,
    count_column: str,
    share_column: str,
) -> DataFrame:
    """Bucket programmes by their latest listing's timestamp and compute cumulative shares for all grains at once."""
    latest_df = latest_per_key(listings_df, "wp_id", untimed_wins=True)
    bucketed_df = latest_df.select(
        condition.alias("counts"), explode_time_labels(col("update_ts"), grains)
    )
    totals_df = running_totals(
        bucketed_df,
        ["grain"],
        "time_interval",
        **{total_column: count("*"), count_column: count_if("counts")},
    )
    return totals_df.withColumn(
        share_column, col(count_column) / col(total_column)
    ).orderBy("grain", asc_nulls_last("time_interval"))


def verified_card(plans_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count a year's total and verified plan rows. The ratio is null if the year has no rows."""
    return _compute_plan_share(plans_df, year, "verified", is_verified())


def verified_by_year(plans_df: DataFrame) -> DataFrame:
    """Return the `verified_card` counts grouped by year, including the null year."""
    return plans_df.groupBy("year").agg(
        count("*").alias("plan_rows"), count_if(is_verified()).alias("verified")
    )


def wrong_load_card(plans_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count a year's plan rows and those with an invalid credit load. The ratio is null if the year has no rows."""
    return _compute_plan_share(plans_df, year, "wrong", has_invalid_credit_load())


def approved_trend_card(
    listings_df: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the cumulative approved share from listings with `wp_id`, `update_ts` and `status`.

    Listings without a state are dropped before the latest is selected, so this card may count
    fewer programmes than the annotation card.
    """
    with_status_df = listings_df.filter(is_state_code()).select(
        "wp_id", "update_ts", "status"
    )
    return _compute_trend(
        with_status_df,
        is_approved(),
        grains,
        "total_count_disc",
        "count_ac_status",
        "ac_status_share",
    )


def annotation_trend_card(
    listings_df: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the cumulative annotated share from listings with `wp_id`, `update_ts` and `description`."""
    flagged_df = listings_df.select(
        "wp_id", "update_ts", is_annotated().alias("annotated")
    )
    output_columns = (
        "total_count_annotations",
        "count_completed_annotations",
        "annotation_share",
    )
    return _compute_trend(flagged_df, col("annotated"), grains, *output_columns)


def verified_plan_share(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the share of the year's plans that are verified, counting every stored version."""
    return verified_card(build_plans(read_table(spark, folder, DETAIL_LOG)), year)


def wrong_credit_load_share(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the number and share of the year's plans whose credit load is invalid for their level."""
    return wrong_load_card(build_plans(read_table(spark, folder, DETAIL_LOG)), year)


def approved_share_trend(
    spark: SparkSession, folder: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the cumulative share of approved programmes by the minute, hour, day or week of their last update."""
    return approved_trend_card(
        explode_plan_programmes(read_table(spark, folder, PLAN_LOG), "status"), grains
    )


def annotation_share_trend(
    spark: SparkSession, folder: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the cumulative share of annotated programmes by the minute, hour, day or week of their last update."""
    return annotation_trend_card(
        explode_plan_programmes(read_table(spark, folder, PLAN_LOG), "description"),
        grains,
    )
