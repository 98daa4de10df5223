"""Plan and programme aggregation helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from snapmart.functions.measures import REPORT_YEAR, is_annotated, is_approved
from snapmart.operators.overlap import match_by_max_overlap
from snapmart.plans.marts.inputs import MartInputs
from snapmart.sources.logs import (
    explode_detail_levels,
    get_plan_programme_pairs,
    explode_plan_programmes,
    get_unit_programme_pairs,
)

# Sliced reports cover the current academic year and the next.
REPORT_YEARS = (REPORT_YEAR, REPORT_YEAR + 1)


def count_distinct_programmes(listings_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count the distinct programmes per group, and those that are approved or annotated in at least one listing."""
    has_id = col("wp_id").isNotNull()
    return (
        listings_df.groupBy(*group_columns, "wp_id")
        .agg(
            bool_or(is_approved()).alias("approved"),
            bool_or(is_annotated()).alias("annotated"),
        )
        .groupBy(*group_columns)
        .agg(
            count("wp_id").alias("programmes"),
            *(
                count_if(has_id & col(flag)).alias(flag)
                for flag in ("approved", "annotated")
            ),
        )
    )


def get_listings_by_level(inputs: MartInputs, years: Sequence[int]) -> DataFrame:
    """Return each current plan's listings once per `year` and `qualification` of that plan.

    Both logs are deduplicated to one row per plan before the join.
    """
    levels_df = explode_detail_levels(inputs.details).filter(col("year").isin(*years))
    listings_df = explode_plan_programmes(inputs.plans, "status", "description")
    return listings_df.filter(col("wp_id").isNotNull()).join(
        levels_df.select("plan_id", "year", "qualification").distinct(), "plan_id"
    )


def get_lead_units(inputs: MartInputs) -> DataFrame:
    """Map each `plan_id` to the `unit_id` that has the largest number of its current programmes, if any.

    The source data has no plan owner, so the lead unit is used as a proxy.
    """
    plan_programmes_df = get_plan_programme_pairs(inputs.plans)
    unit_programmes_df = get_unit_programme_pairs(inputs.units)
    return match_by_max_overlap(
        plan_programmes_df, unit_programmes_df, "plan_id", "unit_id", "wp_id"
    )
