"""Cumulative shares of approved and annotated programmes, per unit, level, field and editor.

The `*_trends` functions compute several grains in one pass, with `grain` and `time_interval` columns.
The report functions take a single grain (default: week) and rename `time_interval` to that grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from snapmart.functions.clock import explode_time_labels
from snapmart.functions.measures import (
    has_study_field,
    is_annotated,
    is_approved,
    share_columns,
)
from snapmart.operators.cumulative import running_totals
from snapmart.operators.joins import salted_join
from snapmart.operators.latest import latest_per_key
from snapmart.plans.detail.builders import build_programme_editors
from snapmart.plans.marts.counting import (
    REPORT_YEARS,
    get_lead_units,
    get_listings_by_level,
)
from snapmart.plans.marts.inputs import MartInputs
from snapmart.sources.logs import (
    explode_detail_levels,
    explode_plan_programmes,
    get_programme_states,
    explode_unit_programmes,
)

_COUNT_COLUMNS = ("programmes", "approved", "annotated")


def _to_count_increments(states: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert each programme's state to count increments effective from its `update_ts`."""
    return states.select(
        *passthrough_columns,
        "update_ts",
        lit(1).alias("programmes"),
        is_approved().cast("int").alias("approved"),
        col("annotated").cast("int"),
    )


def _add_time_labels(counts: DataFrame, grains: Sequence[str]) -> DataFrame:
    return counts.select("*", explode_time_labels(col("update_ts"), grains))


def _compute_running_totals(counts: DataFrame, *group_columns: str) -> DataFrame:
    totals = running_totals(
        counts,
        [*group_columns, "grain"],
        "time_interval",
        **{name: F.sum(name) for name in _COUNT_COLUMNS},
    )
    return totals.withColumns(share_columns(*_COUNT_COLUMNS))


def _build_listing_trends(
    listings: DataFrame, grains: Sequence[str], *group_columns: str
) -> DataFrame:
    """Compute running totals from the latest listing of each programme in each group."""
    flagged = listings.select(
        *group_columns,
        "wp_id",
        "update_ts",
        "status",
        is_annotated().alias("annotated"),
    )
    latest = latest_per_key(
        flagged.filter(col("wp_id").isNotNull()), *group_columns, "wp_id"
    )
    return _compute_running_totals(
        _add_time_labels(_to_count_increments(latest, *group_columns), grains),
        *group_columns,
    )


def _get_states_with_codes(plan_log: DataFrame) -> DataFrame:
    """Return each programme's latest state and `discipline_code` without parsing titles."""
    fields = ("status", "description", "discipline_code")
    listings = explode_plan_programmes(plan_log, *fields).filter(
        col("wp_id").isNotNull()
    )
    states = latest_per_key(listings.select("wp_id", "update_ts", *fields), "wp_id")
    return states.withColumn("annotated", is_annotated())


def build_unit_trends(
    inputs: MartInputs, states: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Build unit trends, pre-aggregating by discipline code and period to avoid join fan-out on common codes."""
    counts_by_code = (
        _add_time_labels(_to_count_increments(states, "discipline_code"), grains)
        .groupBy("discipline_code", "grain", "time_interval")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    unit_codes = (
        explode_unit_programmes(inputs.units, "discipline_code")
        .select("unit_id", "discipline_code")
        .distinct()
    )
    return _compute_running_totals(
        salted_join(
            inputs.scratch.save(unit_codes),
            counts_by_code,
            ["discipline_code"],
            "right",
        ),
        "unit_id",
    )


def build_level_trends(
    inputs: MartInputs, years: Sequence[int], grains: Sequence[str]
) -> DataFrame:
    return _build_listing_trends(
        get_listings_by_level(inputs, years), grains, "year", "qualification"
    )


def build_study_field_trends(inputs: MartInputs, grains: Sequence[str]) -> DataFrame:
    plans = explode_detail_levels(inputs.details).filter(
        has_study_field() & col("year").isNotNull()
    )
    listings = explode_plan_programmes(inputs.plans, "status", "description")
    study_field_listings = listings.join(
        plans.select("plan_id", "ap_isu_id", "year").distinct(), "plan_id"
    )
    return _build_listing_trends(study_field_listings, grains, "ap_isu_id", "year")


def build_lead_unit_trends(
    inputs: MartInputs, lead_units: DataFrame, grains: Sequence[str]
) -> DataFrame:
    listings = explode_plan_programmes(inputs.plans, "status", "description")
    return _build_listing_trends(
        listings.join(lead_units, "plan_id", "left"), grains, "unit_id"
    )


def build_editor_trends(
    inputs: MartInputs, states: DataFrame, grains: Sequence[str]
) -> DataFrame:
    counts = _to_count_increments(states, "wp_id")
    assignments = inputs.scratch.save(build_programme_editors(inputs.unit_log))
    return _compute_running_totals(
        _add_time_labels(salted_join(assignments, counts, ["wp_id"]), grains),
        "editor_id",
    )


def _rename_interval_to_grain(grain: str, trend: DataFrame) -> DataFrame:
    return trend.drop("grain").withColumnRenamed("time_interval", grain)


def unit_share_trend(
    spark: SparkSession, folder: str, grain: str = "week"
) -> DataFrame:
    """Return the trend per unit, joining programmes on discipline code; unmatched ones have a null `unit_id`."""
    inputs = MartInputs(spark, folder)
    return _rename_interval_to_grain(
        grain,
        build_unit_trends(inputs, _get_states_with_codes(inputs.plan_log), [grain]),
    )


def level_share_trend(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = REPORT_YEARS,
    grain: str = "week",
) -> DataFrame:
    """Return the trend per education level and academic year for programmes in current plans."""
    return _rename_interval_to_grain(
        grain, build_level_trends(MartInputs(spark, folder), years, [grain])
    )


def study_field_share_trend(
    spark: SparkSession, folder: str, grain: str = "week"
) -> DataFrame:
    """Return the trend per field of study and year for programmes in current plans."""
    return _rename_interval_to_grain(
        grain, build_study_field_trends(MartInputs(spark, folder), [grain])
    )


def lead_unit_share_trend(
    spark: SparkSession, folder: str, grain: str = "week"
) -> DataFrame:
    """Return the trend per lead unit for programmes in current plans; `unit_id` is null if there is no lead unit."""
    inputs = MartInputs(spark, folder)
    inputs.plans = inputs.scratch.save(inputs.plans)
    return _rename_interval_to_grain(
        grain, build_lead_unit_trends(inputs, get_lead_units(inputs), [grain])
    )


def editor_share_trend(
    spark: SparkSession, folder: str, grain: str = "week"
) -> DataFrame:
    """Return the trend per editor for all programmes ever assigned to them."""
    inputs = MartInputs(spark, folder)
    return _rename_interval_to_grain(
        grain,
        build_editor_trends(inputs, get_programme_states(inputs.plan_log), [grain]),
    )
