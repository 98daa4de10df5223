"""Transformations that build the six detail tables from the staging logs.

Each accepts any subset of log rows, raw or already parsed. The nightly load passes every version,
so a plan's previous states and a programme's former editors are retained; pass
`latest_per_key(log, key)` for the current state only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, length, row_number

from snapmart.functions.measures import state_name
from snapmart.operators.constraints import length_violation
from snapmart.operators.crowding import crowded_join_keys
from snapmart.operators.joins import many_to_many_join, salted_join
from snapmart.operators.latest import latest_per_key
from snapmart.sources.logs import (
    explode_detail_levels,
    explode_plan_programmes,
    explode_plan_study_fields,
    explode_unit_editors,
    explode_unit_programmes,
)
from snapmart.tables import EDITOR_FIELDS, PLANS, PROGRAMMES, STATES


def get_latest_editors(unit_log: DataFrame) -> DataFrame:
    """Return the latest record for each editor in the unit log, with its `update_ts`."""
    occurrences = explode_unit_editors(unit_log, *EDITOR_FIELDS).filter(
        col("editor_id").isNotNull()
    )
    return latest_per_key(
        occurrences.select(col("editor_id").alias("id"), *EDITOR_FIELDS, "update_ts"),
        "id",
    )


def is_state_code(status: Column | str = "status") -> Column:
    """Check whether a status is within the length limit for a state code; null if the status is null."""
    return length(status) <= STATES.max_lengths["cop_state"]


def build_states(listings: DataFrame) -> DataFrame:
    """Assign a name and an id, in code order, to each distinct `status` that is a state code or null.

    The id window runs in a single task, but only over the distinct two-character codes.
    """
    codes = (
        listings.filter(col("status").isNull() | is_state_code())
        .select("status")
        .distinct()
    )
    return codes.select(
        row_number().over(Window.orderBy(asc_nulls_last("status"))).alias("id"),
        col("status").alias("cop_state"),
        state_name(col("status")).alias("state_name"),
    )


def build_plans(detail_log: DataFrame) -> DataFrame:
    """Return one row per year and qualification of each detail version, dropping rows over a length limit."""
    valid_rows = explode_detail_levels(detail_log).filter(
        length_violation(PLANS.max_lengths).isNull()
    )
    return valid_rows.withColumnRenamed("ap_isu_id", "app_isu_id").select(
        *PLANS.columns
    )


def extract_plan_listings(plan_log: DataFrame) -> DataFrame:
    """Return one row per programme listing in each plan version, without deduplicating."""
    return explode_plan_programmes(
        plan_log, "discipline_code", "description", "status"
    ).select(
        "wp_id",
        "discipline_code",
        "status",
        col("description").alias("wp_description"),
        "update_ts",
    )


def extract_unit_listings(unit_log: DataFrame) -> DataFrame:
    """Return the distinct titles and units that each discipline code is listed under."""
    listings = explode_unit_programmes(unit_log, "discipline_code", "title").filter(
        col("discipline_code").isNotNull()
    )
    return listings.select(
        "discipline_code", col("title").alias("wp_title"), "unit_id"
    ).distinct()


def join_on_discipline_code(
    plan_listings: DataFrame, unit_listings: DataFrame, how: str
) -> DataFrame:
    """Join deduplicated plan listings to unit listings, distributing codes that are skewed on either side.

    For all other codes, one shuffle serves both the deduplication and the join. Their output is
    clustered by code, so repeated strings compress well when stored or shuffled again.
    """
    join_keys = ["discipline_code"]
    is_skewed = crowded_join_keys(plan_listings, unit_listings, join_keys)
    non_skewed_rows = (
        plan_listings.filter(~is_skewed)
        .repartition(*join_keys)
        .distinct()
        .join(unit_listings.filter(~is_skewed), join_keys, how)
    )
    skewed_rows = many_to_many_join(
        plan_listings.filter(is_skewed).distinct(),
        unit_listings.filter(is_skewed),
        join_keys,
        how,
        spread_by=["wp_id", "update_ts"],
    )
    return non_skewed_rows.sortWithinPartitions(*join_keys).unionByName(skewed_rows)


def build_programmes(
    plan_log: DataFrame, unit_log: DataFrame, states: DataFrame
) -> DataFrame:
    """Left-join each programme listed in a plan to every unit that lists its discipline code.

    Both sides are deduplicated first, so the join output is already distinct and the layer's
    largest table is written without another shuffle.
    """
    state_ids = states.select(
        col("cop_state").alias("status"), col("id").alias("wp_status")
    )
    with_state_ids = salted_join(
        extract_plan_listings(plan_log),
        state_ids,
        ["status"],
        "left",
        spread_by=["wp_id", "update_ts"],
    )
    joined = join_on_discipline_code(
        with_state_ids.drop("status"), extract_unit_listings(unit_log), "left"
    )
    return joined.select(*PROGRAMMES.columns)


def build_programme_editors(unit_log: DataFrame) -> DataFrame:
    """Return the distinct (programme, editor) pairs."""
    return (
        explode_unit_editors(unit_log).select("wp_id", "editor_id").dropna().distinct()
    )


def build_programme_plans(plan_log: DataFrame) -> DataFrame:
    """Return the distinct (programme, field of study) pairs that appear in the same plan version."""
    return (
        explode_plan_programmes(explode_plan_study_fields(plan_log))
        .select("wp_id", "up_id")
        .dropna()
        .distinct()
    )
