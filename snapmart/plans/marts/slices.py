"""Dashboard measures by education level, academic year, field of study, unit and editor.

Unlike the dashboard cards, these count only the latest version of each plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from snapmart.functions.measures import (
    REPORT_YEAR,
    has_study_field,
    has_invalid_credit_load,
    is_approved,
    is_verified,
    share_columns,
)
from snapmart.operators.joins import salted_join
from snapmart.plans.detail.builders import build_programme_editors
from snapmart.plans.marts.counting import (
    REPORT_YEARS,
    count_distinct_programmes,
    get_lead_units,
    get_listings_by_level,
)
from snapmart.plans.marts.inputs import MartInputs
from snapmart.sources.logs import (
    explode_detail_levels,
    explode_plan_programmes,
    get_programme_states,
)

_DIMENSIONS = ("year", "qualification")
_GROUPING_SETS = {
    "year_level": _DIMENSIONS,
    "year": ("year",),
    "level": ("qualification",),
    "all": (),
}


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, setting dimensions outside that set to null."""
    grouping_structs = (
        struct(
            lit(name).alias("slice"),
            *(
                (col(dimension) if dimension in group_columns else lit(None)).alias(
                    dimension
                )
                for dimension in _DIMENSIONS
            ),
        )
        for name, group_columns in _GROUPING_SETS.items()
    )
    return df.select(
        inline(array(*grouping_structs)),
        *(name for name in df.columns if name not in _DIMENSIONS),
    )


def _build_plan_years(latest_details: DataFrame) -> DataFrame:
    """Return one row per plan and year, flagged `wrong` if the credit load is invalid for any level in that year."""
    return (
        explode_detail_levels(latest_details)
        .groupBy("plan_id", "ap_isu_id", "year")
        .agg(
            bool_or(is_verified()).alias("verified"),
            bool_or(has_invalid_credit_load()).alias("wrong"),
        )
    )


def _plan_count_aggregates() -> list[Column]:
    return [
        count("*").alias("plans"),
        count_if("verified").alias("verified"),
        count_if("wrong").alias("wrong"),
    ]


def aggregate_plans_by_level_and_year(
    inputs: MartInputs, years: Sequence[int]
) -> DataFrame:
    measures = {
        "plan_rows": lit(True),
        "verified": is_verified(),
        "wrong": has_invalid_credit_load(),
    }
    plan_rows = (
        explode_detail_levels(inputs.details)
        .filter(col("year").isin(*years))
        .select(
            *_DIMENSIONS,
            *(condition.alias(name) for name, condition in measures.items()),
        )
    )
    # Add a placeholder row so that the grand total is reported even for empty input.
    total_placeholder = inputs.spark.range(1).select(lit("all").alias("slice"))
    return (
        _expand_grouping_sets(plan_rows)
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("slice", *_DIMENSIONS)
        .agg(*(count_if(name).alias(name) for name in measures))
        .withColumns(share_columns("plan_rows", "verified", "wrong"))
    )


def aggregate_plans_by_lead_unit(
    inputs: MartInputs, lead_units: DataFrame, year: int
) -> DataFrame:
    plans = _build_plan_years(inputs.details).filter(col("year") == year)
    return (
        plans.join(lead_units, "plan_id", "left")
        .groupBy("unit_id")
        .agg(*_plan_count_aggregates())
        .withColumns(share_columns("plans", "verified", "wrong"))
    )


def aggregate_by_study_field(inputs: MartInputs) -> DataFrame:
    plans = _build_plan_years(inputs.details).filter(
        has_study_field() & col("year").isNotNull()
    )
    listings = explode_plan_programmes(inputs.plans, "status", "description")
    programme_counts = count_distinct_programmes(
        listings.join(plans, "plan_id"), "ap_isu_id", "year"
    )
    return (
        plans.groupBy("ap_isu_id", "year")
        .agg(*_plan_count_aggregates())
        .join(programme_counts, ["ap_isu_id", "year"], "left")
        .fillna(0, ["programmes", "approved", "annotated"])
        .withColumns(share_columns("programmes", "approved", "annotated"))
    )


def aggregate_programmes_by_level_and_year(
    inputs: MartInputs, years: Sequence[int]
) -> DataFrame:
    listings = get_listings_by_level(inputs, years)
    counts = count_distinct_programmes(
        _expand_grouping_sets(listings), "slice", *_DIMENSIONS
    )
    return counts.withColumns(share_columns("programmes", "approved", "annotated"))


def aggregate_programmes_by_editor(inputs: MartInputs, states: DataFrame) -> DataFrame:
    assignments = inputs.scratch.save(build_programme_editors(inputs.units))
    return (
        salted_join(assignments, states, ["wp_id"], "left")
        .groupBy("editor_id")
        .agg(
            count("*").alias("assigned"),
            count("annotated").alias("programmes"),
            count_if(is_approved()).alias("approved"),
            count_if("annotated").alias("annotated"),
        )
        .withColumns(share_columns("programmes", "approved", "annotated"))
    )


def plan_measures_by_level_and_year(
    spark: SparkSession, folder: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Report the verified and invalid-credit-load shares of plans by level and year, with subtotals and a grand total."""
    return aggregate_plans_by_level_and_year(MartInputs(spark, folder), years)


def plan_measures_by_lead_unit(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report the verified and invalid-credit-load shares of the year's plans by lead unit.

    A plan's lead unit is the one with the most programmes in that plan.
    """
    inputs = MartInputs(spark, folder)
    return aggregate_plans_by_lead_unit(inputs, get_lead_units(inputs), year)


def measures_by_study_field(spark: SparkSession, folder: str) -> DataFrame:
    """Report the underlying counts for all four dashboard measures per field of study and year."""
    return aggregate_by_study_field(MartInputs(spark, folder))


def programme_measures_by_level_and_year(
    spark: SparkSession, folder: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Report the approved and annotated shares of programmes by level and year.

    Each group counts distinct programmes, so the subtotals are not additive.
    """
    return aggregate_programmes_by_level_and_year(MartInputs(spark, folder), years)


def programme_measures_by_editor(spark: SparkSession, folder: str) -> DataFrame:
    """Report the approved and annotated shares of the programmes currently assigned to each editor."""
    inputs = MartInputs(spark, folder)
    return aggregate_programmes_by_editor(inputs, get_programme_states(inputs.plan_log))
