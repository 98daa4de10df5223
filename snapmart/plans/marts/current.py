"""Current-state marts with one row per plan or programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get, lit, nullif

from snapmart.functions.json_text import integer
from snapmart.functions.measures import (
    has_invalid_credit_load,
    is_approved,
    is_verified,
)
from snapmart.operators.latest import latest_per_key
from snapmart.operators.unnest import ensure_struct_array, with_column_evaluated_once
from snapmart.plans.marts.counting import count_distinct_programmes
from snapmart.plans.marts.inputs import MartInputs
from snapmart.sources.logs import (
    get_plan_programme_pairs,
    explode_plan_programmes,
    get_programme_states,
    explode_unit_editors,
)
from snapmart.sources.warehouse import Warehouse, publish_table, read_table
from snapmart.tables import DETAIL_LOG, MISSING_SENTINEL, PLAN_LOG, Table

PROGRAMME_MART = Table(
    "cdm_programmes",
    {
        "wp_id": "bigint",
        "discipline_code": "string",
        "title": "string",
        "status": "string",
        "update_ts": "timestamp_ntz",
        "approved": "boolean",
        "annotated": "boolean",
        "plans": "bigint",
        "units": "bigint",
        "editors": "bigint",
        "unit_id": "bigint",
    },
    unique=("wp_id",),
)
PLAN_MART = Table(
    "cdm_plans",
    {
        "plan_id": "bigint",
        "ap_isu_id": "bigint",
        "on_check": "string",
        "laboriousness": "int",
        "year": "int",
        "qualification": "string",
        "verified": "boolean",
        "wrong_load": "boolean",
        "programmes": "bigint",
        "approved": "bigint",
        "annotated": "bigint",
    },
    unique=("plan_id",),
)
CURRENT_PLANS = Table(
    "cdm_current_plans",
    {**PLAN_LOG.columns, "versions": "bigint", "first_ts": "timestamp_ntz"},
)


def build_programme_mart(inputs: MartInputs) -> DataFrame:
    """Build one row per programme from its latest listing, with its current plan, unit and editor counts."""
    latest_df = get_programme_states(inputs.plan_log, "discipline_code", "title")
    plan_counts_df = (
        get_plan_programme_pairs(inputs.plans)
        .groupBy("wp_id")
        .agg(count("*").alias("plans"))
    )
    unit_stats_df = (
        explode_unit_editors(inputs.units, keep_empty=True)
        .groupBy("wp_id")
        .agg(
            count_distinct("unit_id").alias("units"),
            count_distinct("editor_id").alias("editors"),
            F.min("unit_id").alias("unit_id"),
        )
    )
    return (
        latest_df.withColumn("approved", is_approved())
        .join(plan_counts_df, "wp_id", "left")
        .join(unit_stats_df, "wp_id", "left")
        .fillna(0, ["plans", "units", "editors"])
        .select(*PROGRAMME_MART.columns)
    )


def build_plan_mart(inputs: MartInputs) -> DataFrame:
    """Build one row per plan in either the plan log or the detail log, with its latest details and programme counts."""
    first_level = get(
        ensure_struct_array(
            inputs.details, "academic_plan_in_field_of_study", ["year", "qualification"]
        ),
        0,
    )
    details_df = (
        with_column_evaluated_once(inputs.details, "level", first_level)
        .select(
            col("id").alias("plan_id"),
            *(
                nullif(
                    name, lit(MISSING_SENTINEL).cast(DETAIL_LOG.columns[name])
                ).alias(name)
                for name in ("ap_isu_id", "on_check", "laboriousness")
            ),
            integer(col("level.year"), "int").alias("year"),
            "level.qualification",
        )
        .withColumns(
            {"verified": is_verified(), "wrong_load": has_invalid_credit_load()}
        )
    )
    listings_df = explode_plan_programmes(
        inputs.plans, "status", "description", keep_empty=True
    )
    counts_df = count_distinct_programmes(listings_df, "plan_id")
    return details_df.join(counts_df, "plan_id", "full").fillna(
        0, ["programmes", "approved", "annotated"]
    )


def build_current_plans(plan_log_df: DataFrame) -> DataFrame:
    """Return the latest row for each plan, with its version count and earliest timestamp."""
    return latest_per_key(
        plan_log_df, "id", versions=count("*"), first_ts=F.min("update_ts")
    )


def programme_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart of current programmes with their state, annotation flag, unit, editors and plans."""
    return publish_table(
        Warehouse(spark),
        PROGRAMME_MART,
        build_programme_mart(MartInputs(spark, folder)),
    )


def plan_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart of current plans with their review state, credit-load check and programme counts."""
    return publish_table(
        Warehouse(spark), PLAN_MART, build_plan_mart(MartInputs(spark, folder))
    )


def current_plan_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest stored version of every plan."""
    return publish_table(
        Warehouse(spark),
        CURRENT_PLANS,
        build_current_plans(read_table(spark, folder, PLAN_LOG)),
    )
