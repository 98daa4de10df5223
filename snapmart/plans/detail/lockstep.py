"""Match programmes and fields of study by their position in a plan's two arrays.

This is how a SQL database evaluates two set-returning functions in one select list, and it drops
every programme beyond the last field of study. These reports reproduce the position-matched result,
so that a bridge table loaded that way can be reconciled with the complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from snapmart.functions.json_text import parse_array, integer
from snapmart.operators.joins import many_to_many_join
from snapmart.operators.unnest import unnest_zipped
from snapmart.sources.logs import explode_plan_study_fields
from snapmart.sources.warehouse import read_table
from snapmart.tables import PLAN_LOG


def _unnest_by_position(plan_log: DataFrame) -> DataFrame:
    return unnest_zipped(
        plan_log.withColumnRenamed("id", "plan_id"),
        programme=parse_array("wp_in_academic_plan", ["id"])["id"],
        study_field=parse_array("academic_plan_in_field_of_study", ["ap_isu_id"])[
            "ap_isu_id"
        ],
    ).withColumns(
        {"wp_id": integer(col("programme")), "up_id": integer(col("study_field"))}
    )


def lockstep_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Unnest each plan version's programmes and fields of study by position, null-padding the shorter array."""
    return _unnest_by_position(read_table(spark, folder, PLAN_LOG)).select(
        "plan_id", "update_ts", "position", "wp_id", "up_id"
    )


def lockstep_programme_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links in the position-matched bridge table, which cross-joins the versions of each plan.

    A plan with n versions produces n squared links. Both sides are pre-aggregated and their counts
    multiplied, so those links are never materialised.
    """
    plan_log = read_table(spark, folder, PLAN_LOG)
    programme_counts = (
        _unnest_by_position(plan_log)
        .filter(col("study_field").isNotNull() & col("wp_id").isNotNull())
        .groupBy("plan_id", "wp_id")
        .agg(count("*").alias("listings"))
    )
    study_field_counts = (
        explode_plan_study_fields(plan_log)
        .groupBy("plan_id", "up_id")
        .agg(count("*").alias("mentions"))
    )
    return (
        many_to_many_join(programme_counts, study_field_counts, ["plan_id"])
        .groupBy("wp_id", "up_id")
        .agg(F.sum(col("listings") * col("mentions")).alias("copies"))
    )
