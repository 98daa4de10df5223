"""Reports on programme review status transitions and approval lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, median, when

from snapmart.functions.clock import days_between
from snapmart.functions.measures import is_approved
from snapmart.operators.joins import salted_join
from snapmart.operators.timeline import along_timeline, lag_value
from snapmart.sources.logs import get_current_unit_programmes
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import read_table
from snapmart.tables import PROGRAMME_LOG, UNIT_LOG


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between each pair of review statuses, with the mean and max days spent in the prior status."""
    statuses_df = (
        read_table(spark, folder, PROGRAMME_LOG)
        .dropna(subset=["id", "status", "update_ts"])
        .groupBy("id", "update_ts")
        .agg(F.max("status").alias("status"))
    )
    status_changes_df = along_timeline(
        statuses_df, ["id"], "update_ts", before=lag_value("status")
    ).filter(~col("status").eqNullSafe(col("before")))
    transitions_df = along_timeline(
        status_changes_df, ["id"], "update_ts", since=lag_value("update_ts")
    ).filter(col("since").isNotNull())
    days_in_status = days_between(col("since"), col("update_ts"))
    return transitions_df.groupBy(
        col("before").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("id").alias("programmes"),
        avg(days_in_status).alias("mean_days"),
        F.max(days_in_status).alias("max_days"),
    )


def approval_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the days from a programme's first capture to its first approval, by unit.

    An exact median is safe here: a unit's programmes come from a single row of the unit log, so
    no group is larger than a value that has already fit in one task's memory.
    """
    first_approval_ts = F.min(when(is_approved(), col("update_ts")))
    lead_times_df = (
        read_table(spark, folder, PROGRAMME_LOG)
        .filter(col("update_ts").isNotNull())
        .groupBy(col("id").alias("wp_id"))
        .agg(days_between(F.min("update_ts"), first_approval_ts).alias("days"))
    )
    unit_programmes_df = materialise(
        get_current_unit_programmes(read_table(spark, folder, UNIT_LOG))
    )
    return (
        salted_join(unit_programmes_df, lead_times_df, ["wp_id"])
        .groupBy("unit_id")
        .agg(
            count("*").alias("programmes"),
            count("days").alias("approved"),
            median("days").alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )
