"""Metrics for capture volume, update frequency and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from snapmart.functions.clock import seconds_between
from snapmart.operators.timeline import along_timeline, lag_value
from snapmart.sources.logs import read_version_keys, explode_plan_programmes
from snapmart.sources.warehouse import read_table
from snapmart.tables import PLAN_LOG

GAP_PERCENTILES = (25, 50, 90, 99)

# A programme with at least this share of all listings is reported as dominant.
DOMINANT_SHARE = 0.003


def capture_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of versions, distinct ids and new ids, and the maximum versions per id, by log and day."""
    day = col("update_ts").cast("date").alias("day")
    counts_by_id = (
        read_version_keys(spark, folder).groupBy("table_name", "id", day).count()
    )
    has_id = col("id").isNotNull()
    return (
        counts_by_id.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("table_name", "id"))
        )
        .groupBy("table_name", "day")
        .agg(
            F.sum("count").alias("versions"),
            count("id").alias("ids"),
            count_if(has_id & col("day").eqNullSafe(col("first_day"))).alias("new_ids"),
            F.max(when(has_id, col("count")).otherwise(0)).alias("top_id_versions"),
        )
    )


def approx_version_gap_quantiles(
    spark: SparkSession, folder: str, percentiles: Sequence[int] = GAP_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the time between an id's versions in each log, to help set the source polling interval.

    Each estimate is an observed gap with a rank error of at most 0.01 percent.
    """
    versions = read_version_keys(spark, folder).dropna().distinct()
    gaps = along_timeline(
        versions, ["table_name", "id"], "update_ts", before=lag_value("update_ts")
    )
    gap_seconds = seconds_between(col("before"), col("update_ts"))
    estimates = percentile_approx(
        gap_seconds, [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        gaps.filter(col("before").isNotNull())
        .groupBy("table_name")
        .agg(
            count("*").alias("gaps"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "table_name",
            "gaps",
            explode("estimates").alias("percentile", "gap_seconds"),
        )
        .select("table_name", "percentile", "gaps", "gap_seconds")
    )


def approx_frequent_programmes(
    spark: SparkSession, folder: str, share: float = DOMINANT_SHARE
) -> DataFrame:
    """Find the heavy-hitter programmes that cause data skew when loading the plan log.

    The counts are exact. Parsing the log costs far more than shuffling one partial count per
    id, and a sketch would need a second parse to filter out false positives.
    """
    listings = explode_plan_programmes(read_table(spark, folder, PLAN_LOG)).filter(
        col("wp_id").isNotNull()
    )
    counts = listings.groupBy("wp_id").agg(count("*").alias("entries"))
    with_total = counts.withColumn("total", counts.agg(F.sum("entries")).scalar())
    return with_total.filter(col("entries") >= share * col("total"))
