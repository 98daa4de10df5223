"""Approximate distinct discipline counts over any range of months, using stored monthly HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from snapmart.operators.unnest import unnest
from snapmart.sources.warehouse import Warehouse, publish_table, read_table
from snapmart.tables import PLAN_LOG, Table

MONTHLY_SKETCHES = Table(
    "cdm_discipline_sketches",
    {"month": "date", "entries": "bigint", "sketch": "binary"},
)

# 2^14 registers: about 16 KB per sketch at most, with a standard error of about 0.8 percent.
_SKETCH_PRECISION = 14


def build_monthly_sketches(plan_log: DataFrame) -> DataFrame:
    """Aggregate each month's discipline codes into an entry count and a HyperLogLog sketch.

    Codes are hashed first because the sketch ignores empty strings.
    """
    timestamped_log = plan_log.filter(col("update_ts").isNotNull())
    code = col("element.discipline_code")
    return (
        unnest(timestamped_log, "wp_in_academic_plan", ["discipline_code"])
        .filter(code.isNotNull())
        .groupBy(trunc(col("update_ts").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg(xxhash64(code), _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_disciplines_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates per month, per quarter and for `all`. A month may have multiple sketches."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy-'Q'Q"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("disciplines"),
        )
    )


def approx_distinct_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct disciplines per month, per quarter and overall."""
    sketches = build_monthly_sketches(read_table(spark, folder, PLAN_LOG))
    return estimate_disciplines_per_period(
        publish_table(Warehouse(spark), MONTHLY_SKETCHES, sketches)
    )
