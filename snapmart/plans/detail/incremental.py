"""Load the programme table incrementally from new log rows, instead of reloading it in full.

The table is a left join of plan listings with unit listings. Matched rows are never retracted,
so they are append-only: new plan listings are joined to all unit listings, and existing plan
listings to new unit listings. Only the unmatched rows, which may still match a later unit, are
rewritten. Both kinds of listing are stored unnested, so each batch's JSON is parsed only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from snapmart.operators.batches import distinct_days, quarter_batches
from snapmart.operators.joins import salted_join
from snapmart.plans.detail.builders import (
    join_on_discipline_code,
    extract_plan_listings,
    extract_unit_listings,
)
from snapmart.sources.scratch import ScratchDirectory
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import PLAN_LOG, UNIT_LOG, Table

JOB = "merge_programmes"

MATCHED = Table(
    "dds_wp_matched",
    {
        "wp_id": "bigint",
        "discipline_code": "string",
        "wp_title": "string",
        "status": "string",
        "unit_id": "bigint",
        "wp_description": "string",
        "update_ts": "timestamp_ntz",
    },
)
UNMATCHED = Table(
    "dds_wp_unmatched",
    {
        name: dtype
        for name, dtype in MATCHED.columns.items()
        if name not in ("wp_title", "unit_id")
    },
)
UNIT_LISTINGS = Table(
    "dds_unit_listings",
    {"discipline_code": "string", "wp_title": "string", "unit_id": "bigint"},
)

# Spark can skip Parquet files on a date filter but not on a timestamp_ntz one, hence the extra column.
PLAN_LISTINGS = Table("dds_plan_listings", {**UNMATCHED.columns, "day": "date"})
_NULL_TIMESTAMP_DAY = date(1970, 1, 1)


def _get_new_listings(plan_versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's distinct listings that are not yet stored, scanning only the days in the batch."""
    day = coalesce(col("update_ts").cast("date"), lit(_NULL_TIMESTAMP_DAY))
    same_day_listings = existing.filter(
        col("day").isin(distinct_days(day, plan_versions))
    )
    return (
        extract_plan_listings(plan_versions)
        .withColumn("day", day)
        .distinct()
        .subtract(same_day_listings)
    )


def merge_programmes(
    warehouse: Warehouse, batch: str, plan_versions: DataFrame, unit_versions: DataFrame
) -> None:
    """Merge a named batch of log rows into the programme table, skipping batches and rows already loaded."""
    if warehouse.has_finished(JOB, batch):
        return
    with warehouse.job(JOB, batch) as job:
        existing_plans = warehouse.read(PLAN_LISTINGS)
        existing_units = warehouse.read(UNIT_LISTINGS)
        units_write = job.append(
            UNIT_LISTINGS, extract_unit_listings(unit_versions).subtract(existing_units)
        )
        plans_write = job.append(
            PLAN_LISTINGS, _get_new_listings(plan_versions, existing_plans)
        )
        new_plans = plans_write.result()
        new_units = units_write.result()

        all_units = existing_units.unionByName(new_units)
        pending_listings = warehouse.read(UNMATCHED).union(UNMATCHED.conform(new_plans))
        all_codes = all_units.select("discipline_code").distinct()
        job.replace(
            UNMATCHED,
            salted_join(
                pending_listings,
                all_codes,
                ["discipline_code"],
                "left_anti",
                ["wp_id", "update_ts"],
            ),
        )
        job.append(MATCHED, join_on_discipline_code(new_plans, all_units, "inner"))
        new_codes = new_units.select("discipline_code").distinct()
        affected_plans = salted_join(
            existing_plans,
            new_codes,
            ["discipline_code"],
            "left_semi",
            ["wp_id", "update_ts"],
        )
        job.append(
            MATCHED,
            join_on_discipline_code(job.share(affected_plans), new_units, "inner"),
        )


def read_programmes(warehouse: Warehouse) -> DataFrame:
    """Read the programme table, which equals a full load of all batches merged so far."""
    return warehouse.read(MATCHED).unionByName(
        warehouse.read(UNMATCHED), allowMissingColumns=True
    )


def incremental_programme_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the programme table by merging the logs in batches: null timestamps first, then each quarter."""
    warehouse = Warehouse(spark)
    plan_log = read_table(spark, folder, PLAN_LOG)
    unit_log = read_table(spark, folder, UNIT_LOG)
    with ScratchDirectory(spark) as scratch:
        for batch, versions in quarter_batches(scratch, plan_log, unit_log).items():
            merge_programmes(warehouse, batch, *versions)
    return read_programmes(warehouse)
