"""Run both markup checks for all intakes at once against the stored detail tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, explode, lit

from snapmart.operators.joins import salted_join
from snapmart.plans.detail.loads import reload_programmes_and_their_plans
from snapmart.plans.markup.gaps import EXEMPT_STATE, unfilled_markup
from snapmart.sources.warehouse import JobOrderError, Warehouse, read_table
from snapmart.tables import (
    INTAKES,
    PLAN_LOG,
    PROGRAMME_PLANS,
    PROGRAMMES,
    UNIT_LOG,
    Table,
)

MARKUP_FINDINGS = Table(
    "cdm_markup_findings",
    {
        "selection_year": "string",
        "discipline_code": "string",
        "programmes": "bigint",
        "to_update": "boolean",
    },
)


def publish_markup_findings(
    warehouse: Warehouse,
    folder: str | None = None,
    intakes: Sequence[str] | None = None,
    state: int = EXEMPT_STATE,
) -> DataFrame:
    """Overwrite the findings with the disciplines that have unfilled markup in the given intakes (default: all).

    A discipline is flagged `to_update` if any of its programmes was never in the exempt `state`. A null
    programme id in that state could match any programme, so it clears the flag for all disciplines. Markup
    and intakes are read from `folder`, which defaults to the warehouse root.
    """
    if not (warehouse.holds(PROGRAMMES) and warehouse.holds(PROGRAMME_PLANS)):
        raise JobOrderError("the markup audit needs the detail layer; load it first")
    spark = warehouse.spark
    folder = folder or warehouse.root
    intake_years_df = (
        read_table(spark, folder, INTAKES)
        .withColumnRenamed("id", "up_id")
        .dropna()
        .distinct()
    )
    if intakes is not None:
        intake_years_df = intake_years_df.filter(
            col("selection_year").isin(list(intakes))
        )
    exempt_df = (
        warehouse.read(PROGRAMMES)
        .filter(col("wp_status") == state)
        .select("wp_id", lit(True).alias("exempt"))
    )
    has_no_null_ids = exempt_df.filter(col("wp_id").isNull()).isEmpty()

    # A programme has at most one intake per year, so the collected set safely fits in one row.
    programmes_df = (
        salted_join(warehouse.read(PROGRAMME_PLANS), intake_years_df, ["up_id"])
        .unionByName(exempt_df, allowMissingColumns=True)
        .groupBy("wp_id")
        .agg(
            collect_set("selection_year").alias("intakes"),
            F.max("exempt").isNull().alias("due"),
        )
    )
    gaps_df = (
        unfilled_markup(spark, folder).select("wp_id", "discipline_code").distinct()
    )
    findings_df = (
        salted_join(gaps_df, programmes_df, ["wp_id"])
        .withColumn("selection_year", explode("intakes"))
        .groupBy("selection_year", "discipline_code")
        .agg(
            count("*").alias("programmes"),
            (bool_or("due") & lit(has_no_null_ids)).alias("to_update"),
        )
    )
    with warehouse.job("audit_markup") as job:
        write_future = job.replace(MARKUP_FINDINGS, findings_df)
    return write_future.result()


def audit_detail_markup(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    intakes: Sequence[str] | None = None,
    state: int = EXEMPT_STATE,
) -> DataFrame:
    """Load the programmes and their plans, and publish each intake's disciplines with unfilled markup."""
    warehouse = Warehouse(spark, warehouse_folder)
    reload_programmes_and_their_plans(
        warehouse, *(read_table(spark, folder, log) for log in (PLAN_LOG, UNIT_LOG))
    )
    return publish_markup_findings(warehouse, folder, intakes, state)
