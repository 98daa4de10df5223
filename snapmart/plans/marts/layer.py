"""Mart layer: publish all marts, slices and trends as tables for dashboard queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from snapmart.functions.clock import GRAINS
from snapmart.functions.measures import REPORT_YEAR
from snapmart.plans.marts import current, slices, trends
from snapmart.plans.marts.counting import get_lead_units
from snapmart.plans.marts.current import CURRENT_PLANS, PLAN_MART, PROGRAMME_MART
from snapmart.plans.marts.inputs import MartInputs
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import PLAN_LOG, Table


def _measure_columns(total: str, *measures: str) -> dict[str, str]:
    return {
        **dict.fromkeys((total, *measures), "bigint"),
        **{f"{measure}_share": "double" for measure in measures},
    }


_LEVEL_COLUMNS = {"year": "int", "qualification": "string"}
_STUDY_FIELD_COLUMNS = {"ap_isu_id": "bigint", "year": "int"}
_PROGRAMME_MEASURE_COLUMNS = _measure_columns("programmes", "approved", "annotated")
_TREND_COLUMNS = {
    "grain": "string",
    "time_interval": "string",
    **_PROGRAMME_MEASURE_COLUMNS,
}

PLANS_BY_LEVEL = Table(
    "cdm_plan_measures_by_level_and_year",
    {
        "slice": "string",
        **_LEVEL_COLUMNS,
        **_measure_columns("plan_rows", "verified", "wrong"),
    },
)
PLANS_BY_LEAD_UNIT = Table(
    "cdm_plan_measures_by_lead_unit",
    {"unit_id": "bigint", **_measure_columns("plans", "verified", "wrong")},
)
BY_STUDY_FIELD = Table(
    "cdm_measures_by_study_field",
    {
        **_STUDY_FIELD_COLUMNS,
        "plans": "bigint",
        "verified": "bigint",
        "wrong": "bigint",
        **_PROGRAMME_MEASURE_COLUMNS,
    },
)
PROGRAMMES_BY_LEVEL = Table(
    "cdm_programme_measures_by_level_and_year",
    {"slice": "string", **_LEVEL_COLUMNS, **_PROGRAMME_MEASURE_COLUMNS},
)
PROGRAMMES_BY_EDITOR = Table(
    "cdm_programme_measures_by_editor",
    {"editor_id": "bigint", "assigned": "bigint", **_PROGRAMME_MEASURE_COLUMNS},
)
UNIT_TREND = Table("cdm_unit_share_trend", {"unit_id": "bigint", **_TREND_COLUMNS})
LEVEL_TREND = Table("cdm_level_share_trend", {**_LEVEL_COLUMNS, **_TREND_COLUMNS})
EDITOR_TREND = Table(
    "cdm_editor_share_trend", {"editor_id": "bigint", **_TREND_COLUMNS}
)
STUDY_FIELD_TREND = Table(
    "cdm_study_field_share_trend", {**_STUDY_FIELD_COLUMNS, **_TREND_COLUMNS}
)
LEAD_UNIT_TREND = Table(
    "cdm_lead_unit_share_trend", {"unit_id": "bigint", **_TREND_COLUMNS}
)

SLICE_TABLES = (
    PLANS_BY_LEVEL,
    PLANS_BY_LEAD_UNIT,
    BY_STUDY_FIELD,
    PROGRAMMES_BY_LEVEL,
    PROGRAMMES_BY_EDITOR,
)
TREND_TABLES = (
    UNIT_TREND,
    LEVEL_TREND,
    EDITOR_TREND,
    STUDY_FIELD_TREND,
    LEAD_UNIT_TREND,
)
MART_TABLES = (PROGRAMME_MART, PLAN_MART, CURRENT_PLANS, *SLICE_TABLES, *TREND_TABLES)

# Tables included in `control_totals`, keyed by report name.
_CONTROL_TOTAL_TABLES = {
    "programme_mart": PROGRAMME_MART,
    "plan_mart": PLAN_MART,
    **{
        table.name.removeprefix("cdm_"): table
        for table in (*SLICE_TABLES, UNIT_TREND, LEVEL_TREND, EDITOR_TREND)
    },
}
_CONTROL_TOTAL_MEASURES = ("programmes", "approved", "annotated", "verified", "wrong")


def publish_marts(
    warehouse: Warehouse,
    folder: str | None = None,
    year: int = REPORT_YEAR,
    grains: Sequence[str] = GRAINS,
) -> None:
    """Rebuild all marts, slices and trends in one job from the logs in `folder` (default: the warehouse root)."""
    inputs = MartInputs(warehouse.spark, folder or warehouse.root)
    years = (year, year + 1)
    with inputs.scratch, warehouse.job("publish_marts") as job:
        current_plans = job.replace(
            CURRENT_PLANS, current.build_current_plans(inputs.plan_log)
        )
        inputs.plans = PLAN_LOG.conform(current_plans.result())
        inputs.parse_once()

        programme_mart = job.replace(
            PROGRAMME_MART, current.build_programme_mart(inputs)
        )
        job.replace(PLAN_MART, current.build_plan_mart(inputs))
        job.replace(
            PLANS_BY_LEVEL, slices.aggregate_plans_by_level_and_year(inputs, years)
        )
        job.replace(BY_STUDY_FIELD, slices.aggregate_by_study_field(inputs))
        job.replace(
            PROGRAMMES_BY_LEVEL,
            slices.aggregate_programmes_by_level_and_year(inputs, years),
        )
        job.replace(LEVEL_TREND, trends.build_level_trends(inputs, years, grains))
        job.replace(STUDY_FIELD_TREND, trends.build_study_field_trends(inputs, grains))

        lead_units = job.share(get_lead_units(inputs))
        job.replace(
            PLANS_BY_LEAD_UNIT,
            slices.aggregate_plans_by_lead_unit(inputs, lead_units, year),
        )
        job.replace(
            LEAD_UNIT_TREND, trends.build_lead_unit_trends(inputs, lead_units, grains)
        )

        # Reuse the latest programme states from the mart to avoid rescanning the full plan log.
        states = programme_mart.result().select(
            "wp_id", "discipline_code", "update_ts", "status", "annotated"
        )
        job.replace(
            PROGRAMMES_BY_EDITOR, slices.aggregate_programmes_by_editor(inputs, states)
        )
        job.replace(UNIT_TREND, trends.build_unit_trends(inputs, states, grains))
        job.replace(EDITOR_TREND, trends.build_editor_trends(inputs, states, grains))


def control_totals(warehouse: Warehouse, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return row counts and measure totals per grain for the main published tables; missing measures are null."""

    def select_measures(mart: str, table: Table) -> DataFrame:
        df = (
            warehouse.read(table)
            .withColumnRenamed("wrong_load", "wrong")
            .withColumn("row_count", lit(1))
        )
        # Add a placeholder row per grain so that empty tables still appear in the report.
        grain_labels = lit(list(grains) if "grain" in table.columns else [None]).cast(
            "array<string>"
        )
        placeholders = warehouse.spark.range(0, 1, 1, 1).select(
            explode(grain_labels).alias("grain")
        )
        measure_columns = (
            (
                coalesce(col(name).cast("bigint"), lit(0))
                if name in df.columns
                else lit(None)
            ).alias(name)
            for name in ("row_count", *_CONTROL_TOTAL_MEASURES)
        )
        return df.unionByName(placeholders, allowMissingColumns=True).select(
            lit(mart).alias("mart"), "grain", *measure_columns
        )

    combined = reduce(
        DataFrame.union,
        (select_measures(mart, table) for mart, table in _CONTROL_TOTAL_TABLES.items()),
    )
    return combined.groupBy("mart", "grain").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *_CONTROL_TOTAL_MEASURES))
    )


def load_mart_layer(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Publish all marts, dashboard slices and trends (at every grain), and return their control totals."""
    warehouse = Warehouse(spark, warehouse_folder)
    publish_marts(warehouse, folder)
    return control_totals(warehouse)
