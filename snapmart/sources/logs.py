"""Explode the JSON arrays in the staging logs into rows.

The functions accept either a full log or only its latest rows, and parse only the requested
fields. Non-integer ids and years become null. With `keep_empty`, an empty array yields one row
of nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapmart.functions.json_text import integer
from snapmart.functions.measures import is_annotated
from snapmart.operators.latest import latest_per_key
from snapmart.operators.unnest import unnest
from snapmart.sources.warehouse import read_table
from snapmart.tables import LOGS, Table

PROGRAMME_FIELDS = ("discipline_code", "title", "description", "status")

# Sort key for a programme's listings; the one that sorts last is current.
LISTING_ORDER = ("update_ts", "status", "description", "discipline_code", "title")


def read_latest(spark: SparkSession, folder: str, log: Table) -> DataFrame:
    """Read the latest row for each id in a log."""
    return latest_per_key(read_table(spark, folder, log), log.key)


def _flatten_valid_elements(
    elements: DataFrame, id_column: str, *fields: str
) -> DataFrame:
    columns = {
        id_column: integer(col("element.id")),
        **{field: col(f"element.{field}") for field in fields},
    }
    return elements.withColumns(columns).drop("element")


def explode_plan_programmes(
    plans: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per programme in each plan version, with `plan_id`, `wp_id` and the requested fields."""
    elements = unnest(
        plans, "wp_in_academic_plan", ["id", *fields], keep_empty=keep_empty
    )
    return _flatten_valid_elements(
        elements.withColumnRenamed("id", "plan_id"), "wp_id", *fields
    )


def explode_plan_study_fields(plans: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per field of study in each plan version, with the study field's id as `up_id`."""
    elements = unnest(
        plans, "academic_plan_in_field_of_study", ["ap_isu_id"], keep_empty=keep_empty
    )
    up_id = integer(col("element.ap_isu_id"))
    return (
        elements.withColumnRenamed("id", "plan_id")
        .withColumn("up_id", up_id)
        .drop("element")
    )


def explode_detail_levels(details: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per `year` and `qualification` entry in each version of a plan's details."""
    elements = unnest(
        details,
        "academic_plan_in_field_of_study",
        ["year", "qualification"],
        keep_empty=keep_empty,
    )
    columns = {
        "year": integer(col("element.year"), "int"),
        "qualification": col("element.qualification"),
    }
    return (
        elements.withColumnRenamed("id", "plan_id").withColumns(columns).drop("element")
    )


def explode_unit_programmes(units: DataFrame, *fields: str) -> DataFrame:
    """Return one row per programme in each unit version, with `unit_id`, `wp_id` and the requested fields."""
    elements = unnest(units, "wp_list", ["id", *fields])
    return _flatten_valid_elements(
        elements.withColumnRenamed("fak_id", "unit_id"), "wp_id", *fields
    )


def explode_unit_editors(
    units: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per programme editor in each unit version, with `unit_id`, `wp_id`, `editor_id` and the requested fields."""
    elements = unnest(
        units, "wp_list", ["id", *(f"editors.{field}" for field in ("id", *fields))]
    )
    programmes = _flatten_valid_elements(
        elements.withColumnRenamed("fak_id", "unit_id"), "wp_id", "editors"
    )
    return _flatten_valid_elements(
        unnest(programmes, "editors", fields, keep_empty=keep_empty),
        "editor_id",
        *fields,
    )


def get_plan_programme_pairs(plans: DataFrame) -> DataFrame:
    """Return the distinct (`plan_id`, `wp_id`) pairs in the given plan versions."""
    return explode_plan_programmes(plans).select("plan_id", "wp_id").dropna().distinct()


def get_unit_programme_pairs(units: DataFrame) -> DataFrame:
    """Return the distinct (`unit_id`, `wp_id`) pairs in the given unit versions."""
    return explode_unit_programmes(units).select("unit_id", "wp_id").dropna().distinct()


def get_current_plan_programmes(plan_log: DataFrame) -> DataFrame:
    """Return the distinct (`plan_id`, `wp_id`) pairs in the latest version of each plan."""
    return get_plan_programme_pairs(latest_per_key(plan_log, "id"))


def get_current_unit_programmes(unit_log: DataFrame) -> DataFrame:
    """Return the distinct (`unit_id`, `wp_id`) pairs in the latest version of each unit."""
    return get_unit_programme_pairs(latest_per_key(unit_log, "fak_id"))


def get_latest_listings(plan_log: DataFrame) -> DataFrame:
    """Return each programme's latest listing across all plans, with `wp_id`, `update_ts` and the programme fields."""
    listings = explode_plan_programmes(plan_log, *PROGRAMME_FIELDS).filter(
        col("wp_id").isNotNull()
    )
    return latest_per_key(listings.select("wp_id", *LISTING_ORDER), "wp_id")


def get_programme_states(plan_log: DataFrame, *extra_fields: str) -> DataFrame:
    """Return `update_ts`, `status`, `annotated` and any extra fields of each programme's latest listing across all plans.

    Without extra fields, the `annotated` flag is a sufficient tie-breaker, which avoids shuffling the descriptions.
    """
    state_columns = ("wp_id", "update_ts", "status", is_annotated().alias("annotated"))
    if extra_fields:
        return get_latest_listings(plan_log).select(*state_columns, *extra_fields)
    listings = explode_plan_programmes(plan_log, "status", "description").filter(
        col("wp_id").isNotNull()
    )
    return latest_per_key(listings.select(*state_columns), "wp_id")


def read_version_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return `table_name`, `id` and `update_ts` for every row in the four logs, without reading payload columns."""
    versions = (
        read_table(spark, folder, log).select(
            lit(log.name).alias("table_name"), col(log.key).alias("id"), "update_ts"
        )
        for log in LOGS
    )
    return reduce(DataFrame.union, versions)
