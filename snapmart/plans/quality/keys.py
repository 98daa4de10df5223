"""Checks for key uniqueness, referential integrity and join fan-out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    lit,
    sha2,
    when,
)

from snapmart.functions.fingerprint import fingerprint
from snapmart.plans.detail.builders import extract_plan_listings, extract_unit_listings
from snapmart.sources.logs import (
    explode_plan_programmes,
    explode_plan_study_fields,
    explode_unit_editors,
)
from snapmart.sources.warehouse import read_table
from snapmart.tables import (
    DETAIL_LOG,
    EDITORS,
    INTAKES,
    LOGS,
    MARKUP,
    PLAN_LOG,
    UNIT_LOG,
    Table,
)

# Maps each violation to (source that references an id, source expected to contain it).
_REFERENTIAL_CHECKS = {
    "programme_without_unit": ("programme_in_plan", "programme_in_unit"),
    "programme_without_plan": ("programme_in_unit", "programme_in_plan"),
    "markup_without_programme": ("programme_in_markup", "programme_in_plan"),
    "plan_without_detail": ("plan_in_log", "plan_in_details"),
    "field_without_detail": ("field_in_plan", "field_in_details"),
    "editor_without_programme": ("editor_in_table", "editor_in_unit"),
}


def _fingerprint_keyed_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return each row's key and a fingerprint of its non-key columns, dropping rows with a null in any key column."""
    key_columns = [name for name in (table.key, "update_ts") if name in table.columns]
    content_hash = fingerprint(
        *(name for name in table.columns if name not in key_columns)
    ).alias("content")
    fingerprints = df.dropna(subset=key_columns).select(
        lit(table.name).alias("table_name"), *key_columns, content_hash
    )
    return fingerprints.withColumnRenamed(table.key, "id")


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys; `variants` is 1 for exact duplicates and greater than 1 for conflicting rows."""
    fingerprints = (
        _fingerprint_keyed_rows(read_table(spark, folder, table), table)
        for table in (*LOGS, MARKUP, INTAKES)
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), fingerprints
        )
        .groupBy("table_name", "id", "update_ts")
        .agg(count("*").alias("row_count"), count_distinct("content").alias("variants"))
        .filter(col("row_count") > 1)
    )


def _unpivot_ids(df: DataFrame, **columns_by_source: str) -> DataFrame:
    """Unpivot the given columns into (`place`, `id`) rows, dropping null ids."""
    ids = create_map(
        *(
            expr
            for source, column in columns_by_source.items()
            for expr in (lit(source), col(column))
        )
    )
    return df.select(explode(ids).alias("place", "id")).filter(col("id").isNotNull())


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that are referenced in one table but missing from the related table.

    A single aggregation over the sources of each id evaluates all six checks without a join.
    """
    plan_log = read_table(spark, folder, PLAN_LOG)
    unit_editors = explode_unit_editors(
        read_table(spark, folder, UNIT_LOG), keep_empty=True
    )
    references = (
        _unpivot_ids(explode_plan_programmes(plan_log), programme_in_plan="wp_id"),
        _unpivot_ids(
            explode_plan_study_fields(plan_log, keep_empty=True),
            plan_in_log="plan_id",
            field_in_plan="up_id",
        ),
        _unpivot_ids(
            unit_editors, programme_in_unit="wp_id", editor_in_unit="editor_id"
        ),
        _unpivot_ids(
            read_table(spark, folder, DETAIL_LOG),
            plan_in_details="id",
            field_in_details="ap_isu_id",
        ),
        _unpivot_ids(read_table(spark, folder, MARKUP), programme_in_markup="id"),
        _unpivot_ids(read_table(spark, folder, EDITORS), editor_in_table="id"),
    )
    violations = (
        when(
            bool_or(col("place") == source) & bool_and(col("place") != target),
            violation,
        )
        for violation, (source, target) in _REFERENTIAL_CHECKS.items()
    )
    return (
        reduce(DataFrame.union, references)
        .groupBy("id")
        .agg(array(*violations).alias("problems"))
        .select(explode("problems").alias("problem"), "id")
        .filter(col("problem").isNotNull())
    )


def discipline_code_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find ambiguous discipline codes that cause fan-out in the programme-to-unit join, without running that join."""
    plan_counts = (
        extract_plan_listings(read_table(spark, folder, PLAN_LOG))
        .filter(col("discipline_code").isNotNull())
        .select(
            "discipline_code",
            "wp_id",
            "status",
            "update_ts",
            sha2("wp_description", 256),
        )
        .distinct()
        .groupBy("discipline_code")
        .agg(count_distinct("wp_id").alias("programmes"), count("*").alias("plan_side"))
    )
    unit_counts = (
        extract_unit_listings(read_table(spark, folder, UNIT_LOG))
        .groupBy("discipline_code")
        .agg(count_distinct("unit_id").alias("units"), count("*").alias("unit_side"))
    )
    return (
        plan_counts.join(unit_counts, "discipline_code", "left")
        .fillna(0, ["units", "unit_side"])
        .filter((col("programmes") > 1) | (col("unit_side") > 1))
        .withColumn("joined_rows", col("plan_side") * greatest("unit_side", lit(1)))
    )
