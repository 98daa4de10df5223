"""Data quality checks for staging log values that would fail a load into typed columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    length,
    lit,
    struct,
)

from snapmart.functions.json_text import integer
from snapmart.sources.logs import (
    explode_detail_levels,
    explode_plan_programmes,
    explode_unit_editors,
)
from snapmart.sources.payloads import (
    DETAIL_LEVELS,
    PAYLOADS,
    PLAN_PROGRAMMES,
    PLAN_STUDY_FIELDS,
    UNIT_PROGRAMMES,
    Payload,
)
from snapmart.sources.quarantine import get_quarantine_table
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import (
    DETAIL_LOG,
    EDITOR_MAX_LENGTHS,
    PLAN_LOG,
    PLANS,
    PROGRAMME_LOG_MAX_LENGTHS,
    STATES,
    UNIT_LOG,
    Table,
)


def get_validated_table(log: Table) -> Table:
    """Return the table definition for log rows whose payloads are all valid."""
    return Table(f"{log.name}_screened", log.columns)


def validate_payloads(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the valid rows of each log in `folder` to its validated table and quarantine invalid payloads.

    Both outputs use the same check, so every row either passes or has at least one quarantined payload.
    """
    quarantined = []
    with warehouse.job("screen_payloads") as job:
        for log in (PLAN_LOG, UNIT_LOG, DETAIL_LOG):
            df = read_table(warehouse.spark, folder, log)
            payloads = [payload for payload in PAYLOADS if payload.log == log]
            job.replace(
                get_validated_table(log),
                df.filter(
                    coalesce(*(payload.problem for payload in payloads)).isNull()
                ),
            )
            quarantined += [payload.invalid(df) for payload in payloads]
        quarantine_write = job.replace(
            get_quarantine_table(job.name), reduce(DataFrame.union, quarantined)
        )
    return quarantine_write.result()


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored payloads that are not JSON arrays, with a reason, and write the valid rows separately."""
    return validate_payloads(Warehouse(spark), folder)


def _find_non_integer_values(
    df: DataFrame, payload: Payload, field_paths: Mapping[str, str], integer_type: str
) -> DataFrame:
    """Return one row per non-integer value in the given fields, parsing the payload only once."""
    values_by_field = create_map(
        *(
            part
            for field, path in field_paths.items()
            for part in (lit(field), payload.values(path))
        )
    )
    return (
        payload.parse(df, field_paths.values())
        .select(
            col(payload.log.key).alias("owner"),
            "update_ts",
            explode(values_by_field).alias("field", "value"),
        )
        .withColumn("value", explode("value"))
        .filter(col("value").isNotNull() & integer(col("value"), integer_type).isNull())
    )


def integer_field_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List stored JSON values that can't be cast to the integer types required by the detail tables."""
    checks = (
        (PLAN_PROGRAMMES, {"plan_programme_id": "id"}, "bigint"),
        (PLAN_STUDY_FIELDS, {"ap_isu_id": "ap_isu_id"}, "bigint"),
        (DETAIL_LEVELS, {"year": "year"}, "int"),
        (
            UNIT_PROGRAMMES,
            {"unit_programme_id": "id", "editor_id": "editors.id"},
            "bigint",
        ),
    )
    rejected = (
        _find_non_integer_values(
            read_table(spark, folder, payload.log), payload, field_paths, integer_type
        )
        for payload, field_paths, integer_type in checks
    )
    return (
        reduce(DataFrame.union, rejected)
        .groupBy("field", "value")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("owner").alias("owners"),
            F.max("update_ts").alias("last_seen"),
        )
    )


def _lengths(df: DataFrame, targets: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Check each target's source column against its length limit in a single aggregation."""

    def build_length_metrics(target: str, column: str, max_length: int) -> Column:
        return struct(
            lit(target).alias("target"),
            lit(max_length).alias("max_length"),
            count(column).alias("checked"),
            count_if(length(column) > max_length).alias("too_long"),
            F.max(length(column)).alias("longest"),
        )

    metrics = array(
        *(build_length_metrics(target, *rule) for target, rule in targets.items())
    )
    return df.agg(metrics.alias("measures")).select(inline("measures"))


def length_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Check string values in the logs against the length limits of their target columns."""
    details = read_table(spark, folder, DETAIL_LOG)
    programmes = explode_plan_programmes(
        read_table(spark, folder, PLAN_LOG), *PROGRAMME_LOG_MAX_LENGTHS
    )
    editors = explode_unit_editors(
        read_table(spark, folder, UNIT_LOG), *EDITOR_MAX_LENGTHS
    )
    programme_targets = {
        "states.cop_state": ("status", STATES.max_lengths["cop_state"]),
        **{
            f"wp_detail.{name}": (name, max_length)
            for name, max_length in PROGRAMME_LOG_MAX_LENGTHS.items()
        },
    }
    reports = (
        _lengths(programmes, programme_targets),
        _lengths(details, {"up.on_check": ("on_check", PLANS.max_lengths["on_check"])}),
        _lengths(
            explode_detail_levels(details),
            {"up.qualification": ("qualification", PLANS.max_lengths["qualification"])},
        ),
        _lengths(
            editors,
            {
                f"editors.{name}": (name, max_length)
                for name, max_length in EDITOR_MAX_LENGTHS.items()
            },
        ),
    )
    return reduce(DataFrame.union, reports)
