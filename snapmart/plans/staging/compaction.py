"""Compact the plan log by dropping versions that differ only in JSON ordering or formatting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    lit,
    sort_array,
    to_json,
    when,
)

from snapmart.functions import json_text
from snapmart.functions.clock import time_slice_index
from snapmart.functions.fingerprint import fingerprint
from snapmart.operators.constraints import ConstraintViolation
from snapmart.operators.latest import greatest_per_key
from snapmart.operators.timeline import (
    SLICE_LENGTH,
    along_timeline,
    lead_value,
    lag_value,
    sum_following,
    with_even_slices,
)
from snapmart.operators.unnest import with_column_evaluated_once
from snapmart.plans.staging.audit import audited, require_log
from snapmart.sources.logs import PROGRAMME_FIELDS
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import PLAN_LOG

# Maximum number of versions of a single plan that one task should process.
ROWS_PER_TASK = 100_000

_COMPARED_FIELDS = {
    "academic_plan_in_field_of_study": ("ap_isu_id", "title"),
    "wp_in_academic_plan": ("id", *PROGRAMME_FIELDS),
}


def _serialise_sorted(elements: Column, fields: Sequence[str]) -> Column:
    """Sort parsed elements and serialise them to JSON, treating a null element as an empty object."""
    return to_json(
        sort_array(arrays_zip(*(elements[field].alias(field) for field in fields)))
    )


def _add_canonical_content(versions: DataFrame) -> DataFrame:
    """Add a `content` fingerprint that ignores JSON ordering and formatting."""
    hash_inputs = []
    for column, fields in _COMPARED_FIELDS.items():
        versions = with_column_evaluated_once(
            versions, f"_{column}", json_text.parse_array(column, fields)
        )
        elements = col(f"_{column}")
        hash_inputs += [
            _serialise_sorted(elements, fields),
            when(elements.isNull(), col(column)),
        ]
    return versions.withColumn("content", fingerprint(*hash_inputs))


def _add_time_slices(
    versions: DataFrame, plan_log: DataFrame, rows_per_task: int
) -> DataFrame:
    """Add a fixed-interval time `slice`, or evenly sized slices if a plan would exceed `rows_per_task` in one."""
    time_slice = time_slice_index(col("update_ts"), SLICE_LENGTH)
    if (
        plan_log.groupBy("id", time_slice)
        .count()
        .filter(col("count") > rows_per_task)
        .isEmpty()
    ):
        return versions.withColumn("slice", time_slice)
    return with_even_slices(versions, ["id"], ["update_ts", *_COMPARED_FIELDS])


def deduplicate_consecutive_versions(
    plan_log: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Keep versions whose content differs from the previous one, counting dropped duplicates in `absorbed`.

    Exact duplicates are counted before sorting. For each retained row, `absorbed` is the number of its
    exact duplicates plus all later rows, minus the rows from the next retained row onwards.
    """
    fingerprinted = plan_log.withColumn("row", fingerprint(*PLAN_LOG.columns))
    versions = greatest_per_key(fingerprinted, ["row"], copies=count("*"))
    apply_plan_window = partial(
        along_timeline, keys=["id"], moment="update_ts", slices=col("slice")
    )
    windowed = apply_plan_window(
        _add_canonical_content(_add_time_slices(versions, plan_log, rows_per_task)),
        ties=list(_COMPARED_FIELDS),
        before=lag_value("content"),
        later=sum_following("copies"),
    )
    changed_versions = windowed.filter(~col("content").eqNullSafe(col("before")))
    spans = apply_plan_window(
        changed_versions,
        ties=[desc("later")],
        beyond=lead_value(col("copies") + col("later")),
    )
    duplicate_count = col("copies") - 1 + col("later") - coalesce("beyond", lit(0))
    return versions.join(spans.select("row", "later", "beyond"), "row").select(
        *plan_log.columns, duplicate_count.alias("absorbed")
    )


def compact(warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse's plan log with its compacted form, provided the row counts reconcile."""
    require_log(warehouse, PLAN_LOG)
    plan_log = warehouse.read(audited(PLAN_LOG))
    with warehouse.job("compact_plan_log") as job:
        log_write = job.replace(
            audited(PLAN_LOG).with_columns(absorbed="bigint"),
            deduplicate_consecutive_versions(plan_log),
        )
        expected_count = plan_log.count()
        compacted = log_write.result()
        accounted_count = compacted.agg(F.sum(col("absorbed") + 1)).first()[0] or 0
        if accounted_count != expected_count:
            raise ConstraintViolation(
                f"{PLAN_LOG.name}: compaction accounts for {accounted_count} of {expected_count} rows"
            )
    return compacted.select(*PLAN_LOG.columns, "absorbed")


def compact_plan_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a copy of the plan log, dropping versions that only reorder or reformat the previous one."""
    warehouse = Warehouse(spark)
    warehouse.create(PLAN_LOG, read_table(spark, folder, PLAN_LOG))
    return compact(warehouse)
