"""Membership changes between consecutive snapshots: programmes in plans, and editors on programmes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from snapmart.functions.json_text import distinct_integers, integer
from snapmart.operators.history import get_membership_changes
from snapmart.operators.timeline import along_timeline, lead_value
from snapmart.sources.payloads import PLAN_PROGRAMMES, UNIT_PROGRAMMES, Payload
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import read_table


def _build_member_snapshots(
    log: DataFrame, payload: Payload, fields: Sequence[str], key: str, members: Column
) -> DataFrame:
    """Extract the members of each timestamped row. Unparseable arrays are skipped; empty ones are valid snapshots."""
    parsed = payload.parse(log.filter(col("update_ts").isNotNull()), fields)
    valid_rows = parsed.filter(col(payload.column).isNotNull())
    return materialise(
        valid_rows.select(
            col(payload.log.key).alias(key), "update_ts", members.alias("members")
        )
    )


def plan_composition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the programmes added to or removed from each plan between consecutive versions."""
    programmes = distinct_integers(PLAN_PROGRAMMES.values("id"))
    log = read_table(spark, folder, PLAN_PROGRAMMES.log)
    changes = get_membership_changes(
        _build_member_snapshots(log, PLAN_PROGRAMMES, ["id"], "plan_id", programmes),
        "plan_id",
    )
    return changes.filter(col("previous_ts").isNotNull()).select(
        "plan_id",
        "update_ts",
        col("member").alias("wp_id"),
        when(col("entered"), "added").otherwise("removed").alias("change"),
        "previous_ts",
    )


def _editor_assignments(programme: Column) -> Column:
    """Pair a listed programme with each of its editors; null if it has no id or no editors array."""
    wp_id = integer(programme["id"])
    editors = distinct_integers(programme["editors"]["id"])
    pairs = transform(
        editors, lambda editor: struct(wp_id.alias("wp_id"), editor.alias("editor_id"))
    )
    return when(wp_id.isNotNull(), pairs)


def editor_assignment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct from the unit log each continuous period in which an editor was assigned to a programme."""
    pairs = flatten(
        array_compact(transform(UNIT_PROGRAMMES.column, _editor_assignments))
    )
    log = read_table(spark, folder, UNIT_PROGRAMMES.log)
    changes = get_membership_changes(
        _build_member_snapshots(
            log, UNIT_PROGRAMMES, ["id", "editors.id"], "unit_id", pairs
        ),
        "unit_id",
    )
    periods = along_timeline(
        changes,
        ["unit_id", "member"],
        "update_ts",
        leaving=lead_value(struct("update_ts", "later_versions")),
    )
    return periods.filter("entered").select(
        "unit_id",
        "member.*",
        col("update_ts").alias("valid_from"),
        col("leaving.update_ts").alias("valid_to"),
        (col("later_versions") - coalesce("leaving.later_versions", lit(-1))).alias(
            "versions"
        ),
    )
