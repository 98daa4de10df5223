"""Upsert editors from a stream of unit lists that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.clock import to_warehouse_time
from snapmart.operators.constraints import length_violation
from snapmart.operators.latest import greatest_per_key
from snapmart.sources.answers import (
    classify_body_error,
    explode_editor_occurrences,
    parse_unit_editors,
)
from snapmart.sources.quarantine import serialise_row, get_quarantine_table, rejects
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import Job, Warehouse
from snapmart.streaming.runner import arriving, start_stream
from snapmart.tables import EDITOR_MAX_LENGTHS, EDITORS, LANDED_UNITS, Table

# The most recently fetched response takes precedence, regardless of arrival order. Seed rows have a null `seen_utc`.
LIVE_EDITORS = UpsertTable(
    Table("stream_editors", {**EDITORS.columns, "seen_utc": "timestamp_ntz"}),
    keys=("id",),
    order=("seen_utc",),
)


def _upsert_editors_batch(job: Job, unit_lists: DataFrame) -> None:
    responses = job.share(parse_unit_editors(unit_lists)).withColumn(
        "update_ts", to_warehouse_time(col("fetched_utc"))
    )
    occurrences = explode_editor_occurrences(responses)
    length_error = length_violation(EDITOR_MAX_LENGTHS)
    valid_editors = occurrences.filter(length_error.isNull()).select(
        *EDITORS.columns, col("fetched_utc").alias("seen_utc")
    )
    LIVE_EDITORS.upsert(
        job, greatest_per_key(valid_editors, LIVE_EDITORS.keys, LIVE_EDITORS.order)
    )

    malformed = responses.filter(col("units").isNull())
    rejected_bodies = rejects(
        malformed,
        LANDED_UNITS,
        "body",
        col("body"),
        classify_body_error(col("body"), "no_array"),
    )
    rejected_editors = rejects(
        occurrences, LANDED_UNITS, "body", serialise_row(*EDITORS.columns), length_error
    )
    job.append(get_quarantine_table(job.name), rejected_bodies.union(rejected_editors))


def start_editor_upsert(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Upsert editors from incoming unit lists into `LIVE_EDITORS`, which is seeded from the editor table."""
    warehouse.create(
        LIVE_EDITORS.table, warehouse.read(EDITORS).withColumn("seen_utc", lit(None))
    )
    unit_lists = arriving(warehouse.spark, inbox, LANDED_UNITS)
    return start_stream(
        warehouse, "stream_editor_upsert", unit_lists, _upsert_editors_batch, every
    )
