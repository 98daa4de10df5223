"""SCD Type 2 histories: each version of an id with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from snapmart.operators.history import get_changed_intervals, build_scd2_history
from snapmart.sources.quarantine import serialise_row, get_quarantine_table, rejects
from snapmart.sources.upserts import UpsertTable
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import LOGS, PLAN_LOG, PROGRAMME_LOG, UNIT_LOG, Table

_INTERVAL_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def _value_columns(log: Table) -> dict[str, str]:
    return {name: dtype for name, dtype in log.columns.items() if name != "update_ts"}


def history_table(log: Table) -> Table:
    """Define the version-numbered history table that `rebuild_history` writes for a log."""
    return Table(
        f"{log.name}_history",
        {
            log.key: "bigint",
            "version_no": "bigint",
            **_value_columns(log),
            **_INTERVAL_COLUMNS,
        },
    )


def intervals_table(log: Table) -> UpsertTable:
    """Define the table that `merge_history` maintains for a log. Reads use each interval's latest `revision`."""
    table = Table(
        f"{log.name}_intervals",
        {**_value_columns(log), **_INTERVAL_COLUMNS, "revision": "bigint"},
    )
    return UpsertTable(table, keys=(log.key, "valid_from"), order=("revision",))


def build_quarantine_entries(rows: DataFrame, log: Table) -> DataFrame:
    """Return quarantine entries for log rows with a null id or timestamp."""
    has_null_id = col(log.key).isNull()
    has_null_timestamp = col("update_ts").isNull()
    reason = when(has_null_id, "no_id").otherwise("no_time")
    return rejects(
        rows.filter(has_null_id | has_null_timestamp),
        log,
        None,
        serialise_row(*log.columns),
        reason,
    )


def rebuild_history(warehouse: Warehouse, log: Table, rows: DataFrame) -> DataFrame:
    """Rebuild a log's history with one version per change, quarantining rows with a null id or timestamp."""
    table = history_table(log)
    with warehouse.job(f"rebuild_{table.name}") as job:
        job.replace(get_quarantine_table(job.name), build_quarantine_entries(rows, log))
        history_write = job.replace(table, build_scd2_history(rows, log.key))
    return history_write.result()


def rebuild_histories(warehouse: Warehouse) -> None:
    """Rebuild the SCD Type 2 history of each of the warehouse's four logs."""
    for log in LOGS:
        rebuild_history(warehouse, log, warehouse.read(log))


def merge_history(
    warehouse: Warehouse, log: Table, batch: str, rows: DataFrame
) -> DataFrame:
    """Merge a named batch, including late-arriving rows, into a history with one version per id and timestamp.

    Unlike `rebuild_history`, this keeps a version identical to its predecessor, because a
    late-arriving row may still fall between the two. Only changed intervals are written.
    """
    history = intervals_table(log)
    job_name = f"merge_{history.table.name}"
    if not warehouse.has_finished(job_name, batch):
        with warehouse.job(job_name, batch) as job:
            job.append(
                get_quarantine_table(job_name), build_quarantine_entries(rows, log)
            )
            changes = get_changed_intervals(
                warehouse.read(history.table), rows, log.key
            )
            history.upsert(
                job, changes.withColumn("revision", lit(len(warehouse.records())))
            )
    return history.read(warehouse).drop("revision")


def plan_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history from the plan log."""
    return rebuild_history(
        Warehouse(spark), PLAN_LOG, read_table(spark, folder, PLAN_LOG)
    )


def unit_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history from the unit log."""
    return rebuild_history(
        Warehouse(spark), UNIT_LOG, read_table(spark, folder, UNIT_LOG)
    )


def programme_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history from the programme log."""
    return rebuild_history(
        Warehouse(spark), PROGRAMME_LOG, read_table(spark, folder, PROGRAMME_LOG)
    )
