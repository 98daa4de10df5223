"""Per-job quarantine tables that store rejected input rows with the reason for rejection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from snapmart.sources.warehouse import Warehouse
from snapmart.tables import Table

_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "id": "bigint",
    "update_ts": "timestamp_ntz",
    "payload": "string",
    "reason": "string",
}


def get_quarantine_table(job_name: str) -> Table:
    return Table(f"quarantine_{job_name}", _COLUMNS)


def serialise_row(*columns: str) -> Column:
    """Serialise a rejected row as JSON, preserving nulls and microsecond timestamp precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return to_json(struct(*columns), options)


def rejects(
    df: DataFrame,
    source_table: Table,
    column: str | None,
    payload: Column,
    reason: Column,
    id_column: str | None = None,
) -> DataFrame:
    """Convert rows with a non-null `reason` to quarantine records.

    Each record references its row in `source_table` by that table's first column and `update_ts`.
    Pass `id_column` if the first column was renamed upstream.
    """
    return df.filter(reason.isNotNull()).select(
        lit(source_table.name).alias("table_name"),
        lit(column).cast("string").alias("column_name"),
        col(id_column or source_table.key).alias("id"),
        "update_ts",
        payload.alias("payload"),
        reason.alias("reason"),
    )


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Union the quarantine tables of all jobs, adding the job name as a `job` column."""
    job_names = {record.job for record in warehouse.records()}
    quarantine_dfs = (
        warehouse.read(get_quarantine_table(job_name)).withColumn("job", lit(job_name))
        for job_name in sorted(job_names)
        if warehouse.holds(get_quarantine_table(job_name))
    )
    empty_df = Table("quarantine", {"job": "string", **_COLUMNS}).empty(warehouse.spark)
    return reduce(DataFrame.unionByName, quarantine_dfs, empty_df)
