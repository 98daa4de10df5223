"""Schema migrations for stored tables."""

from __future__ import annotations

from pyspark.sql.functions import col, count

from snapmart.operators.constraints import ConstraintViolation
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import Table


def retype_column(
    warehouse: Warehouse, table: Table, column: str, new_type: str
) -> Table:
    """Rewrite a table with one column cast to another type, and return the new table definition.

    Parquet files with the old and new types can't be read together, so the whole table is replaced.
    If the row count or the column's non-null count changes, nothing is published.
    """
    migrated_table = table.with_columns(**{column: new_type})
    old_rows = warehouse.read(table)
    with warehouse.job(f"retype_{table.name}", column) as job:
        table_write = job.replace(
            migrated_table, old_rows.withColumn(column, col(column).try_cast(new_type))
        )
        count_aggs = (count("*").alias("rows"), count(column).alias("values"))
        counts_before = old_rows.agg(*count_aggs).first()
        counts_after = table_write.result().agg(*count_aggs).first()
        if counts_before != counts_after:
            raise ConstraintViolation(
                f"{table.name}.{column} as {new_type}: {counts_before} became {counts_after}"
            )
    return migrated_table
