"""Validate uniqueness and length constraints, which Parquet doesn't enforce as a database would."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from snapmart.tables import Table


class ConstraintViolation(Exception):
    """Raised when rows about to be published violate a table constraint."""


def length_violation(max_lengths: Mapping[str, int]) -> Column:
    """Return `<column>_too_long` for the first column over its limit in code points, else null."""
    violations = [
        when(length(name) > limit, f"{name}_too_long")
        for name, limit in max_lengths.items()
    ]
    return coalesce(*violations, lit(None).cast("string"))


def check_constraints(df: DataFrame, table: Table) -> None:
    """Raise `ConstraintViolation` with one example if any row violates the table's constraints."""
    if not table.unique and not table.max_lengths:
        return
    checked_df = df.select(
        *table.unique, length_violation(table.max_lengths).alias("problem")
    )
    if table.unique:
        violation = when(count("*") > 1, "repeated_key").otherwise(F.max("problem"))
        checked_df = checked_df.groupBy(*table.unique).agg(violation.alias("problem"))
    first_violation = checked_df.filter(col("problem").isNotNull()).first()
    if first_violation is not None:
        raise ConstraintViolation(f"{table.name}: {first_violation.asDict()}")
