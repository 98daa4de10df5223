"""Explode JSON arrays into rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, explode_outer, posexplode
from pyspark.sql.types import ArrayType

from snapmart.functions import json_text


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse the same text once per reference. It never inlines a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def ensure_struct_array(df: DataFrame, column: str, fields: Iterable[str]) -> Column:
    """Return a column as an array of structs, parsing it from JSON unless it is already an array."""
    if isinstance(df.schema[column].dataType, ArrayType):
        return col(column)
    return json_text.parse_array(column, fields)


def unnest(
    df: DataFrame, column: str, fields: Iterable[str], *, keep_empty: bool = False
) -> DataFrame:
    """Explode a JSON array column into one row per element, stored in the struct `element`.

    Text that is not a JSON array has no elements. `keep_empty` keeps such a row, with a null element.
    """
    explode = explode_outer if keep_empty else F.explode
    return df.withColumn(
        "element", explode(ensure_struct_array(df, column, fields))
    ).drop(column)


def unnest_zipped(df: DataFrame, **arrays: Column) -> DataFrame:
    """Zip and explode arrays into one row per 1-based `position`, padding shorter and null arrays with nulls."""
    padded = [coalesce(array, F.array()).alias(name) for name, array in arrays.items()]
    zipped = df.select("*", posexplode(arrays_zip(*padded)).alias("_index", "_values"))
    return zipped.select(
        *df.columns, (col("_index") + 1).alias("position"), "_values.*"
    )
