"""Skew-resistant window functions that never process a key's whole history in one task.

`Window.partitionBy(key)` sorts all rows of a hot key on one core. This module splits each history
into time slices instead, 15 minutes long by default:

1. a window within each slice computes the local result and a summary of the slice;
2. only the first row of each slice enters a window across the key's slices, which computes the
   cross-slice result from their summaries (at most 35,136 rows per key and year, regardless of
   table size);
3. that row's cross-slice result is propagated to the other rows of its slice.

The input is read once, but every step shuffles it, so pass fingerprints rather than payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from snapmart.functions.clock import time_slice_index

SLICE_LENGTH = timedelta(minutes=15)

_NULL_TIMESTAMP_SLICE = -(2**63)


@dataclass(frozen=True)
class WindowLookup:
    """A window function that can be evaluated within and across time slices.

    `reach` evaluates it over a window, either of rows or of whole slices once `summarise` has
    aggregated each to one value. `merge` combines the local and cross-slice results, in that order.
    """

    value: Column | str
    reach: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    concerns_whole_slice: bool = True


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near, lit(0)) + coalesce(far, lit(0))


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def lag_value(value: Column | str) -> WindowLookup:
    """Look up the previous row's value. It must not be null; wrap nullable values in a struct."""
    return WindowLookup(
        value,
        lambda column, window: lag(column).over(window),
        last,
        concerns_whole_slice=False,
    )


def lead_value(value: Column | str) -> WindowLookup:
    """Look up the next row's value. It must not be null; wrap nullable values in a struct."""
    return WindowLookup(value, lambda column, window: lead(column).over(window), first)


def previous_non_null(value: Column | str) -> WindowLookup:
    """Look up the last non-null value before the current row."""
    return WindowLookup(
        value,
        lambda column, window: _last_non_null(column).over(_earlier(window)),
        _last_non_null,
    )


def sum_preceding(value: Column | str) -> WindowLookup:
    """Sum the value over all preceding rows; 0 for the first row."""
    return WindowLookup(
        value,
        lambda column, window: F.sum(column).over(_earlier(window)),
        F.sum,
        _null_safe_add,
    )


def sum_following(value: Column | str) -> WindowLookup:
    """Sum the value over all following rows; 0 for the last row."""

    # Spark recomputes an unbounded-following frame for every row; total minus running sum is linear.
    def remaining_sum(column: Column | str, window: WindowSpec) -> Column:
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(column).over(_unbounded_frame(window)) - coalesce(
            F.sum(column).over(running_frame), lit(0)
        )

    return WindowLookup(value, remaining_sum, F.sum, _null_safe_add)


def along_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    moment: str,
    ties: Sequence[Column | str] = (),
    slices: Column | None = None,
    **lookups: WindowLookup,
) -> DataFrame:
    """Add one column per lookup, ordering each key's rows by `moment` (nulls first), then by `ties`.

    `slices` overrides the default 15-minute slices with any number that is non-decreasing in that order.
    """
    if slices is None:
        slices = time_slice_index(col(moment), SLICE_LENGTH)
    is_first = col("_is_first")
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_slice_window = slice_window.orderBy(moment, *ties)
    cross_slice_window = Window.partitionBy(*keys, "_own_slice").orderBy("_slice")

    local_cols = {"_is_first": row_number().over(ordered_slice_window) == 1}
    cross_slice_cols, result_cols = {}, {}
    for name, lookup in lookups.items():
        local_cols[f"_near_{name}"] = lookup.reach(lookup.value, ordered_slice_window)
        local_cols[f"_summary_{name}"] = lookup.summarise(lookup.value).over(
            _unbounded_frame(ordered_slice_window)
        )
        cross_slice_cols[f"_far_{name}"] = when(
            is_first, lookup.reach(f"_summary_{name}", cross_slice_window)
        )
        cross_slice_value = col(f"_far_{name}")
        if lookup.concerns_whole_slice:
            cross_slice_value = _last_non_null(cross_slice_value).over(slice_window)
        result_cols[name] = lookup.merge(col(f"_near_{name}"), cross_slice_value)

    return (
        rows.withColumn("_slice", coalesce(slices, lit(_NULL_TIMESTAMP_SLICE)))
        .withColumns(local_cols)
        .withColumn("_own_slice", when(~is_first, col("_slice")))
        .withColumns(cross_slice_cols)
        .select(
            *rows.columns, *(result.alias(name) for name, result in result_cols.items())
        )
    )


def with_even_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into evenly sized slices and add the partition id as `slice`.

    This costs a sampling pass and a shuffle, but unlike time slicing it also splits a key that has
    very many rows with the same timestamp or a null one.
    """
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        "slice", spark_partition_id()
    )


def as_of(
    queries: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    moment: str,
    state_moment: str,
) -> DataFrame:
    """Join each distinct key and timestamp in `queries` to the row of `states` in effect at that time.

    That is the key's latest state at or before the timestamp, with ties broken by the greatest
    values of the other columns. The state's timestamp is returned as `state_moment`. Both sides
    are unioned into one timeline, so the cost is the sum of their sizes, whereas a range join would
    pair every timestamp of a key with every earlier state.
    """
    value_cols = [name for name in states.columns if name not in (*keys, moment)]
    state = struct(col(moment).alias(state_moment), *value_cols)
    events = (
        queries.select(*keys, moment, lit(True).alias("_asked"))
        .unionByName(
            states.select(*keys, moment, state.alias("_state")),
            allowMissingColumns=True,
        )
        .dropna(subset=[*keys, moment])
        .groupBy(*keys, moment)
        .agg(F.max("_asked").alias("_asked"), F.max("_state").alias("_state"))
    )
    return (
        along_timeline(events, keys, moment, earlier_state=previous_non_null("_state"))
        .filter("_asked")
        .withColumn("_state", coalesce("_state", "earlier_state"))
        .select(*keys, moment, "_state.*")
    )
